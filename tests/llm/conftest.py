import pytest

LONG = "lorem ipsum dolor " * 20_000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up to be awkward: nulls, empty and long texts, ties, repeated rows and clashing column names."""
    text = "One two three four five six seven eight nine ten."
    rows = [(1, text), (2, text), (3, text.replace(" ", "\t\n")), (4, None), (5, ""), (6, " \t "), (7, LONG),
            (8, "x"), (8, "x"), (None, "x"), (None, None), (9, "!!! ???"), (10, "日本語 😀 é"), (2, "Another text.")]
    return spark.createDataFrame(
        [(i, t, "f", 1, "row", "lone") for i, t in rows],
        "doc_id long, text string, f string, size int, row string, digest string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
