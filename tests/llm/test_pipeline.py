"""All stages from documents to token ids, on awkward rows and with clashing column names."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from revspan.llm import byte_bpe


def test_pipeline_on_awkward_tables(spark, data_root):
    folder = str(data_root / "odd")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(found) < len(docs) and max(Counter(r.doc_id for r in found).values()) == 1
    with open(byte_bpe.default_rank_file(), "rb") as file:
        codec = byte_bpe.codec(file.read())
    for r in found[:50]:
        assert b"".join(codec.transducer.tokens[i] for i in r.token_ids).decode() == docs[r.doc_id]


def test_stages_keep_columns_whatever_their_names(spark, data_root, tmp_path):
    shutil.copy(data_root / "odd" / "benchmark.parquet", tmp_path / "benchmark.parquet")
    names = ["row", "id", "found", "kept", "kept_id", "sha256", "kept_sha256", "_row", "_kept", "_found", "item_id", "coverage"]
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet")).limit(60).select(
        "*", *[F.lit("x").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.where(" AND ".join(f"{n} = 'x'" for n in names)).count() > 0
