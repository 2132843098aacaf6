"""Compressed CSV extracts stay readable by many tasks."""

from pyspark.sql import functions as F

from revspan.sources import raw


def test_a_task_with_many_rows_writes_several_compressed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "COMPRESSED_FILE_ROWS", 10)
    columns = raw.RAW_COLUMNS["billing_accounts"]
    rows = spark.range(0, 35, 1, 1).select(*[F.concat(F.lit(f" {c},"), "id").alias(c) for c in columns])
    raw.write_raw_csv(rows, str(tmp_path / "many"), compression="gzip")
    raw.write_raw_csv(rows, str(tmp_path / "one"), single_file=True, compression="gzip")
    assert len(list((tmp_path / "many").glob("*.csv.gz"))) == 4
    assert len(list((tmp_path / "one").glob("*.csv.gz"))) == 1
    for folder in ("many", "one"):
        found = raw.read_raw_csv(spark, str(tmp_path / folder), "billing_accounts")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
