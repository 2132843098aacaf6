"""From raw documents to token ids for training.

Documents without a recognisable language go first, then exact and near
copies, then those that give benchmark items away; the rest is tokenised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm import byte_bpe, decontaminate, exact_dedup, language_id, simhash
from revspan.sources.tables import storage_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    if model is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.detect(F.col("text"), model)
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where(
        F.col("found.lang_pred") != language_id.UNKNOWN).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, white space aside, the one with the smallest id stays."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by close fingerprints the one with the smallest id stays."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return docs.select("doc_id", byte_bpe.token_ids(F.col("text"), byte_bpe.default_rank_file()).alias("token_ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage is stored before the next one reads it."""
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
