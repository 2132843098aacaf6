"""Language identification with a blended-spectrum string kernel.

A text is described by which n-grams of one to three bytes occur in it. The
kernel of two texts is the share of n-grams they have in common, normalised by
length and squared. Kernel values against a few hundred landmark texts stand
in for the full kernel matrix (Nyström), one ridge regression per language is
solved in that space, and documents are scored in batches by two matrix
products.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.arrow_text import byte_view

UNKNOWN = "und"
# The model is fitted on at most this many labelled texts, spread evenly over the languages.
TRAINING_TEXTS = 2000
LANDMARKS = 256
FEATURES = 4096
NGRAMS = 3
_CODES = 1 << (8 * NGRAMS)


def _gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """The code of the n-gram at each place; shorter n-grams have zero bytes in front, and no text holds those."""
    codes = data[: len(data) - n + 1].astype(np.int32)
    for i in range(1, n):
        codes = (codes << 8) | data[i: len(data) - n + 1 + i]
    return codes


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))


def _presence(data: np.ndarray, feature_of: np.ndarray, features: int) -> np.ndarray:
    """Which features occur in one text; place 0 stands for all n-grams without a feature."""
    found = np.zeros(features + 1, bool)
    for n in range(1, NGRAMS + 1):
        found[feature_of[_gram_codes(data, n)]] = True
    return found[1:]


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # codes of the n-grams used as features
    landmarks: np.ndarray  # normalised presence vectors
    weights: np.ndarray  # one column for each language

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.maximum(1, presence.sum(axis=1, keepdims=True)))
        return (presence / norm @ self.landmarks.T) ** 2

    def feature_table(self) -> np.ndarray:
        table = np.zeros(_CODES, np.int16)
        table[self.grams] = np.arange(1, len(self.grams) + 1)
        return table

    def score(self, texts: pa.Array, table: np.ndarray, rows: int = 128) -> np.ndarray:
        """Regression value of each text and language."""
        out = np.empty((len(texts), len(self.languages)), np.float32)
        for a in range(0, len(texts), rows):
            data, offsets = byte_view(_lower(texts.slice(a, rows)))
            presence = np.array([_presence(data[i:j], table, len(self.grams)) for i, j in zip(offsets, offsets[1:])],
                                np.float32)
            out[a: a + rows] = self.kernel(presence) @ self.weights
        return out


def fit(texts: list[str], languages: list[str], ridge: float = 1e-3) -> LanguageModel:
    """Fit the landmarks and the ridge regressions on a bounded set of labelled texts."""
    data, offsets = byte_view(_lower(pa.array(texts, pa.large_string())))
    found = [np.unique(np.concatenate([_gram_codes(data[a:b], n) for n in range(1, NGRAMS + 1)]))
             for a, b in zip(offsets, offsets[1:])]
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    # N-grams of every text or of a single one tell nothing about its language.
    spread = counts * (len(texts) - counts)
    grams = np.sort(grams[np.argsort(-spread, kind="stable")[:FEATURES]])
    presence = np.array([np.isin(grams, own, assume_unique=True) for own in found], np.float32)
    names = sorted(set(languages))
    chosen = np.random.default_rng(1).permutation(len(texts))[:LANDMARKS]
    picked = presence[chosen]
    model = LanguageModel(names, grams, picked / np.sqrt(np.maximum(1, picked.sum(axis=1, keepdims=True))),
                          np.empty(0))
    values, vectors = np.linalg.eigh(model.kernel(picked).astype(np.float64))
    used = values > 1e-6 * values[-1]
    root = vectors[:, used] / np.sqrt(values[used])
    mapped = model.kernel(presence) @ root
    target = np.array([[1.0 if own == name else -1.0 for name in names] for own in languages])
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ target)
    model.weights = (root @ solved).astype(np.float32)
    return model


def training_sample(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    size: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``size`` labelled texts, about as many of each language, the same ones on every run."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.xxhash64(key, text).alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = known.groupBy("lang").agg(F.count("*").alias("texts"))
    # Ranking by a hash times the language's size evens the languages out. Only hashes are
    # sorted; the texts are fetched for the rows that were drawn.
    draw = F.pmod("row", F.lit(1 << 30)) * F.col("texts")
    drawn = known.select("row", "lang").join(F.broadcast(counts), "lang").groupBy("row").agg(
        F.min(draw).alias("draw")).orderBy("draw", "row").limit(size)
    return known.join(F.broadcast(drawn), "row").groupBy("row").agg(
        F.first("text").alias("text"), F.first("lang").alias("lang")).select("text", "lang")


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model of the languages in ``labelled``, or None if no row has both text and language."""
    rows = training_sample(labelled, key, text, lang).collect()
    return fit([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def detect(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang_pred and score (0 to 1) for every text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if there is no model.
    """
    table: list[np.ndarray] = []

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        if model is None:
            known = pa.array([False] * len(texts))
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        at = np.flatnonzero(known)
        if len(at):
            if not table:
                table.append(model.feature_table())
            values = model.score(texts.filter(known), table[0])
            best = values.argmax(axis=1)
            names[at] = np.array(model.languages, object)[best]
            scores[at] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return language(text)


def held_out(key: Column) -> Column:
    """The quarter of documents whose labels no model here learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never sees the held-out labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = detect(F.col("text"), train(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
