"""URL filtering with a sorted array of digests.

Rules and blocked sites are one list of strings, a host and the start of a
path each. Their 64-bit xxhash digests are stored in a sorted array next to
the strings themselves. Every worker maps the two files into memory, looks up
all hosts and path starts that could match a URL by one vectorised binary
search, and compares the stored string, so a digest collision never decides.
Spark sorts the list; the driver writes it to the files in pieces.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Host and path starts with a set verdict. A rule holds for the host and all its subdomains.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Spark's seed for xxhash64, whose digests are signed.
SEED = 42
_ENTRY = np.dtype([("digest", "<i8"), ("start", "<i8"), ("length", "<i4"), ("kind", "u1")])
_KINDS = [("rule", ALLOW), ("rule", BLOCK), ("site", BLOCK)]


def digest(text: str) -> int:
    value = xxhash.xxh64_intdigest(text, seed=SEED)
    return value - (value >> 63 << 64)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of digest, text and kind to the bytes of their entries and strings; starts count within the batch."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        entries = np.empty(len(batch), _ENTRY)
        entries["digest"], entries["kind"] = batch.column("digest").to_numpy(), batch.column("kind").to_numpy()
        entries["length"] = pc.binary_length(texts).to_numpy()
        entries["start"] = np.cumsum(entries["length"]) - entries["length"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([entries.tobytes()]), pa.array([b"".join(texts.to_pylist())])], ["entries", "strings"])


class DigestList:
    """The sorted digests and their strings, mapped from files."""

    def __init__(self, entries: str, strings: str):
        # A file that is mapped can't be empty, so both begin with a filler.
        self.entries = np.memmap(entries, _ENTRY, "r")[1:]
        self.strings = np.memmap(strings, np.uint8, "r")

    @staticmethod
    def write(folder: str, packed: Iterable[tuple[bytes, bytes]]) -> tuple[str, str]:
        """Write packed entries and strings, in order of digest, to two files; returns their names."""
        name, start = uuid.uuid4().hex, 1
        names = f"{name}.digests", f"{name}.strings"
        with open(os.path.join(folder, names[0]), "wb") as digests, open(os.path.join(folder, names[1]), "wb") as strings:
            digests.write(np.zeros(1, _ENTRY).tobytes())
            strings.write(b"\n")
            for own, text in packed:
                entries = np.frombuffer(own, _ENTRY).copy()
                entries["start"] += start
                digests.write(entries.tobytes())
                start += strings.write(text)
        return names

    def find(self, candidates: list[str]) -> np.ndarray:
        """The kind of each candidate, or -1 if it isn't listed."""
        out = np.full(len(candidates), -1)
        if not len(candidates) or not len(self.entries):
            return out
        wanted = np.fromiter(map(digest, candidates), np.int64, len(candidates))
        known = self.entries["digest"]
        at = np.searchsorted(known, wanted)
        for i in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == wanted):
            place, text = at[i], candidates[i].encode()
            while place < len(known) and known[place] == wanted[i]:
                entry = self.entries[place]
                if self.strings[entry["start"]: entry["start"] + entry["length"]].tobytes() == text:
                    out[i] = entry["kind"]
                place += 1
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or text without ``://``."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every listed string that could match: the host and its parents, with each start of the path."""
    starts = [path[:n] for n in lengths if n <= len(path)]
    hosts, rest = [], host
    while rest:
        hosts.append(rest)
        rest = rest.partition(".")[2]
    return [h + p for h in hosts for p in starts]


def _digest_files(rules: dict[str, str], sites: DataFrame | None, spark: SparkSession) -> tuple[str, str]:
    """Names of the two files of the list, which Spark copies to every executor."""
    listed = spark.createDataFrame([(rule, _KINDS.index(("rule", v))) for rule, v in rules.items()], "text string, kind int")
    if sites is not None:
        host = F.col(sites.columns[0])
        listed = listed.union(sites.where(host.isNotNull()).select(host, F.lit(_KINDS.index(("site", BLOCK)))).distinct())
    packed = listed.select(F.xxhash64("text").alias("digest"), "text", "kind").orderBy("digest").mapInArrow(
        pack, "entries binary, strings binary")
    folder = tempfile.mkdtemp(prefix="digests-")
    # The driver serves the files to executors for as long as it runs.
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    names = DigestList.write(folder, packed.toLocalIterator())
    for name in names:
        spark.sparkContext.addFile(os.path.join(folder, name))
    return names


def judge(url: Column, rules: dict[str, str], sites: DataFrame | None, spark: SparkSession) -> Column:
    """A struct of host, path, rule and verdict for every URL.

    The longest rule that fits decides; without one, the hosts in the first
    column of ``sites`` and their subdomains are blocked and all others
    allowed. Null URLs and those without ``://`` have an empty host and path
    and are allowed. Repeated URLs are judged alike, an empty table gives no
    rows, and null or repeated sites don't count.
    """
    entries, strings = _digest_files(rules, sites, spark)
    lengths = sorted({0} | {len(rule) - rule.index("/") for rule in rules if "/" in rule})

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def verdicts(urls: pa.Array) -> pa.Array:
        listed = DigestList(SparkFiles.get(entries), SparkFiles.get(strings))
        parts = [split_url(u) for u in urls.to_pylist()]
        candidates = [_candidates(host, path, lengths) for host, path in parts]
        kinds = iter(listed.find([c for own in candidates for c in own]).tolist())
        rule, verdict = [], []
        for own in candidates:
            found = [(c, *_KINDS[k]) for c, k in zip(own, kinds) if k >= 0]
            fitting = max((f for f in found if f[1] == "rule"), key=lambda f: len(f[0]), default=None)
            rule.append(fitting and fitting[0])
            verdict.append(fitting[2] if fitting else BLOCK if found else ALLOW)
        hosts, paths = zip(*parts) if parts else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.string()) for x in (hosts, paths, rule, verdict)], ["host", "path", "rule", "verdict"])

    return verdicts(url)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """The hosts in a text file or a folder of them, one a line, in lower case; blank lines don't count."""
    host = F.lower(F.regexp_replace("value", r"\s", ""))
    return spark.read.text(path).select(host.alias("host")).where("host <> ''")


def page_verdicts(spark: SparkSession, tables_dir: str, sites: DataFrame | None = None) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so; ``sites`` are blocked where no rule fits."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", judge(F.col("url"), RULES, sites, spark).alias("j")).select("page_id", "j.*")
