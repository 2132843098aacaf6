"""Finding secrets, and linking weak parts of a credential that stand together.

Assignments to secret names, cloud access keys and long hexadecimal strings
are reported wherever they stand. Logins, random-looking tokens and endpoints
say little alone; they are reported only as parts of a whole credential. That is
an identifier, a secret and an endpoint of which one, whichever it is, has both
others within its scope of text.

Regular expressions run once over the texts; what they find is stored without
the texts, and everything after works on those few spans. An interval join links
the parts in pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
# Linked parts of a credential lie at most this many characters apart.
SCOPE = 200


@dataclass(frozen=True)
class Kind:
    """What to look for. ``least`` is the shortest length of group ``group`` that counts."""

    name: str
    part: str
    pattern: str
    group: int = 0
    least: int = 1
    strong: bool = False


_KEY = r"AKIA[A-Z0-9]{16,}"
_LOGIN = r"""(?i:\b(?:user(?:name)?|login|client_id|account)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]++)"""
_SCHEME = r"\b(?:https?|ftp|sftp|ssh|jdbc|redis|amqp|mongodb|mysql|postgresql)://"
_ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?(?![0-9.])"

# One string is one part of a credential. The search for random tokens therefore passes over access keys,
# logins and endpoints; these matches have no value. In a URL only what stands before the @ can be a secret.
_TAKEN = "|".join((
    _KEY, _LOGIN,
    _SCHEME + r"""(?![^\s"'<>/?#@]*+@)[^\s"'<>]++""",
    r"""(?<=@)(?<=://[^\s"'<>/?#@]{0,999}@)[^\s"'<>]++""",
    _ADDRESS + r"[A-Za-z0-9+/_-]*+",
))
# An A within a token, unless an access key begins there.
_A = r"A(?!KIA[A-Z0-9]{16})"
_RANDOM = (
    # A token may follow an access key or login after a separator.
    r"(?:(?<![A-Za-z0-9+/_-])|\G(?=[+/_-]))(?=[A-Za-z0-9+/_-]{20})"
    rf"(?=(?:[B-Za-z+/_-]|{_A})*+[0-9])(?=[0-9a-z+/_-]*+(?:[B-Z]|{_A}))"
    rf"((?:[B-Za-z0-9+/_-]|{_A})++)"
)

KINDS = (
    Kind("assign", SECRET,
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, strong=True),
    # A run shorter than the least length can hold no longer match, so these two ask for it at once.
    Kind("access", IDENTIFIER, _KEY, strong=True),
    Kind("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Kind("login", IDENTIFIER, _LOGIN),
    Kind("random", SECRET, f"{_TAKEN}|{_RANDOM}", group=1, least=20),
    Kind("endpoint", ENDPOINT, rf"""{_SCHEME}[^\s"'<>]++|{_ADDRESS}"""),
)


def _matches(text: Column, kind: Kind) -> Column:
    """For each match, the characters since the one before, its length and that of its value."""
    pattern = F.lit(kind.pattern)
    lengths = lambda strings: F.transform(strings, F.length)
    found = F.arrays_zip(
        lengths(F.split(text, kind.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("length"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(kind.group))).alias("value"),
    )
    return F.when(text.rlike(kind.pattern), found)


def _pairs(parts: DataFrame, scope: int) -> DataFrame:
    """Each span with every span of another part in its scope: row, start and rank of both, and the other's part.

    Spans are filed under the stretches of text that they touch, one side widened
    by the scope; a pair that meets in several stretches counts in the first.
    Few spans fit into a stretch, so no document makes many pairs for each span.
    """
    stretch = lambda place: F.floor(place / scope)

    def filed(name: str, low: Column, high: Column) -> DataFrame:
        fields = F.struct("start", "end", "rank", "part", low.alias("low")).alias(name)
        return parts.select("row", fields, F.explode(F.sequence(stretch(low), stretch(high))).alias("stretch"))

    one = filed("a", F.col("start") - scope, F.col("end") + scope)
    other = filed("b", F.col("start"), F.col("end"))
    return one.join(other, ["row", "stretch"]).where(
        (F.col("a.part") != F.col("b.part")) & (F.col("b.start") <= F.col("a.end") + scope)
        & (F.col("b.end") >= F.col("a.low")) & (F.col("stretch") == stretch(F.greatest("a.low", "b.low"))))


def _credentials(parts: DataFrame, scope: int) -> DataFrame:
    """row, start, rank and credential of each span in a whole credential; credentials count from 1 in each row."""
    pairs = _pairs(parts, scope).select(
        "row", F.struct("a.start", "a.rank").alias("span"), F.struct("b.start", "b.rank").alias("other"), "b.part")
    centres = pairs.groupBy("row", "span").agg(F.count_distinct("part").alias("parts")).where("parts = 2").select(
        "row", F.col("span").alias("other"))
    # A span with several centres in reach, itself included, belongs to the first.
    members = pairs.join(centres, ["row", "other"]).select("row", "span", "other").unionByName(
        centres.select("row", F.col("other").alias("span"), "other")).groupBy("row", "span").agg(F.min("other").alias("centre"))
    number = F.dense_rank().over(Window.partitionBy("row").orderBy("centre"))
    return members.select("row", "span.start", "span.rank", number.alias("credential"))


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: ``key`` and spans, an array of start, rank, end, kind and credential.

    Spans count characters (code points), the end exclusive, and are sorted by
    start and then by the order of ``KINDS``. Matches of one kind never
    overlap. ``credential`` numbers the whole credentials of a row and is null
    for a strong span that belongs to none. Documents without a finding, null
    and empty ones too, have an empty array. Repeated rows are judged each for
    itself; an empty table gives no rows, and other columns are ignored. Of a
    URL's user name and password, only up to 999 characters are told from its
    address.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key),
                       *[_matches(body, kind).alias(kind.name) for kind in KINDS]).checkpoint()
    parts = None
    for rank, kind in enumerate(KINDS):
        each = rows.where(F.col(kind.name).isNotNull()).select("row", F.posexplode(kind.name).alias("at", "m"))
        so_far = Window.partitionBy("row").orderBy("at")
        end = F.sum(F.col("m.gap") + F.coalesce("m.length", F.lit(0))).over(so_far)
        own = each.select("row", "m.value", (end - F.col("m.length")).alias("start"), end.alias("end"))
        own = own.where(F.col("value") >= kind.least).select(
            "row", "start", "end", F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
            F.lit(kind.part).alias("part"), F.lit(kind.strong).alias("strong"))
        parts = own if parts is None else parts.unionByName(own)
    parts = parts.checkpoint()

    linked = parts.join(_credentials(parts, scope), ["row", "start", "rank"], "left")
    spans = linked.where("strong OR credential IS NOT NULL").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "credential"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", key).join(spans, "row", "left").select(key, F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the certain kinds, and all spans."""
    found = find_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [kind.name for kind in KINDS if kind.strong]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in base],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
