"""Likely companies, by name, for billing accounts that resolve to none.

Two names are alike if they share most of their three-character sequences. Two
such names have their two rarest common sequences among the rarest ones of each,
so names are joined by pairs of these. Long names would have too many pairs and
are joined by single sequences. Equal names are compared once, however many
companies and accounts bear them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Least similarity, in tenths, and suggestions for an account.
LEAST_TENTHS, SUGGESTIONS = 7, 3
# Sequences are counted in so many buckets, which bounds the table that is broadcast.
BUCKETS = 1 << 16
# Names with more sequences than this are joined by single ones.
LONG = 40


def comparable_name(name: Column) -> Column:
    """Lower-case words of letters, marks and digits, with one space around each; NULL if there are none."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def sequences(name: Column) -> Column:
    """The distinct three-character sequences of a comparable name."""
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def _code(part: Column) -> Column:
    """Three characters as one number, which compares faster: 21 bits hold any code point."""
    points = [F.ascii(F.substring(part, i, 1)).cast("long") for i in (1, 2, 3)]
    return F.shiftleft(points[0], 42) + F.shiftleft(points[1], 21) + points[2]


def _parts(names: DataFrame) -> DataFrame:
    parts = names.select("name", F.explode(sequences(F.col("name"))).alias("text"))
    return parts.select("name", _code(F.col("text")).alias("part")).withColumn(
        "bucket", F.pmod(F.xxhash64("part"), F.lit(BUCKETS)))


def _keys(parts: Column) -> Column:
    """What to join a name by, given its sequences, rarest first.

    ``first`` and ``second`` are the first sequences in common with a similar name,
    and ``most`` is how many can be in common if they are. ``second`` is -1 in
    single keys, which find similar names if either is long or they have one sequence.
    """
    size = F.size(parts)
    # A similar name can lack this many.
    lacking = F.floor(size * (10 - LEAST_TENTHS) / 10).cast("int")
    key = lambda first, second, most: F.struct(first.alias("first"), second.alias("second"), most.alias("most"))
    places = lambda start, end: F.filter(F.sequence(start, F.greatest(start, end)), lambda i: i <= end)
    single = F.transform(places(F.lit(1), lacking + 1), lambda i: key(F.get(parts, i - 1), F.lit(-1).cast("long"), size - i + 1))
    double = F.flatten(F.transform(places(F.lit(2), F.least(lacking + 2, size)), lambda j: F.transform(
        F.sequence(F.lit(1), j - 1), lambda i: key(F.get(parts, i - 1), F.get(parts, j - 1), size - j + 2))))
    return F.when((size == 1) | (size > LONG), single).when(
        size * 10 >= LONG * LEAST_TENTHS, F.concat(single, double)).otherwise(double)


def _keyed(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each name with its sequences, rarest first, in a row for each of its keys."""
    rarest_first = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "part")))
    ordered = _parts(names).join(F.broadcast(counts), "bucket", "left").groupBy("name").agg(
        rarest_first["part"].alias("parts"))
    return ordered.select("name", "parts", F.inline(_keys(F.col("parts"))))


def _enough(shared: Column, size: Column, other: Column) -> Column:
    """Whether two sets of these sizes are similar if they share so many values."""
    return shared * 10 >= (size + other - shared) * LEAST_TENTHS


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """All similar pairs of two tables of distinct comparable ``name`` values: (name, other, similarity)."""
    counts = _parts(others).groupBy("bucket").agg(F.count("*").alias("n"))
    a = _keyed(names, counts)
    b = _keyed(others, counts).select("first", "second", F.col("name").alias("other"), F.col("parts").alias("other_parts"),
                                      F.col("most").alias("other_most"))
    size, other_size = F.size("parts"), F.size("other_parts")
    # Keys are far more than the names that they come from, by which Spark would take them for small enough to broadcast.
    common = a.join(b.hint("merge"), ["first", "second"]).where(_enough(F.least("most", "other_most"), size, other_size)).select(
        "name", "other", "first", "second", size.alias("size"), other_size.alias("other_size"),
        F.array_intersect("parts", "other_parts").alias("common"))
    # Both names list their sequences in the same order, so each pair is found once, by the first ones in common.
    shared, longer = F.size("common"), F.greatest("size", "other_size")
    second = F.when((longer == 1) | (longer > LONG), F.lit(-1)).otherwise(F.get("common", F.lit(1)))
    found = common.where(_enough(shared, F.col("size"), F.col("other_size"))
                         & (F.get("common", F.lit(0)) == F.col("first")) & (second == F.col("second")))
    return found.select("name", "other", (
        shared / (F.col("size") + F.col("other_size") - shared)).alias("similarity"))


def _best(rows: DataFrame, key: str, *texts: str) -> DataFrame:
    """The best companies of each key, each company once, at its highest similarity."""
    once = rows.groupBy(key, "company_id", "has_account").agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), *texts)).alias("best"))
    ranked = Window.partitionBy(key).orderBy("best.order", "has_account", "company_id")
    return once.withColumn("match_rank", F.row_number().over(ranked)).where(F.col("match_rank") <= SUGGESTIONS).select(
        key, "match_rank", "company_id", *[f"best.{c}" for c in texts], (-F.col("best.order")).alias("similarity"),
        "has_account")


def unresolved_account_matches(unresolved: DataFrame, companies: DataFrame, owners: DataFrame) -> DataFrame:
    """Up to three companies with similar names for each unresolved account, for a person to confirm.

    Of equally similar companies, those without a billing account come first.
    Accounts without a name, or without a similar company, have no row.
    """
    accounts = unresolved.select("account_id", F.col("company_name").alias("account_name"),
                                 comparable_name(F.col("company_name")).alias("name")).where("name IS NOT NULL").distinct()
    owning = owners.where("NOT is_unmapped").select(
        F.col("canonical_company_id").alias("company_id"), F.lit(True).alias("owns")).distinct()
    named = companies.select("company_id", "company_name", comparable_name(F.col("company_name")).alias("other")).where(
        "other IS NOT NULL").join(owning, "company_id", "left").withColumn("has_account", F.col("owns").isNotNull())
    # No account can need more companies of one name than it gets suggestions.
    bearers = _best(named.withColumn("similarity", F.lit(1.0)), "other", "company_name").drop("match_rank", "similarity")
    pairs = similar_names(accounts.select("name").distinct(), named.select(F.col("other").alias("name")).distinct())
    suggested = _best(pairs.join(bearers, "other"), "name", "company_name").drop("match_rank")
    return _best(accounts.join(suggested, "name"), "account_id", "account_name", "company_name")
