"""Chat formatting of reply trees.

Messages point at the message they answer. Every path from a first message to
a leaf is a branch; the best branches of each tree, by the mean score of their
messages, are written as one conversation each. Paths are found by iterative
self-joins that double the distance covered, so a thread of a thousand replies
takes ten joins, and the texts join only the branches that were chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, BODY, END = "<s>[INST]", "[/INST]", "</s>"
# Inside texts, control strings get a backslash behind their bracket; those that have some get one more.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def thread_of_rows(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Flat conversations as trees: each row answers the one before it.

    Adds message_id, parent_id and score. Rows that tie in ``order`` follow by
    role and text.
    """
    turn = F.row_number().over(Window.partitionBy(tree).orderBy(order, "role", "text")).cast("long")
    rows = rows.select(tree, order, "role", "text").withColumn("message_id", turn)
    return rows.withColumns({
        "parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(1.0)})


def _jumps(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and score sum of every message, and tables that lead 1, 2, 4, ... messages up.

    Messages whose replies run in a circle never get to a first message; they
    are in no result.
    """
    state = nodes.select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), "score")
    levels, open_before = [], None
    while True:
        state = state.checkpoint()
        climbing = state.where("up is not null")
        still_open = climbing.count()
        if not still_open or still_open == open_before and 2 ** len(levels) > nodes.count():
            return state.where("up is null"), levels
        open_before = still_open
        levels.append(climbing.select("tree", "node", "up"))
        above = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("score").alias("added"))
        moved = climbing.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("added")).alias("score"))
        # Messages that are at the top already take no part in further joins.
        state = state.where("up is null").unionByName(moved)


def best_branches(messages: DataFrame, tree: str, branches: int = 1) -> DataFrame:
    """tree, branch (its leaf), node and back (messages behind it) for the chosen branches."""
    nodes = messages.select(F.col(tree).alias("tree"), F.col("message_id").alias("node"),
                            F.col("parent_id").alias("parent"), F.coalesce("score", F.lit(0.0)).alias("score"))
    present = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("present"))
    # An answer to a message that is missing begins a tree of its own.
    nodes = nodes.join(present, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("present"), F.col("parent")).alias("parent"), "score").checkpoint()
    reached, levels = _jumps(nodes)
    leaves = reached.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("score") / F.col("depth")).desc(), "node")
    chosen = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    path = chosen.select("tree", F.col("node").alias("branch"), "node", F.lit(0).cast("long").alias("back"))
    for level in reversed(range(len(levels))):
        path = path.checkpoint()
        further = path.join(levels[level], ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("back") + 2 ** level).alias("back"))
        path = path.unionByName(further)
    return path


def format_trees(messages: DataFrame, tree: str, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree``, branch, formatted and loss_spans.

    ``messages`` has the columns message_id (unique in its tree), parent_id
    (null for a first message), role, text and score. ``loss_spans`` lists start
    and length, in characters, of the texts to learn from: those of role
    ``learn``. Null roles and texts are empty, null scores 0. Trees whose key is
    null are left out, as no message can be told to be theirs; so are circles
    of replies. An empty table gives no rows.
    """
    path = best_branches(messages.where(F.col(tree).isNotNull()), tree, branches)
    texts = messages.select(
        F.col(tree).alias("tree"), F.col("message_id").alias("node"),
        (F.coalesce("role", F.lit("")) == learn).alias("learn"),
        F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(BODY)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = path.join(texts, ["tree", "node"]).select(
        "tree", "branch", F.struct(-F.col("back"), "learn", "head", "body").alias("turn"))
    turns = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda done, t: F.struct(
        (done["at"] + size(t)).alias("at"),
        F.when(t["learn"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return turns.select(F.col("tree").alias(tree), "branch", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    written = F.split(formatted, END.replace("/", r"\/"), -1)
    written = F.slice(written, 1, F.size(written) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, BODY, 1)
        text = F.substring(turn, F.length(role) + len(BODY) + 1, F.length(turn))
        return F.struct(unescape(F.substring(role, F.lit(len(TURN) + 1), F.length(role))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(written, read)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Format flat conversations and describe each by what is read back from the output."""
    done = format_trees(thread_of_rows(conversations, key, order), key)
    done = done.select(key, F.length("formatted").cast("long").alias("formatted_chars"),
                       read_turns(F.col("formatted")).alias("turns"),
                       masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
