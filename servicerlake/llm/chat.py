"""Conversations for chat training from trees of replies.

Messages answer other messages, so a thread is a tree and each path from its root
to a leaf is one possible conversation.  Iterative self-joins follow the parents:
each turn joins the paths found so far with themselves and so doubles their
length, which takes about log2(depth) joins for the longest thread.  The leaves of
each tree are ranked by the mean score of their path, and the chosen paths are
written out as text.

A formatted turn is ``<turn ROLE>TEXT</turn>`` and a line feed.  Inside roles and
texts, ``<``, ``>`` and ``\\`` are written with a backslash before them, so texts
that imitate the markers stay texts and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicerlake.operators.materialize import materialize

_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<>])", "$1")


def _paths(links: DataFrame, branches: int) -> DataFrame:
    """(leaf, node, depth) for every node on a chosen path; ``links`` has (tree, node, parent, score)."""
    # After k turns ``up`` is the ancestor 2^k steps up, and the sums cover the steps in between.
    known = links.select(F.col("node").alias("parent")).distinct()
    rooted = links.join(known, "parent", "left_semi").select("node", F.col("parent").alias("up"))
    state = materialize(links.join(rooted, "node", "left").select("tree", "node", "up", "score", F.lit(1).cast("long").alias("length")))
    ladders, open_ends = [], None
    while True:
        ladders.append(state.where("up is not null").select("node", "up"))
        left = state.where("up is not null").count()
        # On a circle of parents the number stays as it is; such messages have no root.
        if not left or left == open_ends:
            break
        open_ends = left
        higher = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("steps"))
        state = materialize(state.join(higher, "up", "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("length") + F.coalesce("steps", F.lit(0))).alias("length")))
    ended = state.where("up is null")
    parents = links.select(F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = ended.join(parents, "node", "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    found = chosen.select(F.col("node").alias("leaf"), "node")
    for ladder in ladders:
        found = materialize(found.unionByName(found.join(ladder, "node").select("leaf", F.col("up").alias("node"))))
    return found.join(ended.select("node", F.col("length").alias("depth")), "node")


def format_threads(messages: DataFrame, branches: int = 1, target_role: str = "assistant") -> DataFrame:
    """(tree, branch_leaf, conversation string, loss_spans array<struct<start int, length int>>).

    ``messages`` has (tree, node, parent, role, text, score double): ``node`` is
    unique over all trees, ``parent`` is null for a root.  A message whose parent
    is missing counts as a root; messages on a circle of parents belong to no
    path.  Each tree gives its ``branches`` best paths by mean score (null counts
    as 0), then the longer one, then the lesser leaf.  A null role or text is
    empty.  The spans mark the escaped texts of ``target_role`` inside the
    conversation, in code points from 1 on.
    """
    rows = materialize(messages.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"),
                                       F.coalesce("text", F.lit("")).alias("text"),
                                       F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")))
    paths = _paths(rows.select("tree", "node", "parent", "score"), branches)
    opening = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    turns = paths.join(rows, "node").select("tree", "leaf", F.struct(
        "depth", opening.alias("opening"), escape(F.col("text")).alias("body"), (F.col("role") == target_role).alias("target")).alias("turn"))
    # One conversation is one string in the end, so its turns have to meet in one row.
    whole = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["body"], F.lit(_END))), "")
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def mark(seen: Column, turn: Column) -> Column:
        begins, length = seen["at"] + F.length(turn["opening"]), F.length(turn["body"])
        span = F.array(F.struct(begins.alias("start"), length.alias("length")))
        return F.struct((begins + length + len(_END)).alias("at"),
                        F.when(turn["target"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return whole.select("tree", F.col("leaf").alias("branch_leaf"), written.alias("conversation"),
                        F.aggregate("turns", start, mark, lambda seen: seen["spans"]).alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """array<struct<role, text>> of a formatted conversation."""
    parts = F.filter(F.split(conversation, _END), lambda part: part != "")
    role = lambda part: F.regexp_extract(part, r"^<turn ((?:\\.|[^\\>])*+)>", 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(role(part)).alias("role"),
        unescape(F.substring(part, F.length(role(part)) + len("<turn >") + 1, F.length(part))).alias("text")))


def loss_text(conversation: Column, loss_spans: Column) -> Column:
    """The unescaped text under the spans, in order, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(conversation, s["start"], s["length"]))), "")


def threads_of_turns(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_threads`` from rows (conv_id, turn, role, text): each turn answers the one before.

    Rows of one conversation with equal turns follow each other by role and text;
    null turns come first.  Rows with a null conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select(F.struct("conv_id").alias("tree"), "conv_id", "turn", "role", "text",
                                  F.row_number().over(order).alias("place"))
    node = lambda place: F.struct("conv_id", place.alias("place"))
    # Structs with null fields are equal to each other in grouping but not in joins, so the keys are strings.
    key = lambda place: F.to_json(node(place))
    return placed.select("tree", key(F.col("place")).alias("node"),
                         F.when(F.col("place") > 1, key(F.col("place") - 1)).alias("parent"), "role", "text",
                         F.lit(0.0).alias("score"))


def described_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation of rows (conv_id, turn, role, text), formatted and described from the formatted text."""
    done = format_threads(threads_of_turns(conversations))
    turns = F.transform(read_turns(F.col("conversation")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = loss_text(F.col("conversation"), F.col("loss_spans"))
    return done.select(F.col("tree.conv_id").alias("conv_id"), "conversation", turns.alias("turns"), loss.alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"))
