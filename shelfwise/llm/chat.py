r"""Chat transcripts from reply trees.

Messages point to the message they answer. Self-joins double the reach of these
pointers until every message knows its root, so a tree of any depth takes a
logarithmic number of joins; the best branches of each tree are then walked back
with the same pointers and written as one conversation each.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break. Inside texts ``<|`` is written ``<\|`` and each ``<\...\|`` gets one more
backslash, so no text can open a mark and everything reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import saved, text_or_empty

END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each row answers the row before it.

    Rows go by ``turn``; nulls come first, and rows of one turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
    return numbered.select(
        F.col("conv_id").alias("tree"), "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths: tree, leaf, message, back.

    A path's rank is its total score, then the smaller leaf; ``back`` counts from
    the leaf. ``tree`` has no nulls. A message whose parent is missing is a root. Messages in a circle of
    replies, or below one, have no root and belong to no path.
    """
    reach = saved(messages.select("tree", "message", F.col("parent").alias("above"),
                                  F.coalesce("score", F.lit(0.0)).alias("total")), "reply-paths")
    rooted, climbing = reach.where("above IS NULL"), reach.where("above IS NOT NULL")
    jumps, left, before = [], climbing.count(), None
    while left not in (0, before):
        jumps.append(climbing.select("tree", "message", "above"))
        low, high = climbing.alias("low"), rooted.unionByName(climbing).alias("high")
        joined = low.join(high, (F.col("low.tree") == F.col("high.tree"))
                          & (F.col("low.above") == F.col("high.message")), "left")
        reach = saved(joined.select(
            "low.tree", "low.message", "high.above",
            (F.col("low.total") + F.coalesce("high.total", F.lit(0.0))).alias("total")),
            "reply-paths")
        rooted = rooted.unionByName(reach.where("above IS NULL"))
        climbing = reach.where("above IS NOT NULL")
        before, left = left, climbing.count()
    answered = messages.select("tree", F.col("parent").alias("message")).dropna()
    rank = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
    path = (rooted.join(answered, ["tree", "message"], "left_anti")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_tree)
            .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("back")))
    for k in range(len(jumps) - 1, -1, -1):
        path = saved(path.unionByName(
            path.join(jumps[k], ["tree", "message"])
            .select("tree", "leaf", F.col("above").alias("message"),
                    (F.col("back") + 2**k).alias("back"))), "reply-branches")
    return path


def format_branches(messages: DataFrame, per_tree: int = 1,
                    learn_role: str = "assistant") -> DataFrame:
    """One row per chosen path: tree, leaf, ``formatted`` and ``loss_spans``.

    ``messages`` has tree, message, parent, role, text and score; other columns are
    not read. The spans (start from 0, length; code points) cover the texts of
    ``learn_role``. Null roles and texts are written as empty ones; messages without a
    ``tree`` form one tree together.
    """
    # A struct is never null itself, so that joins also match the tree without a name.
    messages = messages.select(F.struct("tree").alias("tree"), "message", "parent", "role", "text", "score")
    turns = (branches(messages, per_tree).join(messages, ["tree", "message"])
             .select("tree", "leaf", "back",
                     F.coalesce("role", F.lit("")).alias("role"),
                     F.concat(F.lit("<|"), F.url_encode(F.coalesce("role", F.lit(""))),
                              F.lit("|>\n")).alias("head"),
                     escape(text_or_empty()).alias("body")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(
        Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn(
        "start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    span = F.struct("start", F.length("body").alias("length"))
    return (placed.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("start", F.concat("head", "body").alias("turn"))))
        .alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learn_role, span))).alias("loss_spans"))
        .select("tree.tree", "leaf",
                F.concat(F.array_join("turns.turn", END), F.lit(END)).alias("formatted"),
                "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"^<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|.*?\|>\n", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
