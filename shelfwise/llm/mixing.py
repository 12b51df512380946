"""Mixing documents to target weights over a tree such as domain, language, source.

A token budget flows down the tree. Children share their parent's budget by
weight; what a child cannot fill goes to its siblings first, and only a parent
that is short as a whole leaves tokens to its own siblings. Each leaf then gives
whole passes over its documents and a prefix of one more, every pass in an order
of its own drawn from the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import WORD, running_total, saved, text_or_empty

Weights = dict[str, dict[str, float]]


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Splits each parent's ``budget`` over its nodes by ``weight``, up to ``capacity``.

    With nodes in order of capacity per weight, the full ones come first. The level
    to which weights are filled is the largest of what is left over all nodes before
    and the weights from there on.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("level", (F.col("budget") - before) / rest)
    level = F.max("level").over(Window.partitionBy(*parents))
    return levels.withColumn("budget", F.least(
        F.col("capacity").cast("double"), F.greatest(F.lit(0.0), F.col("weight") * level)))


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float, weights: Weights) -> DataFrame:
    """``leaves`` has the level columns and ``capacity``; adds each leaf's ``budget``.

    ``weights`` maps a level's values to weights; values without one weigh 1, and
    those of weight 0 get nothing.
    """
    budgets = None
    for depth, level in enumerate(levels):
        known = [x for k, v in weights.get(level, {}).items() for x in (F.lit(k), F.lit(float(v)))]
        weight = F.coalesce(F.create_map(*known)[F.col(level)], F.lit(1.0)) if known else F.lit(1.0)
        nodes = (leaves.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("capacity"))
                 .withColumns({"weight": weight, "node": F.col(level)}).where("weight > 0"))
        nodes = (nodes.withColumn("budget", F.lit(float(total))) if budgets is None
                 else nodes.join(budgets, levels[:depth]))
        budgets = _share(nodes, levels[:depth]).select(*levels[:depth + 1], "budget")
    return leaves.join(budgets, levels)


def _column(of: str | Column) -> Column:
    return F.col(of) if isinstance(of, str) else of


def mix(docs: DataFrame, levels: dict[str, str | Column], tokens: str | Column, total_share: float,
        weights: Weights | None = None, max_epochs: int = 1, seed: int = 1) -> DataFrame:
    """The chosen documents with their own columns as ``doc``, their leaf and ``epoch``.

    The mix holds ``total_share`` of the tokens there are, less at most one document
    a leaf; a document comes once per epoch it is chosen in, ``max_epochs`` at most.
    A null level value is an empty one, and null tokens are none. Rows that share a
    ``doc_id`` are drawn in the order of a hash of their plain columns.
    """
    names = list(levels)
    plain = [f.name for f in docs.schema if isinstance(f.dataType, (T.StringType, T.NumericType, T.BooleanType))]
    rows = docs.select(
        F.struct("*").alias("doc"), F.xxhash64(*plain).alias("_row"), F.coalesce(_column(tokens), F.lit(0)).cast("long").alias("n_tokens"),
        *(F.coalesce(_column(c).cast("string"), F.lit("")).alias(n) for n, c in levels.items()))
    leaves = saved(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
                   .withColumn("capacity", F.col("tokens") * max_epochs), "mix-leaves")
    total = total_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = leaf_budgets(leaves, names, total, weights or {})
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget"), F.col("tokens"))), F.lit(0)).cast("int")
    plan = saved(plan.withColumn("whole", whole).withColumn(
        "rest", F.col("budget") - F.col("whole") * F.col("tokens")).select(*names, "whole", "rest"), "mix-plan")
    drawn = rows.join(plan, names).withColumn(
        "_order", F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc.doc_id")))
    drawn = running_total(drawn, names, ["_order", "_row"], F.col("n_tokens"), "_before")
    partial = (F.col("_before") + F.col("n_tokens") <= F.col("rest")) & (F.col("whole") < max_epochs)
    epochs = F.sequence(F.lit(0), F.col("whole") + F.when(partial, 1).otherwise(0))
    chosen = F.slice(epochs, 1, F.size(epochs) - 1)
    return drawn.select("doc", *names, "n_tokens", F.explode(chosen).alias("epoch"))


def text_domain() -> Column:
    """A coarse domain: text laid out in cells, or running prose."""
    return F.when(text_or_empty().contains(" | "), "table").otherwise("prose")
