"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Re-hang each node's neighbours on its smallest one.

    The large star moves the neighbours above the node, the small star those below
    it and the node itself; together they shorten every path to its smallest node.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a").where("b > a" if large else "b != least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): each linked node with the smallest node it reaches, roots left out.

    ``links`` has the bigint columns a and b; direction, repeats and self-links
    do not matter.
    """
    stars = saved(links.select("a", "b").where("a != b").distinct(), "stars")
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
        stars = saved(_star(saved(_star(stars, large=True), "stars"), large=False), "stars")
