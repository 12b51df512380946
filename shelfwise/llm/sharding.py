"""Shards from a weighted hash tree of regions, racks and shards.

A document descends the tree: at each node every child draws a number from the
document's key and the child's name, scaled by the child's weight, and the
smallest draw wins. A child's draws do not depend on its siblings, so a changed
weight moves documents only into or out of the subtree it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import running_total, text_or_empty

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def shard_tree(shards: int, founded: int = 40, per_rack: int = 4,
               racks_per_region: int = 2) -> Tree:
    """The tree of equal shards 0 to ``shards - 1``.

    The first ``founded`` shards fill racks and regions in order. Each later one
    opens a region of its own, so it takes documents only into itself.
    """
    tree: Tree = {}
    for shard in range(min(shards, founded)):
        rack = shard // per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    for shard in range(founded, shards):
        tree[shard] = {shard: {shard: 1.0}}
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _children(node: dict) -> Column:
    return F.array(*(F.struct(F.lit(k).alias("id"), F.lit(_weight(v)).alias("weight"))
                     for k, v in node.items() if _weight(v) > 0))


def _winner(key: list[Column], level: str, children: Column) -> Column:
    """The child with the smallest exponential draw, -ln(u) / weight."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*key, F.lit(level), child["id"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(2**53)) / child["weight"]).alias("draw"),
                        child["id"].alias("id"))
    return F.array_min(F.transform(children, draw))["id"]


def _lookup(parents: dict[int, dict]) -> Column:
    return F.create_map(*(x for k, v in parents.items() for x in (F.lit(k), _children(v))))


def shard_of(tree: Tree, *key: Column) -> Column:
    """The shard a key belongs to: a function of the key and the tree alone.

    Null keys are keys like any other: they all go to one shard.
    """
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}
    region = _winner(list(key), "region", _children(tree))
    rack = _winner(list(key), "rack", F.element_at(_lookup(tree), region))
    return _winner(list(key), "shard", F.element_at(_lookup(racks), rack))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document with its shard, its place there and its shard after growth.

    ``size`` is the text's UTF-8 bytes plus 16 (null text: 16), ``text_crc32`` its
    unsigned checksum, ``slot`` a gapless number from 0 within the shard, and
    ``grown_shard`` the shard if there were one more. Rows repeating a ``doc_id``
    share its shard and take a slot each. Other columns are not read.
    """
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text_or_empty(), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(shard_tree(shards), key).alias("shard"),
        shard_of(shard_tree(shards + 1), key).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), key).alias("_place"),
    )
    numbered = running_total(placed, ["shard"], ["_place", "doc_id", "text_crc32", "size"],
                             F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
