"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into ``BLOCKS`` blocks. Two of them that differ in at most
``max_bits`` bits agree in at least ``BLOCKS - max_bits`` blocks, so joining on
every choice of that many blocks meets all close pairs; the distance is then
checked. Equal fingerprints are one row throughout, so copies make no pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved, text_or_empty
from shelfwise.llm.components import components

BLOCKS = 6
#: Shingles hashed at once, which bounds the memory of very long texts.
CHUNK = 100_000


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of the text's word shingles; zero without words."""
    words = text.encode().lower().split()
    count, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle + 1)
    if not words:
        return 0
    for first in range(0, total, CHUNK):
        part = words[first:first + CHUNK + shingle - 1]
        line = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = [0, *ends[:-1].tolist()]
        stops = (ends[min(shingle, len(part)) - 1:] - 1).tolist()
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, stops)],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())
    return simhash(text)


def _masks(max_bits: int) -> list[int]:
    """Signed masks of each choice of blocks that a close pair may agree in."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs a < b of the distinct values of ``fp`` that differ in at most ``max_bits`` bits."""
    masks = _masks(max_bits)
    keys = saved(prints.select("fp", F.posexplode(F.array(
        *(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "part")), "blocks")
    a, b = keys.alias("a"), keys.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)))
    return a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.part") == F.col("b.part"))
                  & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differ) <= max_bits)
                  & (first == F.col("a.choice"))).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Adds to each row with ``doc_id`` and ``fp`` its ``component_id`` and ``root``, the group's own fingerprint."""
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    roots = components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = saved(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")),
                   "simhash-roots")
    classes = saved(rooted.select("fp", "root").join(
        rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "root"), "simhash-classes")
    return prints.join(classes, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``.

    The component is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits. Texts without words have fingerprint zero and are linked like
    any other. Repeated rows get the same result each; other columns are not read.
    """
    prints = saved(docs.select("doc_id", fingerprints(text_or_empty(), shingle).alias("fp")), "simhash")
    return _grouped(prints, max_bits).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near copies: that with the smallest ``doc_id``.

    Rows are told apart by themselves, not by their ids: different texts under one
    ``doc_id``, or without any, are each kept unless they are copies. A row without an
    id stays only if no copy has one; of equal ids in a group, any one row stays.
    """
    # Stored, so that every later read sees the same row numbers.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    prints = saved(rows.select("row", "doc.doc_id", fingerprints(text_or_empty("doc.text"), shingle).alias("fp")),
                   "simhash")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = _grouped(prints, max_bits).groupBy("root").agg(F.min(order)["row"].alias("row"))
    # One bit a row: small enough to be sent to the documents, so that their texts are not shuffled.
    bits = saved(first.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("firsts")), "firsts")
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("firsts", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(bits, "bucket").where(
        F.getbit(byte, (place % 8).cast("int")) == 1).select("doc.*")
