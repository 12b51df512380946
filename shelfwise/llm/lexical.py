"""Exact ranked search: the best documents of every item by weighted shared terms.

Documents and items are points whose coordinates are terms, and a score is a sum of
products of coordinates, none negative. Both sides are put into binary trees whose
nodes hold the largest value of each coordinate below them. The product of two nodes
is thus a bound on every score between them: a whole batch of documents is passed
over for a group of items once that bound is below the weakest of the items' current
k-th best scores. Nothing that could still enter a result is ever skipped.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import saved, text_or_empty

#: Characters of item text looked up in one pass over the documents.
BLOCK_CHARS = 200_000
#: Documents and items in a leaf, and cells of one batch's table of documents and terms.
LEAF, BATCH_CELLS = 16, 4_000_000
#: Documents searched first, so that all tasks start with a k-th best score.
FIRST_DOCS = 20_000

_KEPT = string.ascii_letters + string.digits
_OTHER = bytes(b for b in range(128) if chr(b) not in _KEPT)
TERM_BYTES = bytes.maketrans(string.ascii_uppercase.encode() + _OTHER,
                             string.ascii_lowercase.encode() + b" " * len(_OTHER))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Node:
    """A group of points: the largest value of each coordinate, and what lies below."""

    most: np.ndarray
    rows: np.ndarray
    below: list[Node] = field(default_factory=list)
    #: Coordinates that are not zero; used for items, which have few.
    used: np.ndarray | None = None


def tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Halves the rows by whichever of two distant ones they are closer to, down to ``LEAF`` rows."""
    if len(rows) <= LEAF:
        most = points[rows].max(axis=0)
        return Node(most, rows, used=np.flatnonzero(most))
    lengths = np.maximum(np.linalg.norm(points[rows], axis=1), 1)
    one = rows[np.argmin(points[rows] @ points[rows[0]] / lengths)]
    other = rows[np.argmin(points[rows] @ points[one] / lengths)]
    side = points[rows] @ (points[one] / max(1, np.linalg.norm(points[one]))
                           - points[other] / max(1, np.linalg.norm(points[other]))) / lengths
    order = rows[np.argsort(side, kind="stable")]
    below = [tree(points, half) for half in np.array_split(order, 2)]
    most = np.maximum(below[0].most, below[1].most)
    return Node(most, rows, below, np.flatnonzero(most))


class Best:
    """The ``k`` best (score, document) pairs of each item so far, equal scores by document."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.copy()
        self.found = [np.empty((0, 2), dtype=np.int64) for _ in floor]

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.floor[item]
        if good.any():
            rows = np.concatenate([self.found[item], np.column_stack([scores[good], docs[good]])])
            rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))][:self.k]
            self.found[item] = rows
            if len(rows) == self.k:
                self.floor[item] = max(self.floor[item], rows[-1, 0])


def search(docs: Node, items: Node, values: np.ndarray, weights: np.ndarray, ids: np.ndarray,
           best: Best) -> None:
    """Scores all pairs below the two nodes that can still enter an item's best."""
    # Sums of floats may be off by a little, so the bound is raised by more than that.
    bound = float(docs.most[items.used] @ items.most[items.used]) * (1 + 1e-9)
    if bound < best.floor[items.rows].min():
        return
    if docs.below and (len(docs.rows) >= len(items.rows) or not items.below):
        for node in docs.below:
            search(node, items, values, weights, ids, best)
    elif items.below:
        for node in items.below:
            search(docs, node, values, weights, ids, best)
    else:
        near = values[np.ix_(docs.rows, items.used)].astype(np.int64)
        scores = near @ weights[np.ix_(items.rows, items.used)].T
        for item, column in zip(items.rows.tolist(), scores.T):
            best.add(item, column, ids[docs.rows])


def _count_terms(docs: DataFrame, known: Broadcast) -> DataFrame:
    """(doc_id, n, terms, counts): all terms counted, and those that items use listed by number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, used, times = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py())
                counts = Counter(found)
                shared = sorted((number[t], counts[t]) for t in counts.keys() & number.keys())
                sizes.append(len(found))
                used.append([t for t, _ in shared])
                times.append([n for _, n in shared])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                                   "terms": pa.array(used, pa.list_(pa.int32())),
                                   "counts": pa.array(times, pa.list_(pa.int64()))})

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _ranked(counted: DataFrame, index: Broadcast, floor: np.ndarray, size: tuple[int, int], k: int) -> DataFrame:
    """(item, doc_id, score, rank): each item's ``k`` best among the counted documents."""
    total, length = size

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, root = index.value
        best, step = Best(floor, k), max(LEAF, BATCH_CELLS // weights.shape[1])
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                lists = batch["terms"]
                row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
                tf = batch["counts"].flatten().to_numpy()
                m = np.array([75 + 25 * n * total // length for n in batch["n"].to_pylist()], dtype=np.int64)
                values = np.zeros((len(batch), weights.shape[1]), dtype=np.float32)  # exact: below 10**6
                values[row, lists.flatten().to_numpy()] = 10**9 * tf // (1000 * tf + 12 * m[row])
                ids = batch["doc_id"].fill_null(2**63 - 1).to_numpy()
                search(tree(values, np.arange(len(batch))), root, values, weights, ids, best)
        for item, rows in enumerate(best.found):
            yield pa.record_batch({"item": pa.repeat(pa.scalar(item, pa.int32()), len(rows)),
                                   "doc_id": rows[:, 1].copy(), "score": rows[:, 0].copy()})

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (counted.where("size(terms) > 0").select("doc_id", "n", "terms", "counts")
            .mapInArrow(find, "item int, doc_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k))


def _blocks(items: DataFrame) -> list[DataFrame]:
    """The items in parts of about ``BLOCK_CHARS`` characters, each small enough to send out."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [items.where(part == i) for i in range(parts)]


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    ids, wanted = [], []
    for item, text in items.select("item_id", F.col("text").cast("binary")).collect():
        ids.append(item)
        wanted.append(Counter(terms(bytes(text))))
    number = {t: i for i, t in enumerate(dict.fromkeys(t for found in wanted for t in found))}
    counted = saved(_count_terms(docs, spark.sparkContext.broadcast(number)), "document-terms")
    total, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weight = [math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(number))]

    weights = np.zeros((len(ids), max(1, len(number))), dtype=np.int64)
    for i, found in enumerate(wanted):
        for t, times in found.items():
            weights[i, number[t]] = weight[number[t]] * times
    root = tree(weights.astype(np.float64), np.arange(len(ids))) if ids else Node(weights, np.arange(0))
    index = spark.sparkContext.broadcast((weights, root))
    floor = np.ones(len(ids), dtype=np.int64)
    if total > FIRST_DOCS and ids:
        first = _ranked(counted.sample(FIRST_DOCS / total, seed=1), index, floor, (total, length), k)
        for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
            floor[item] = score
    named = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return (_ranked(counted, index, floor, (total, length), k).join(named, "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank from 1, doc_id and score.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and counts for less the
    more often it is repeated and the longer the document is. Documents that share no
    weighty term score zero and are left out. Null texts hold no terms; repeated items
    and rows are ranked each, and a missing ``doc_id`` comes last among equal scores.
    Other columns are not read. Items are searched for block by block.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    parts = [_search_block(docs, block, k) for block in _blocks(
        items.select(F.col("item_id").cast("long"), text_or_empty().alias("text")))]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
