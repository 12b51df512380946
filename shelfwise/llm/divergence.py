"""How far the sources of each language differ in the terms they use.

A term's share in a group of documents depends only on how often it occurs there,
its count level. One indicator column per (group, level) marks the terms at that
level, and the product of these columns with their transpose holds, for every two
groups, how many terms stand at each pair of levels. The divergence of two groups is
then priced once for each pair of levels instead of once for each term.

A share is ``1 + floor(10**9 * (count + 1) / (all counts + all terms))``, and a term
adds ``floor((p - q)**2 / q)``. Everything is exact in 64 bits for groups of up to
2.8e14 terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import saved, text_or_empty

#: Ten to the ninth as two factors, so that a share is found by two short divisions.
SCALE = (31_250, 32_000)
#: Groups multiplied at once, and the most indicator columns and fewest terms of a product.
TILE, COLUMNS, FEW_TERMS = 64, 128, 32
#: Terms counted in a task before it hands on what it has.
HELD_TERMS = 500_000

_OTHER = bytes(b for b in range(128) if chr(b) not in string.ascii_letters)
TERM_BYTES = bytes.maketrans(string.ascii_uppercase.encode() + _OTHER,
                             string.ascii_lowercase.encode() + b" " * len(_OTHER))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and characters beyond ASCII, with only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def _term_counts(docs: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """(lang_no, group, term, docs, n), summed within each task only."""
    number = {g: i for i, g in enumerate(groups)}
    lang_no = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in groups))}

    def rows(held: dict[int, Counter], docs: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for group, found in held.items():
            if found:
                yield pa.record_batch({
                    "lang_no": pa.repeat(pa.scalar(lang_no[groups[group][0]], pa.int32()), len(found)),
                    "group": pa.repeat(pa.scalar(group, pa.int32()), len(found)),
                    "term": pa.array(found, pa.binary()).cast(pa.string()),
                    "docs": pa.array([docs[group][t] for t in found], pa.int64()),
                    "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                group, found = number[lang, source], terms(text)
                held[group].update(found)
                docs[group].update(set(found))
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from rows(held, docs)
                    held.clear()
                    docs.clear()
        yield from rows(held, docs)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang_no int, group int, term string, docs long, n long")


def share(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    whole, rest = np.divmod((counts + 1) * SCALE[0], size)
    return 1 + whole * SCALE[1] + rest * SCALE[1] // size


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: str, size: str) -> Column:
    """``share`` as a Spark expression."""
    scaled, size = (F.col(count) + 1) * SCALE[0], F.col(size)
    return 1 + _div(scaled, size) * SCALE[1] + _div(scaled % size * SCALE[1], size)


def levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (group, count) pairs, by group, and which pair each cell holds."""
    top = counts.max(initial=0) + 1
    keys, cells = np.unique(counts + top * np.arange(counts.shape[1]), return_inverse=True)
    return keys // top, keys % top, cells.reshape(counts.shape)


def indicators(cells: np.ndarray, columns: int) -> np.ndarray:
    marks = np.zeros((len(cells), columns), dtype=np.float32)  # exact below 2**24 terms
    np.put_along_axis(marks, cells, 1, axis=1)
    return marks


def tile_sums(left: np.ndarray, right: np.ndarray, left_size: np.ndarray,
              right_size: np.ndarray) -> np.ndarray:
    """For every pair of columns, the summed divergence of the left from the right one.

    Both hold counts, a row for each term. Terms are halved until few levels are
    left, since a product costs the square of their number.
    """
    (group, count, cells), (other, other_count, other_cells) = levels(left), levels(right)
    if len(left) > FEW_TERMS and max(len(group), len(other)) > COLUMNS:
        half = len(left) // 2
        return (tile_sums(left[:half], right[:half], left_size, right_size)
                + tile_sums(left[half:], right[half:], left_size, right_size))
    joint = indicators(cells, len(group)).T @ indicators(other_cells, len(other))
    i, j = np.nonzero(joint)
    p, q = share(count, left_size[group])[i], share(other_count, right_size[other])[j]
    sums = np.zeros((left.shape[1], right.shape[1]), dtype=np.int64)
    np.add.at(sums, (group[i], other[j]), joint[i, j].astype(np.int64) * ((p - q) ** 2 // q))
    return sums


def _pair_sums(kept: DataFrame, first: list[int], sizes: list[int]) -> DataFrame:
    """(a, b, value) for the groups of each language, summed over all kept terms.

    ``first`` has each language's first group and ends with the number of groups.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.array(sizes, dtype=np.int64)
        for batch in batches:
            langs, lists = batch["lang_no"].to_numpy(), batch["counts"]
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            group, n = (c.to_numpy() for c in lists.flatten().flatten())
            for lang in np.unique(langs).tolist():
                low, high = first[lang], first[lang + 1]
                of, at = np.flatnonzero(langs == lang), langs[row] == lang
                place = np.cumsum(langs == lang) - 1
                step = max(FEW_TERMS, 2**22 // (high - low))
                for start in range(0, len(of), step):
                    here = at & (place[row] >= start) & (place[row] < start + step)
                    counts = np.zeros((min(step, len(of) - start), high - low), dtype=np.int64)
                    counts[place[row[here]] - start, group[here] - low] = n[here]
                    yield from tiles(counts, size[low:high], low)

    def tiles(counts: np.ndarray, size: np.ndarray, low: int) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(size), TILE):
            for b in range(0, len(size), TILE):
                left, right = slice(a, a + TILE), slice(b, b + TILE)
                sums = tile_sums(counts[:, left], counts[:, right], size[left], size[right])
                i, j = np.nonzero(sums)
                yield pa.record_batch({"a": pa.array(i + a + low, pa.int32()),
                                       "b": pa.array(j + b + low, pa.int32()), "value": sums[i, j]})

    return (kept.select("lang_no", "counts").mapInArrow(multiply, "a int, b int, value long")
            .groupBy("a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """One row per compared item: lang, source, part, item, value and rank.

    ``pair`` rows compare a source with each other source of its language, over all
    terms found in at least ``min_docs`` documents of the language. ``term`` rows are
    the ``top_terms`` terms that a source uses more than its language does. Ranks go by
    falling value, then item. Nulls count as empty; other columns are not read, and
    repeated rows count each time.
    """
    spark = docs.sparkSession
    docs = docs.select(*(text_or_empty(c).alias(c) for c in ("lang", "source", "text")))
    # The result has a row for every two groups of a language, so their list is far smaller.
    groups = sorted(map(tuple, docs.select("lang", "source").distinct().collect()))
    langs = [lang for lang, _ in groups]
    first = [i for i, lang in enumerate(langs) if i == 0 or lang != langs[i - 1]] + [len(groups)]

    # Dealt by term once: both sums and the list of a term's groups need no other shuffle.
    kept = saved(
        _term_counts(docs, groups).repartition("lang_no", "term")
        .groupBy("lang_no", "term", "group").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        .groupBy("lang_no", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("total"),
            F.collect_list(F.struct("group", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs).sortWithinPartitions("lang_no", "total"), "term-counts")
    cells = kept.select("lang_no", "term", "total", F.inline("counts"))
    used = dict(map(tuple, kept.groupBy("lang_no").count().collect()))
    counted = dict(map(tuple, cells.groupBy("group").agg(F.sum("n")).collect()))
    sizes, rows = [], []
    for lang, (low, high) in enumerate(zip(first, first[1:])):
        whole = sum(counted.get(g, 0) for g in range(low, high)) + used.get(lang, 0)
        for g in range(low, high):
            sizes.append(counted.get(g, 0) + used.get(lang, 0))
            rows.append((g, *groups[g], sizes[-1], whole))
    named = spark.createDataFrame(rows, "group int, lang string, source string, size long, whole long")

    a, b = named.alias("a"), named.alias("b")
    pairs = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.group") != F.col("b.group")))
             .select("a.lang", "a.source", F.col("a.group").alias("a"), F.col("b.group").alias("b"),
                     F.lit("pair").alias("part"), F.col("b.source").alias("item"))
             .join(_pair_sums(kept, first, sizes), ["a", "b"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0))))
    p, q = F.col("p"), F.col("q")
    typical = (cells.join(named, "group")
               .withColumns({"p": _share("n", "size"), "q": _share("total", "whole")}).where(p > q)
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _div((p - q) * (p - q), q).alias("value")))
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return (pairs.select(*columns, rank)
            .unionByName(typical.select(*columns, rank).where(F.col("rank") <= top_terms)))
