"""Documents that hold benchmark passages, found by shared character q-grams.

Any ``PIECE`` characters in a row of a benchmark item are a passage, wherever they
start; a shorter item is one as a whole. A passage of m characters that occurs with
at most e edits shares at least m + 1 - q - q * e of its q-grams with the document,
on diagonals at most e apart. Hits are counted in overlapping bands of diagonals,
and only passages that reach the bound there are aligned. Items of fewer than ``Q``
characters say nothing about where a text comes from and are not looked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import text_or_empty

Q, PIECE, EDIT_RATE = 10, 75, 0.05
BAND = 8
#: Shorter items must occur exactly and as whole words, since chance phrases come close to them.
WHOLE_CHARS = 30
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
FILTER_BITS = 22
FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("edits", pa.int32())]))
FOUND_DDL = "array<struct<item_id: long, start: long, edits: int>>"


def normal(text: str) -> np.ndarray:
    """Code points of the text with case folded and white space runs as one space."""
    folded = " ".join(text.casefold().split())
    return np.frombuffer(folded.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position."""
    n = len(chars) - Q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    wide, out = chars.astype(np.uint64), np.zeros(n, dtype=np.uint64)
    for k in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += wide[k:k + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


@dataclass
class Items:
    """A block of items and the sorted table of their q-grams."""

    ids: list[int]
    texts: list[np.ndarray]
    longest: int
    size: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray


def index(items: list[tuple[int, str]]) -> Items:
    ids, texts = [], []
    for item, text in items:
        chars = normal(text or "")
        if len(chars) >= Q:
            ids.append(item)
            texts.append(chars)
    sizes = np.minimum(PIECE, np.array([len(t) for t in texts], dtype=np.int64))
    edits = np.where(sizes < WHOLE_CHARS, 0, sizes * EDIT_RATE).astype(np.int64)
    each = [grams(t) for t in texts]
    gram = np.concatenate([*each, np.empty(0, dtype=np.uint64)])
    order = np.argsort(gram, kind="stable")
    item = np.repeat(np.arange(len(texts)), [len(g) for g in each])
    offset = np.concatenate([*(np.arange(len(g)) for g in each), np.empty(0, dtype=np.int64)])
    maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
    maybe[gram >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, texts, max(map(len, texts), default=0), sizes, edits, sizes + 1 - Q - Q * edits,
                 gram[order], item[order], offset[order], maybe)


def align(piece: np.ndarray, stretch: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn the piece into some part of the stretch, and where it ends."""
    column = np.arange(len(stretch) + 1)
    row = np.zeros(len(stretch) + 1, dtype=np.int64)
    for i, char in enumerate(piece, 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (stretch != char), row[1:] + 1)
        row = np.minimum.accumulate(best - column) + column
    end = int(row.argmin())
    return int(row[end]), end


def whole_words(chars: np.ndarray, start: int, end: int) -> bool:
    """Whether the stretch neither begins nor ends inside a word."""
    inside = lambda k: 0 < k < len(chars) and all(chr(c).isalnum() for c in chars[k - 1:k + 1])
    return not inside(start) and not inside(end)


def search(text: str, known: Items) -> list[dict]:
    """One match for each benchmark item found in the text."""
    chars = normal(text)
    hashes = grams(chars)
    at = np.flatnonzero(known.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
    if not len(at):
        return []
    low, high = (np.searchsorted(known.gram, hashes[at], side) for side in ("left", "right"))
    times = high - low
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, offset = known.item[entry], known.offset[entry]
    shift = known.longest // BAND + 2  # makes bands not negative
    span = len(chars) // BAND + shift + 1
    band = item * span + (np.repeat(at, times) - offset) // BAND + shift
    hits = np.unique(np.concatenate([band, band - 1]) * known.longest + np.tile(offset, 2))
    keys, first, counts = np.unique(hits // known.longest, return_index=True, return_counts=True)
    found: dict[int, dict] = {}
    for k in np.flatnonzero(counts >= known.needed[keys // span]):
        i = int(keys[k] // span)
        if known.ids[i] in found:
            continue
        size, edits, diagonal = int(known.size[i]), int(known.edits[i]), (int(keys[k] % span) - shift) * BAND
        offsets = hits[first[k]:first[k] + counts[k]] % known.longest
        starts = np.arange(len(known.texts[i]) - size + 1)
        shared = np.searchsorted(offsets, starts + size - Q, "right") - np.searchsorted(offsets, starts)
        best = np.argsort(-shared, kind="stable")
        for start in best[shared[best] >= known.needed[i]].tolist():
            begin = max(0, diagonal + start - edits)
            stretch = chars[begin:max(0, diagonal + 2 * BAND + start + size + edits)]
            distance, end = align(known.texts[i][start:start + size], stretch)
            if distance <= edits and (size >= WHOLE_CHARS or whole_words(chars, begin + end - size, begin + end)):
                found[known.ids[i]] = {"item_id": known.ids[i], "edits": distance,
                                       "start": begin + max(0, end - size)}
                break
    return list(found.values())


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about ``BLOCK_CHARS`` characters, each small enough to send out."""
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [items.where(part == i) for i in range(parts)]


def _finder(items: DataFrame, text: Column) -> Column:
    known = items.sparkSession.sparkContext.broadcast(index([tuple(r) for r in items.collect()]))

    @F.arrow_udf(FOUND_DDL)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array((search(t.as_py(), known.value) for t in texts), FOUND)
    return find(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, start and edits.

    Both describe the passage of the item that shares most with the document.
    ``start`` counts characters of the text after case folding and with white space
    runs as one space. Null texts hold nothing; repeated items and rows give a row
    each; other columns are not read. The benchmark is searched for block by block.
    """
    parts = [docs.select("doc_id", F.explode(_finder(items, text_or_empty())).alias("found"))
             .select("doc_id", "found.*") for items in _blocks(benchmark)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    for items in _blocks(benchmark):
        docs = docs.where(F.size(_finder(items, text_or_empty())) == 0)
    return docs
