"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Words are numbered first, frequent ones low, so that n-grams take little space on their way.
Tasks count n-grams in blocks and deal them over a grid of shards, by the last word
and by the words before it, so that no frequent word fills a shard.
Each shard becomes a table of sorted n-gram hashes, and tells the shards of the next
shorter n-grams how many words precede and follow them. Scoring tasks map the tables
into memory and look up the n-grams of their documents.

Most n-grams of a large corpus occur once. Where it is known which texts will be scored, the
tables leave these out, unless a text that is not learned from holds them: an n-gram of
a learned text that no table holds is then known to occur once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import array_folder, keep_array, mapped
from shelfwise.llm.common import text_or_empty

START, END = np.uint64(1), np.uint64(2)
#: Numbers of unknown words and of starts; those of words follow.
UNKNOWN, FIRST, WORDS = 0, 1, 2
#: Tokens counted at once, tokens scored at once, which take more memory each, and
#: tokens of the corpus to a shard.
COUNT_TOKENS, SCORE_TOKENS, SHARD_TOKENS = 1_000_000, 500_000, 1_500_000
#: What is known of an n-gram: its count, which for all but the longest is how many words
#: come before it; the sum of the counts of the n-grams that it starts; and how many of
#: these count one, two, and more. The longest have only the first. These are the values of
#: an n-gram that occurs once.
ONCE = np.array([[1], [1], [1], [0], [0]])


def tokens(text: str) -> np.ndarray:
    """Hashes of the words, A-Z lower-cased, and one end."""
    words = text.encode().lower().split()
    hashes = b"".join((*map(xxhash.xxh64_digest, words), int(END).to_bytes(8)))
    return np.frombuffer(hashes, ">u8").astype(np.uint64)


def _blocks(texts: Iterable[tuple[str, bool]], order: int,
            tokens_each: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The tokens of whole texts, each after ``order - 1`` starts, how many each text has, and its mark."""
    starts, held, lengths, marks, size = np.full(order - 1, START), [], [], [], 0
    for text, mark in texts:
        own = tokens(text)
        held += starts, own
        lengths.append(len(own))
        marks.append(mark)
        size += order - 1 + len(own)
        if size >= tokens_each:
            yield np.concatenate(held), np.array(lengths), np.array(marks)
            held, lengths, marks, size = [], [], [], 0
    if held:
        yield np.concatenate(held), np.array(lengths), np.array(marks)


def _ending_at_each(run: np.ndarray, size: int) -> np.ndarray:
    """The n-gram that ends at each token, a column each; the first ones wrap around."""
    return np.stack([np.roll(run, back) for back in range(size - 1, -1, -1)])


def _joint(grams: np.ndarray) -> np.ndarray:
    """One hash for each column; a single word is its own."""
    out = grams[0]
    for word in grams[1:]:
        out = (out * np.uint64(0x9E3779B97F4A7C15)) ^ word
        out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(31)
    return out


def _shards(grams: np.ndarray, grid: int) -> np.ndarray:
    if len(grams) == 1:
        return (grams[0] % np.uint64(grid * grid)).astype(np.int64)
    before, last = (x % np.uint64(grid) for x in (_joint(grams[:-1]), grams[-1]))
    return (before * np.uint64(grid) + last).astype(np.int64)


def _starts(grams: np.ndarray) -> np.ndarray:
    """Where each distinct n-gram starts, of ordered ones."""
    new = np.ones(grams.shape[1], bool)
    new[1:] = (grams[:, 1:] != grams[:, :-1]).any(axis=0)
    return np.flatnonzero(new)


def _by_shard(grams: np.ndarray, grid: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and which of the n-grams it has, in their order."""
    shards = _shards(grams, grid).astype(np.min_scalar_type(grid * grid))  # small numbers are sorted faster
    order = np.argsort(shards, kind="stable")
    starts = _starts(shards[None, order])
    return zip(shards[order[starts]].tolist(), np.split(order, starts[1:]))


def _summed(grams: np.ndarray, fields: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, ordered by their words, and the sums of their fields."""
    if not grams.size:
        return grams, fields
    keys, base = grams[0], int(grams.max()) + 1
    for words in grams[1:]:
        if (int(keys.max()) + 1) * base >= 1 << 64:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = keys * np.uint64(base) + words
    order = np.argsort(keys)
    starts = _starts(keys[None, order])
    return grams[:, order[starts]], np.stack([np.add.reduceat(f[order], starts) for f in fields])


def _packed(array: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, all first bytes first, compressed."""
    small = np.ascontiguousarray(array, np.min_scalar_type(array.max()))
    planes = small.reshape(-1, 1).view(np.uint8).T
    return bytes([small.itemsize]) + zstandard.compress(planes.tobytes())


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(dtype)


#: N-grams on their way to a shard, and their fields. A finished shard sends its totals
#: instead, under a number below zero.
ROWS = pa.schema([("shard", pa.int64()), ("grams", pa.binary()), ("fields", pa.binary()),
                  ("size", pa.int32()), ("totals", pa.list_(pa.int64()))])
ROWS_DDL = "shard long, grams binary, fields binary, size int, totals array<long>"


def _dealt(grams: np.ndarray, fields: np.ndarray, grid: int) -> Iterator[dict]:
    """The n-grams, one row for each shard."""
    for shard, own in _by_shard(grams, grid):
        yield {"shard": shard, "grams": _packed(grams[:, own]), "fields": _packed(fields[:, own])}


def _received(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of rows that :func:`_dealt` made, and the sums of their fields."""
    grams = [_unpacked(x.as_py(), "u8").reshape(size, -1) for x in table["grams"]]
    fields = [_unpacked(x.as_py(), "i8").reshape(-1, g.shape[1]) for x, g in zip(table["fields"], grams)]
    return _summed(np.concatenate(grams, axis=1), np.concatenate(fields, axis=1))


def _count_words(grid: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((t.as_py(), True) for b in batches for t in b.column(0))
        for run, _, _ in _blocks(texts, 1, COUNT_TOKENS):
            words, times = np.unique(run, return_counts=True)
            yield pa.RecordBatch.from_pylist([*_dealt(words[None], times[None], grid)], ROWS)
    return count


def _number_words(folder: str):
    """Writes a shard of the words: their hashes, ranks by falling frequency, and how often each occurs."""
    def number(table: pa.Table) -> pa.Table:
        shard, ((words,), (times,)) = table["shard"][0].as_py(), _received(table, 1)
        ranks = np.empty(len(words), np.uint32)
        ranks[np.argsort(-times, kind="stable")] = np.arange(len(words))
        for name, array in ("keys", words), ("ranks", ranks), ("times", times):
            keep_array(folder, f"words-{shard}-{name}", array)
        return pa.Table.from_pylist([{"shard": -1, "size": 0, "totals": [int(times.sum())]}], ROWS)
    return number


def _found(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys a sorted array has, and where."""
    if not len(known):
        return np.zeros(len(keys), bool), np.empty(0, np.int64)
    near = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[near] == keys
    return hit, near[hit]


@cache
def _words(folder: str, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """What :func:`_number_words` wrote, or None for a shard without words."""
    try:
        keys = mapped(folder, f"words-{shard}-keys", "u8")
    except FileNotFoundError:
        return None
    return keys, mapped(folder, f"words-{shard}-ranks", "u4"), mapped(folder, f"words-{shard}-times", "i8")


def _numbered(folder: str, grid: int, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' numbers, how often each occurs in the learned texts, and which word each token is."""
    words, place = np.unique(run, return_inverse=True)
    numbers, times = np.full(len(words), UNKNOWN, np.uint64), np.zeros(len(words), np.int64)
    for shard, own in _by_shard(words[None], grid):
        if (known := _words(folder, shard)) is not None:
            hit, at = _found(known[0], words[own])
            ranks = known[1][at].astype(np.uint64)
            numbers[own[hit]] = ranks * np.uint64(grid * grid) + np.uint64(shard + WORDS)
            times[own[hit]] = known[2][at]
    numbers[words == START] = FIRST
    return numbers, times, place


def _count_blocks(folder: str, order: int, grid: int, whole: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t for b in batches for t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for run, lengths, learned in _blocks(texts, order, COUNT_TOKENS):
            numbers, _, place = _numbered(folder, grid, run)
            rising, ranks = np.argsort(numbers), np.empty(len(numbers), np.uint64)
            ranks[rising] = np.arange(len(ranks))  # small numbers for this block, which are sorted faster
            grams = _ending_at_each(ranks[place], order)[:, run != START]
            times = np.repeat(learned, lengths).astype(np.int64)
            fields = np.stack([times, times if whole else 1 - times])
            if not learned.all():
                known = (numbers != UNKNOWN)[place][run != START]
                grams, fields = grams[:, known], fields[:, known]
            grams, fields = _summed(grams, fields)
            yield pa.RecordBatch.from_pylist([*_dealt(numbers[rising][grams], fields, grid)], ROWS)
    return count


def _merge(folder: str, size: int, grid: int):
    """Writes a shard of the n-grams of one size, and gives its totals and what it says of shorter ones."""
    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            return table
        grams, fields = _received(table, size)
        fields, asked = fields[:-1], fields[-1] > 0
        kept = fields.any(axis=0) & (asked | (fields != ONCE[:len(fields)]).any(axis=0))
        _write_table(folder, f"{size}-{shard}", grams[:, kept], fields[:, kept])
        ends = fields[0] > 0  # others only start n-grams, those of starts alone, or are not learned
        count = fields[0, ends]
        kinds = [int((count == k).sum()) for k in (1, 2, 3, 4)]
        rows = [{"shard": -1 - shard, "size": size, "totals": [*kinds, len(count), int(count.sum())]}]
        if size > 1:
            told = ends | asked
            shorter, (before, asked) = _summed(grams[1:, told], np.stack([ends[told], asked[told]]).astype(np.int64))
            none = np.zeros_like(before)
            rows += _dealt(shorter, np.stack([before, none, none, none, none, asked]), grid)
            grams = grams[:-1, ends]  # still ordered
            if starts := _starts(grams).tolist():
                after = [np.add.reduceat(x, starts, dtype=np.int64) for x in (count, count == 1, count == 2, count > 2)]
                none = np.zeros_like(after[0])
                rows += _dealt(grams[:, starts], np.stack([none, *after, none]), grid)
        return pa.Table.from_pylist(rows, ROWS)
    return merge


def _write_table(folder: str, name: str, grams: np.ndarray, fields: np.ndarray) -> None:
    """The sorted keys, the distinct combinations of fields, and which of these each key has."""
    keys = _joint(grams)
    order = np.argsort(keys)
    _, at, which = np.unique(_joint(fields.astype(np.uint64)), return_index=True, return_inverse=True)
    keep_array(folder, f"{name}-keys", keys[order])
    keep_array(folder, f"{name}-which", which[order].astype(np.min_scalar_type(len(at))))
    keep_array(folder, f"{name}-fields", fields[:, at].astype(np.int64))


@dataclass(frozen=True)
class Model:
    """Where the tables lie and, by size of n-gram from 0, the totals that every probability needs.

    These are how many n-grams count 1, 2, 3 and 4, how many there are and the sum of their
    counts. ``tokens`` is how many were learned from. Without ``whole`` the tables lack n-grams
    that occur once, so that only the texts that were given in training can be scored.
    """

    folder: str
    order: int
    grid: int
    totals: tuple[tuple[int, ...], ...]
    tokens: int
    whole: bool

    @property
    def words(self) -> int:
        return self.totals[1][4]

    def discounts(self, size: int) -> np.ndarray:
        """What modified Kneser-Ney smoothing takes from counts 0 to 3 and more.

        Where one of the counts 1 to 4 does not occur, the usual 0.5, 1 and 1.5 stand in.
        """
        n = (0, *self.totals[size][:4])
        if not all(n[1:]):
            return np.array([0.0, 0.5, 1.0, 1.5])
        y = n[1] / (n[1] + 2 * n[2])
        return np.array([0.0, *(min(float(k), max(0.0, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3))])


def train(texts: DataFrame, order: int = 3, learned: Column | None = None) -> Model:
    """A model of the first column of ``texts``, in a new folder below the checkpoint folder.

    ``order`` is the number of words in the longest n-grams, two or more. With ``learned``, a
    condition, the model learns from the rows that meet it, takes less space, and scores
    no other texts than those of all these rows.
    """
    text = text_or_empty(texts.columns[0]).alias("text")
    marked = texts.select(text, (F.lit(True) if learned is None else learned).alias("learned"))
    letters = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grid = 1 + int((letters / 6 / SHARD_TOKENS) ** 0.5)
    folder = array_folder(texts.sparkSession, "ngram-model")
    words = marked.where("learned").select("text").mapInArrow(_count_words(grid), ROWS_DDL)
    counted = words.groupBy("shard").applyInArrow(_number_words(folder), ROWS_DDL)
    n_tokens = counted.agg(F.sum(F.col("totals")[0])).first()[0] or 0
    rows = marked.mapInArrow(_count_blocks(folder, order, grid, learned is None), ROWS_DDL)
    for size in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInArrow(_merge(folder, size, grid), ROWS_DDL)
    sums = rows.where("shard < 0").groupBy("size").agg(*(F.sum(F.col("totals")[i]) for i in range(6))).collect()
    known = {s[0]: tuple(s[1:]) for s in sums}
    totals = tuple(known.get(size, (0,) * 6) for size in range(order + 1))
    return Model(folder, order, grid, totals, n_tokens, learned is None)


def _weights(model: Model, size: int, fields: np.ndarray) -> np.ndarray:
    """A row for each column of fields: the discounted count and, but for the longest n-grams, the sum of
    the counts of those it starts and the share of it that the discounts leave to shorter ones."""
    out = np.ones((fields.shape[1], 3 if size < model.order else 1))
    out[:, 0] = fields[0] - model.discounts(size)[np.minimum(3, fields[0])]
    if size < model.order:
        total = np.maximum(1, fields[1])
        out[:, 1] = total
        out[:, 2] = np.where(fields[1] > 0, model.discounts(size + 1)[1:] @ fields[2:] / total, 1.0)
    return out


@cache
def _table(model: Model, size: int, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """A shard's keys, which weights each has, and these; None if nothing was dealt to the shard."""
    name = f"{size}-{shard}"
    try:
        fields = mapped(model.folder, f"{name}-fields", "i8").reshape(1 if size == model.order else 5, -1)
    except FileNotFoundError:
        return None
    which = mapped(model.folder, f"{name}-which", np.min_scalar_type(fields.shape[1]).str)
    return mapped(model.folder, f"{name}-keys", "u8"), which, _weights(model, size, fields)


def _looked_up(model: Model, grams: np.ndarray, once: np.ndarray) -> np.ndarray:
    """The weights of each n-gram. One without an entry occurs once where ``once`` says so, else never."""
    size, keys = len(grams), _joint(grams)
    out = _weights(model, size, np.concatenate([0 * ONCE, ONCE], axis=1)).take(once, axis=0)
    for shard, own in _by_shard(grams, model.grid):
        if (table := _table(model, size, shard)) is not None:
            known, which, weights = table
            own = own[np.argsort(keys[own])]  # keys in order are found faster
            hit, near = _found(known, keys[own])
            out[own[hit]] = weights[which[near]]
    return out


def probabilities(model: Model, run: np.ndarray, learned: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every token of ``run`` but the starts, after those before it, and how often it occurs.

    ``learned`` tells which tokens are of texts that the model learned from; a whole model does not need it.
    """
    numbers, times, place = _numbered(model.folder, model.grid, run)
    n = model.totals[1]
    few = np.array([[0], [n[5]], [n[0]], [n[1]], [n[4] - n[0] - n[1]]])
    before, chance = _weights(model, 0, few), 1 / (model.words + 1)
    lean = np.int64(not model.whole)
    once = np.broadcast_to(learned, run.shape) * lean
    for size in range(1, model.order + 1):
        if size == 1:
            found = _looked_up(model, numbers[None], (numbers >= WORDS) * lean)[place]
        else:
            before = np.roll(found, 1, axis=0)
            found = _looked_up(model, _ending_at_each(numbers[place], size), once)
        chance = found[:, 0] / before[:, 1] + before[:, 2] * chance
    return chance[run != START], times[place][run != START]


SCORE = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"


def scores(model: Model, text: Column, learned: Column) -> Column:
    """Tokens, known tokens, the smoothed unigram score and the model's score, in log10.

    Every text ends with a token of its own; null text is empty. ``learned`` tells
    whether the model learned from the text.
    """
    @F.arrow_udf(SCORE)
    def score(texts: pa.Array, marks: pa.Array) -> pa.Array:
        columns = [[], [], [], []]
        for run, lengths, own in _blocks(zip(texts.to_pylist(), marks.to_pylist()), model.order, SCORE_TOKENS):
            chance, count = probabilities(model, run, np.repeat(own, lengths + model.order - 1))
            plain = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            starts = np.cumsum(lengths) - lengths
            for out, x in zip(columns, (lengths, *(np.add.reduceat(v, starts) for v in (
                    (count > 0).astype(np.int64), plain, np.log10(chance))))):
                out.append(x)
        names, kinds = ["n_tokens", "n_known", "base_score", "score"], [pa.int64()] * 2 + [pa.float64()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*c, []]), k, safe=False) for c, k in zip(columns, kinds)], names)
    return score(text_or_empty(text), learned)


def held_out(doc_id: Column, parts: int = 10) -> Column:
    """Whether the document's id puts it into the part that is not learned from."""
    digits = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.pmod(F.crc32(F.encode(digits, "UTF-8")), F.lit(parts)) == 0


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """One row per document: doc_id, held_out, train_tokens and the counts and scores.

    The model learns from the documents that are not held out; with none of them
    every word is unknown. Repeated rows count as often as they come; other columns
    are not read.
    """
    marked = docs.select("text", "doc_id", held_out(F.col("doc_id")).alias("held_out"))
    model = train(marked, order, ~F.col("held_out"))
    return marked.select("doc_id", "held_out", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         scores(model, F.col("text"), ~F.col("held_out")).alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", "train_tokens", "s.base_score", "s.score")
