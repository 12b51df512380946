"""Removal of long byte strings that occurred before, by merged Burrows-Wheeler transforms.

Every window of ``LENGTH`` bytes belongs to the smallest hash among its 16-byte
grams. Equal windows share that hash, so runs of windows are dealt to cells by it
and all equal windows meet; runs whose hash occurs once in the corpus stay at home.
In a cell the texts of the runs form shards. Each shard is transformed by itself,
and the transforms are merged by refining their interleave one character at a
time: slots whose suffixes share a prefix stay in one block, and the blocks left
after ``LENGTH`` rounds are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import array_folder, joined, mapped, write_array
from shelfwise.llm.common import saved, text_or_empty

LENGTH, GRAM = 100, 16
#: Grams of a window.
GRAMS = LENGTH - GRAM + 1
#: Bytes of text scanned at once, bytes of the corpus to a cell, and bytes of a cell's texts to a transform.
BLOCK_BYTES, CELL_BYTES, SHARD_BYTES = 16_000_000, 6_000_000, 64_000


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at every position."""
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= eight[8:] + (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _over_windows(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` over each ``GRAMS`` neighbouring values."""
    width = 1
    while width < GRAMS:
        step = min(width, GRAMS - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest hash, first window and window count of each run of windows that share it."""
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2)
    least = _over_windows(np.minimum, grams(data))
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, len(least)))


def smallest_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every gram that is the smallest of some window, in text order.

    A run whose smallest hash stands at two positions may repeat itself, and gives it twice.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    hashes = grams(data)
    edge = np.zeros(GRAMS - 1, np.uint64)
    least = np.concatenate([edge, _over_windows(np.minimum, hashes), edge])
    return hashes[_over_windows(np.maximum, least) == hashes]


def may_repeat_itself(texts: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Whether the text's key, its smallest hash, stands at two positions or more."""
    sizes = np.array([len(t) for t in texts])
    hashes = grams(np.frombuffer(b"".join(texts), np.uint8))
    found = hashes == np.repeat(keys, sizes)[:len(hashes)]
    return np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64) > 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            yield doc.as_py(), np.frombuffer(text.as_py().encode(), np.uint8)


def _by_cell(keys: np.ndarray, cells: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the positions of its keys, from one sort however many cells there are."""
    cell = keys % np.uint64(cells)
    order = np.argsort(cell, kind="stable")
    cuts = np.flatnonzero(np.diff(cell[order])) + 1
    for own in np.split(order, cuts) if len(keys) else ():
        yield int(cell[own[0]]), own


def _ship_hashes(cells: int):
    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            dealt = [(cell, keys[own].tobytes()) for cell, own in _by_cell(keys, cells)]
            return pa.RecordBatch.from_arrays([
                pa.array([cell for cell, _ in dealt], pa.int32()),
                pa.array([own for _, own in dealt], pa.binary())], ["cell", "keys"])
        for _, data in _texts(batches):
            held.append(smallest_hashes(data))
            size += len(data)
            if size > BLOCK_BYTES:
                yield block()
                held, size = [], 0
        if held:
            yield block()
    return ship


def _write_repeated(folder: str):
    def write(table: pa.Table) -> pa.Table:
        keys, times = np.unique(joined(table["keys"], "<u8"), return_counts=True)
        return pa.table({"cell": table["cell"][:1],
                         "file": [write_array(folder, "repeated", keys[times > 1])]})
    return write


SEGMENTS = pa.schema([("cell", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()),
                      ("which", pa.binary()), ("keys", pa.binary()), ("texts", pa.list_(pa.binary()))])
SEGMENTS_DDL = "cell int, docs binary, starts binary, which binary, keys binary, texts array<binary>"


def _ship_segments(folder: str, files: dict[int, str], cells: int):
    """Deals the runs with repeated hashes to cells; a block sends each text once."""
    def repeated(keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), dtype=bool)
        for cell, own in _by_cell(keys, cells):
            known = mapped(folder, files[cell], "<u8")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                out[own] = known[at] == keys[own]
        return out

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list, list, dict]] = {}
        size = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "cell": cell, "docs": np.array(docs, "<i8").tobytes(), "starts": np.array(starts, "<i8").tobytes(),
                "which": np.array(which, "<i4").tobytes(), "texts": list(texts),
                "keys": np.array([k for k, _ in texts.values()], "<u8").tobytes()}
                for cell, (docs, starts, which, texts) in held.items()], SEGMENTS)
        todo: list[tuple[int, bytes, tuple]] = []

        def sort_in() -> None:
            if not todo:
                return
            keep = repeated(np.concatenate([r[0] for _, _, r in todo]))
            done = 0
            for doc, data, (keys, first, windows) in todo:
                mine = keep[done:done + len(keys)]
                done += len(keys)
                for key, a, n in zip(keys[mine].tolist(), first[mine].tolist(), windows[mine].tolist()):
                    docs, starts, which, texts = held.setdefault(key % cells, ([], [], [], {}))
                    docs.append(doc)
                    starts.append(a)
                    which.append(texts.setdefault(data[a:a + n + LENGTH - 1], (key, len(texts)))[1])
            todo.clear()
        for doc, data in _texts(batches):
            todo.append((doc, data.tobytes(), runs(data)))
            size += len(data)
            if size > BLOCK_BYTES:
                sort_in()
                yield block()
                held, size = {}, 0
        sort_in()
        if held:
            yield block()
    return ship


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the text's rotations by ``LENGTH`` bytes or more, and the byte before each."""
    n = len(text)
    turned = np.resize(text, n + 8)
    start = np.ndarray(n, ">u8", turned, strides=(1,)).astype(np.uint64)
    order, depth = np.argsort(start), 8
    rank = _ranks(start, order)
    while depth <= LENGTH and rank[order[-1]] < n - 1:
        start = rank * np.uint64(n) + np.roll(rank, -depth)
        order, depth = np.argsort(start), 2 * depth
        rank = _ranks(start, order)
    return order, text[order - 1]


def _ranks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    ranked, rank = values[order], np.empty(len(order), np.uint64)
    rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
    return rank


def merge(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The interleave of the shards' rotations and each slot's common prefix with the one before.

    Prefixes count up to ``LENGTH``. A round reads the shards' transforms in the
    present order and sorts the slots by these bytes, which sorts the rotations by
    one byte more.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    whole, common = np.concatenate(transforms), np.zeros(len(shard), dtype=np.int8)
    block = np.zeros(len(shard), dtype=np.int32)
    for _ in range(LENGTH):
        before = whole
        if len(transforms) > 1:
            before = np.empty_like(whole)
            before[np.argsort(shard, kind="stable")] = whole
        order = np.argsort(before, kind="stable")
        shard, before, block = shard[order], before[order], block[order]
        new = np.concatenate([[True], (before[1:] != before[:-1]) | (block[1:] != block[:-1])])
        common += ~new
        block = np.cumsum(new, dtype=np.int32)
    return shard, common


def stretches(texts: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and length of the parts that may hold a string found twice.

    All 32-byte grams of such a string occur twice in texts of one key, so a part is
    a row of enough grams that do.
    """
    data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(max(0, len(data) - 31), np.uint64)
    for k in (0, 8, 16, 24):
        hashes ^= eight[k:k + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes ^= np.repeat(keys, [len(t) + 1 for t in texts])[:len(hashes)]
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(data) + 1, dtype=np.int8)
    twice[order] = np.append(same, False) | np.insert(same, 0, False)
    ends = np.cumsum([len(t) + 1 for t in texts])
    for k in range(32):  # grams that reach over the end of their text
        twice[np.maximum(0, ends - 1 - k)] = 0
    edges = np.flatnonzero(np.diff(twice, prepend=np.int8(0)))
    first, length = edges[::2], edges[1::2] - edges[::2] + 31
    first, length = first[length >= LENGTH], length[length >= LENGTH]
    text = np.searchsorted(ends, first, "right")
    return text, first - (ends - [len(t) + 1 for t in texts])[text], length


def repeated_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, text and offset of every string of ``LENGTH`` bytes found twice or more."""
    shards, sizes = [[]], 0
    for i, text in enumerate(texts):
        if sizes > SHARD_BYTES:
            shards.append([])
            sizes = 0
        shards[-1].append(i)
        sizes += len(text) + 1
    parts, befores, which, offset = [], [], [], []
    for shard in shards:
        order, before = transform(np.frombuffer(b"".join(texts[i] + b"\xff" for i in shard), np.uint8))
        lengths = np.array([len(texts[i]) + 1 for i in shard])
        text_of = np.repeat(np.arange(len(shard)), lengths)[order]
        which.append(np.array(shard)[text_of])
        offset.append(order - (np.cumsum(lengths) - lengths)[text_of])
        befores.append(before)
        parts.append(len(order))
    shard, common = merge(befores)
    slots = np.argsort(shard, kind="stable")
    text, at = np.empty(len(slots), np.int64), np.empty(len(slots), np.int64)
    text[slots], at[slots] = np.concatenate(which), np.concatenate(offset)
    group = np.cumsum(common < LENGTH)
    inside = at + LENGTH <= np.array([len(t) for t in texts])[text]  # not over the end of its text
    many = inside & (np.bincount(group[inside], minlength=group[-1] + 1)[group] > 1)
    return group[many], text[many], at[many]


def _firsts(which: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: np.ndarray) -> tuple:
    """Of equal strings, numbered ``which``: where each comes first, and the spans of the others."""
    order = np.lexsort((starts, docs, which))
    docs, starts, which = docs[order], starts[order], which[order]
    first = np.flatnonzero(np.diff(which, prepend=-1))
    leader = first[np.cumsum(np.diff(which, prepend=-1) > 0) - 1]
    later = (docs != docs[leader]) | (starts != starts[leader])
    return docs[first], starts[first], (docs[later], starts[later], (starts + length[which])[later])


def _find_removed(table: pa.Table) -> pa.Table:
    """The windows of a cell that occurred before, as (start, end) pairs of each document."""
    known: dict[bytes, int] = {}
    keys: list[int] = []
    which = []
    for own, texts, own_keys in zip(table["which"], table["texts"], table["keys"]):
        ids = []
        for text, key in zip(texts.as_py(), np.frombuffer(own_keys.as_py(), "<u8").tolist()):
            ids.append(known.setdefault(text, len(known)))
            if ids[-1] == len(keys):
                keys.append(key)
        which.append(np.array(ids)[np.frombuffer(own.as_py(), "<i4")])
    docs, starts, which = joined(table["docs"], "<i8"), joined(table["starts"], "<i8"), np.concatenate(which)
    texts, length = list(known), np.array([len(t) for t in known])
    docs, starts, again = _firsts(which, docs, starts, length)
    gone = [again]
    own = np.array(keys, np.uint64)
    _, same, sharing = np.unique(own, return_inverse=True, return_counts=True)
    alone = (sharing[same] == 1) & ~may_repeat_itself(texts, own)
    texts, docs, starts = [t for t, x in zip(texts, alone) if not x], docs[~alone], starts[~alone]
    if texts:
        text, offset, size = stretches(texts, own[~alone])
        parts: dict[bytes, int] = {}
        which = np.array([parts.setdefault(texts[t][a:a + n], len(parts)) for t, a, n in zip(
            text.tolist(), offset.tolist(), size.tolist())], np.int64)
        docs, starts, again = _firsts(which, docs[text], starts[text] + offset,
                                      np.array([len(t) for t in parts], np.int64))
        gone.append(again)
        if parts:
            group, text, at = repeated_strings(list(parts))
            *_, again = _firsts(group, docs[text], starts[text] + at, np.full(group.max(initial=0) + 1, LENGTH))
            gone.append(again)
    doc, start, end = (np.concatenate(x) for x in zip(*gone))
    order = np.lexsort((start, doc))
    doc, spans = doc[order], np.stack([start[order], end[order]], axis=1)
    own, cuts = np.unique(doc, return_index=True)
    return pa.table({"doc": pa.array(own, pa.int64()), "spans": pa.array(
        [joined_spans(spans[a:b]).tobytes() for a, b in zip(cuts, [*cuts[1:], len(doc)])], pa.binary())})


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, end) pairs with those that touch or overlap made one."""
    if not len(spans):
        return spans
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], axis=1)


KEPT = "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>"


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf(KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def rows() -> Iterator[dict]:
            for text, parts in zip(texts, spans):
                data = text.as_py().encode()
                pairs = np.frombuffer(b"".join(parts.as_py() or ()), "<i8").reshape(-1, 2)
                pairs = joined_spans(pairs[np.argsort(pairs[:, 0], kind="stable")]).tolist()
                edges = [0, *(x for pair in pairs for x in pair), len(data)]
                yield {"n_bytes": len(data), "n_removed": sum(b - a for a, b in pairs), "n_spans": len(pairs),
                       "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))}
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array(rows(), pa.struct(kinds))
    return cut(text, spans)


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, text): ``doc`` is the document's place in the order of ids, its own for each text.

    Usually that is ``doc_id`` itself. Only where different texts share an id, or have
    none, are all documents numbered anew, by id and then by a hash of the text.
    """
    texts = docs.select("doc_id", F.col("doc_id").cast("long").alias("doc"), text_or_empty().alias("text"))
    keys = texts.select("doc", F.xxhash64("text").alias("hash"))
    shared = keys.groupBy("doc").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    if shared.where("doc IS NULL OR low != high").isEmpty():
        return texts
    # Rows are sorted over all partitions, whose numbers these ids begin with.
    places = saved(keys.distinct().orderBy("doc", "hash").select(
        F.col("doc").alias("id"), "hash", F.monotonically_increasing_id().alias("place")), "document-places")
    return texts.join(places, F.col("doc").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))).select(
        "doc_id", F.col("place").alias("doc"), "text")


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    Every byte covered by a string of ``LENGTH`` bytes that also starts earlier, in a
    smaller ``doc_id`` or before in the same text, is removed. Null text is empty; a
    null ``doc_id`` is the smallest. Different texts under one id are documents of their
    own, in a fixed order; repeated rows are one document and get the same result each.
    Other columns are not read.
    """
    spark = docs.sparkSession
    texts = _numbered(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells, folder = 1 + size // CELL_BYTES, array_folder(spark, "repeated-grams")
    plain = texts.select("doc", "text")
    written = (plain.mapInArrow(_ship_hashes(cells), "cell int, keys binary").groupBy("cell")
               .applyInArrow(_write_repeated(folder), "cell int, file string").collect())
    files = {row.cell: row.file for row in written}
    spans = (plain.mapInArrow(_ship_segments(folder, files, cells), SEGMENTS_DDL).groupBy("cell")
             .applyInArrow(_find_removed, "doc long, spans binary")
             .groupBy("doc").agg(F.collect_list("spans").alias("spans")))
    return (texts.join(spans, "doc", "left").select("doc_id", _cut(F.col("text"), F.col("spans")).alias("cut"))
            .select("doc_id", "cut.*"))
