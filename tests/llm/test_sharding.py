import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from shelfwise.llm.sharding import assign_shards, shard_of, shard_tree


@pytest.fixture(scope="module")
def rows(spark):
    # Made up: null and empty texts, repeated rows, a null id, and clashing column names.
    docs = [(i, f"tëxt {i}" if i % 7 else None, "x", i) for i in range(4000)]
    docs += [(5, "tëxt 5", "x", 0), (None, "", "x", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, shard string, slot long")
    return [r.asDict() for r in assign_shards(df).collect()]


def test_every_row_has_a_gapless_slot(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(40)) and len(rows) == 4002
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sizes_and_checksums(rows):
    for r in rows:
        text = f"tëxt {r['doc_id']}" if r["doc_id"] is not None and r["doc_id"] % 7 else ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))


def test_a_new_shard_takes_rows_only_into_itself(rows):
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert moved and {r["grown_shard"] for r in moved} == {40}
    assert 50 < len(moved) < 150  # 1/41 of 4,002 rows is 98


def test_a_changed_weight_moves_rows_only_with_its_subtree(spark):
    before, after = shard_tree(16), shard_tree(16)
    after[0][0][1] = 3.0
    df = spark.range(5000)
    got = df.select(shard_of(before, df.id).alias("a"), shard_of(after, df.id).alias("b")).collect()
    assert all(r.b < 8 for r in got if r.a != r.b)  # region 0 holds shards 0 to 7
    share = Counter(r.b for r in got)
    assert share[1] > 2 * share[0]


def descend(tree, key):
    """The shard by plain draws at each level."""
    total = lambda node: sum(map(total, node.values())) if isinstance(node, dict) else node
    for level in ("region", "rack", "shard"):
        def draw(child):
            bits = 42
            for part in (struct.pack("<q", key), level.encode(), struct.pack("<i", child)):
                bits = xxhash.xxh64_intdigest(part, bits)
            return -math.log(((bits >> 11) + 0.5) / 2**53) / total(tree[child])
        child = min((c for c in tree if total(tree[c])), key=draw)
        tree = tree[child]
    return child


def test_shards_match_brute_force(spark):
    rnd = random.Random(4)
    tree = shard_tree(23, founded=20)
    for region in tree.values():
        for rack in region.values():
            rack.update({shard: rnd.choice([0.0, 0.5, 1.0, 3.0]) for shard in rack})
    tree[1][2][8] = 1.0
    df = spark.range(-1000, 1000)
    got = df.select("id", shard_of(tree, df.id).alias("shard")).collect()
    assert [r.shard for r in got] == [descend(tree, r.id) for r in got]


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
