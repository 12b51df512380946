import random

import numpy as np

from shelfwise.llm import substrings


def expected(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for a in range(len(data) - 99):
            window = data[a:a + 100]
            if window in seen:
                gone[a:a + 100] = True
            seen.add(window)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(data) else 0
        out[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 3000)  # several shards to merge
    monkeypatch.setattr(substrings, "CELL_BYTES", 60_000)
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choices("abcdefé \0", k=rnd.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rnd.randint(15, 60))) for _ in range(12)]
    docs = []
    for i in range(160):
        parts = [" ".join(word() for _ in range(rnd.randint(0, 60))) for _ in range(3)]
        if i % 2:
            passage = rnd.choice(passages)
            a = rnd.randrange(len(passage) // 2)
            parts.insert(1, passage[a:a + rnd.randint(60, 400)])
        docs.append((i, "".join(parts)))
    # Made up: texts that repeat themselves, exact copies, near copies, odd texts.
    docs += [(300, "x" * 350), (301, "ab " * 200), (302, "x" * 99), (303, None), (304, ""), (305, docs[7][1]),
             (306, docs[8][1][:200] + "Z" + docs[8][1][200:]), (-5, docs[9][1]), (307, "x" * 100)]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, doc int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in substrings.drop_repeated_strings(df.repartition(5)).collect()}
    assert got == expected(docs)


def test_merged_transforms_sort_all_rotations():
    rnd = random.Random(2)
    texts = [bytes(rnd.choices(b"ab", k=n)) + b"\xff" for n in (50, 1, 200, 77)]
    done = [substrings.transform(np.frombuffer(t, np.uint8)) for t in texts]
    shard, common = substrings.merge([before for _, before in done])
    turn = [iter(order) for order, _ in done]
    rotations = [(texts[s] * 102)[a:a + 100] for s in shard for a in [next(turn[s])]]
    assert rotations == sorted(rotations)
    for a, b, n in zip(rotations, rotations[1:], common[1:]):
        assert a[:n] == b[:n] and (n == 100 or a[n] != b[n])


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "y" * 40 + "z" * 80), (1, "y" * 40 + "z" * 80)], "doc_id long, text string")
    assert [r.n_removed for r in substrings.drop_repeated_strings(df).collect()] == [0, 0]
    assert substrings.drop_repeated_strings(df.limit(0)).count() == 0


def test_texts_sharing_an_id_are_documents_of_their_own(spark):
    rnd = random.Random(13)
    other = lambda: "".join(rnd.choices("cdefgh", k=300))
    rows = [(None, "z" * 300), (None, other()), (7, "y" * 300), (7, other()), (7, other()), (8, other())]
    rows += [(9, rows[3][1][:150] + rows[5][1][100:]), (6, other())]
    df = spark.createDataFrame([(*r, 0, 1) for r in rows * 2], "doc_id long, text string, place int, hash int")
    got = substrings.drop_repeated_strings(df).collect()
    assert len(got) == 2 * len(rows)
    lost = sorted((r.doc_id or 0, r.n_removed) for r in got)
    want = [(0, 0), (0, 299), (6, 0), (7, 0), (7, 0), (7, 299), (8, 0), (9, 350)]
    assert lost == sorted(want * 2)


def test_short_periodic_texts(spark):
    rnd = random.Random(9)
    # Made up: texts of short periods that no other text holds.
    docs = [(0, "a" * 101), (1, "b" * 184), (2, "Ating. " * 21), (3, "i" * 400)]
    docs += [(n, ("".join(rnd.choices("cdefgh", k=n % 17 + 7)) * 30)[:n]) for n in range(101, 185)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           substrings.drop_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == expected(docs) and got[0][1] == 100


def test_texts_without_repeats_stay_whole(spark):
    rnd = random.Random(8)
    docs = [(i, "".join(rnd.choices("abcdefgh ", k=150 + i))) for i in range(5)]
    got = substrings.drop_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == dict(docs)
