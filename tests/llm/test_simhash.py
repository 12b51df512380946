import random

import xxhash

from shelfwise.llm.simhash import close_pairs, keep_one_of_each, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if a < b and group[a] is not group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    return {i: min(g) for i, g in group.items()}


def test_matches_brute_force(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice(["Ab", "é", "ÀX", "c"]) for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    base = [f"w{i}" for i in range(400)]
    for _ in range(60):  # near copies: one or two words of a long text changed
        copy = list(base)
        for _ in range(rnd.randint(0, 2)):
            copy[rnd.randrange(400)] = "new"
        texts.append(" ".join(copy))
    texts += [None, "", " \t \x85 ", "a", "A\x0bb", "x y z " * 70000]
    df = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts) if i < len(texts) - 1}
    assert {i: got[i][0] for i in prints} == prints
    everyone = {i: fp for i, (fp, _) in got.items()}
    assert {i: c for i, (_, c) in got.items()} == plain_components(everyone)


def test_pairs_at_the_limit(spark):
    rnd = random.Random(9)
    prints = {rnd.getrandbits(64) for _ in range(50)}
    for fp in list(prints):
        for n in (1, 2, 3, 4):
            prints.add(fp ^ sum(1 << b for b in rnd.sample(range(64), n)))
    signed = [(x - 2**64 if x >> 63 else x,) for x in prints]
    got = [tuple(r) for r in close_pairs(spark.createDataFrame(signed, "fp long")).collect()]
    want = {(a, b) for (a,) in signed for (b,) in signed
            if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert len(got) == len(want) and set(got) == want


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "one two three", "x"), (2, "One  two\nthree", "y"), (2, "One  two\nthree", "y"),
            (5, "something else", "z"), (None, "one two three", "n")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, fp string"))
    assert kept.columns == ["doc_id", "text", "fp"]
    assert sorted(r.fp for r in kept.collect()) == ["y", "z"]
    assert near_duplicates(spark.createDataFrame([], kept.schema)).count() == 0


def test_unique_texts_stay_whatever_their_id(spark):
    """Copies go, but not the other texts that share their id or have none."""
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "quite another text"), (2, "and a third one"), (None, "no id here"),
            (None, "nor has this"), (None, "nor has this"), (None, "a b c d")]
    kept = keep_one_of_each(spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id long, text string, row int, root int"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "no id here"), (0, "nor has this"), (1, "a b c d"), (2, "and a third one"), (2, "quite another text")]


def test_texts_are_not_shuffled_to_pick_the_kept_ones(spark):
    """The documents' ids together exceed what may be broadcast, one bit for each does not."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat_ws(' ', sha2(string(id), 0), sha2(string(-id), 0)) AS text")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
        plan = keep_one_of_each(docs.repartition(4))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
