import random

import numpy as np

from shelfwise.llm.decontaminate import align, benchmark_leaks, drop_leaks, index, normal, search


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdeéfgh", k=rnd.randint(2, 8))) for _ in range(n))


def edited(rnd, text, edits):
    for _ in range(edits):
        at = rnd.randrange(len(text))
        text = text[:at] + rnd.choice(["", "x", text[at] + "y"]) + text[at + 1:]
    return text


def test_passages_with_few_edits_are_found(spark):
    rnd = random.Random(4)
    items = [(i, words(rnd, rnd.randint(12, 70))) for i in range(30)]
    docs, want = [], set()
    for i in range(240):
        text, item = words(rnd, rnd.randint(1, 400)), items[i % 30]
        if i % 3 == 0:
            leak = edited(rnd, item[1], int(len(item[1]) * 0.02))
            text = f"{text}\n{leak.upper() if i % 2 else leak}  {words(rnd, 30)}"
            want.add((i, item[0]))
        docs.append((i, text, "x"))
    docs += [(900, None, ""), (901, "", ""), (902, "a " * 100000 + items[0][1], "")]
    want.add((902, 0))
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (50, None), (51, "short"), (None, "")], "item_id long, text string")
    found = benchmark_leaks(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    clean = drop_leaks(df, bench)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {d for d, _ in want}
    assert benchmark_leaks(df, bench.limit(0)).count() == 0


def test_quotes_are_found_wherever_they_start():
    rnd = random.Random(12)
    item = words(rnd, 60)[:300].strip()
    known = index([(7, item)])
    for start in range(len(item) - 77):
        before, quote = words(rnd, 20) + "x", item[start:start + 77].strip()
        found = search(f"{before}{quote}x{words(rnd, 20)}", known)
        assert [(f["item_id"], f["edits"]) for f in found] == [(7, 0)]
        assert 0 <= found[0]["start"] - len(before) <= 2
        assert not search(f"{before}{quote[:54]}x{words(rnd, 20)}", known)


def test_short_items_are_found_as_whole_words():
    known = index([(1, "Who wrote the red book?"), (2, "a long word"), (3, "tiny")])
    found = lambda text: sorted(f["item_id"] for f in search(text, known))
    assert found("So: who  wrote the RED book? Nobody") == [1]
    assert found("who wrote the bed book?") == [] and found("tiny") == []
    assert found("a long word") == [2] and found("x a long word.") == [2]
    assert found("extra long word") == [] and found("a long words") == []
    assert found("a long words, then a long word") == [2]


def test_alignment_matches_brute_force():
    rnd = random.Random(6)
    for _ in range(60):
        piece, stretch = ("".join(rnd.choices("abc", k=rnd.randint(1, 9))) for _ in range(2))
        row = [0] * (len(stretch) + 1)
        for i, c in enumerate(piece, 1):
            new = [i]
            for j, d in enumerate(stretch, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        assert align(normal(piece), np.asarray(normal(stretch)))[0] == min(row)
