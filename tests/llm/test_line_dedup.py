import random
from collections import defaultdict

from shelfwise.llm.line_dedup import drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"


def fold(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def expected(docs):
    found = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= 20:
                found[fold(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(found[fold(x)]) < 3 or max(found[fold(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made up: lines that differ in case and outer spaces only, short lines, odd texts.
    pool = [f"{'ÄBC' if n % 3 else 'abc'} shared line number {n % 12:03d}" for n in range(24)]
    pool += ["short", "", "   ", "x" * 19, "Y" * 20]
    docs = [(i, "\n".join(rnd.choice([str.upper, str])(rnd.choice(pool)) + rnd.choice(["", " ", "\t\r"])
                          for _ in range(rnd.randint(1, 8)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, "y" * 20 + "\n" + "a " * 60000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, pos int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(df).collect()}
    assert got == expected(docs)
    assert any(x[1] for x in got.values())


def test_repeated_rows_count_once(spark):
    line = "one line that is long enough"
    df = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    assert {(r.doc_id, r.n_dropped) for r in drop_repeated_lines(df).collect()} == {(1, 0), (2, 0)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(df).count() == 0
