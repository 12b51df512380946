import random
import re
from collections import Counter

from shelfwise.llm.quality import keep_good, quality_report

SCHEMA = "doc_id long, text string, source string, kept string"


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    found = Counter(windows)
    hit = {j for i, x in enumerate(windows) if found[x] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def test_measures_match_brute_force(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(["a", "b", "é#", "|c"]) + rnd.choice([" ", "  ", "\n", "\t"])
                     for _ in range(rnd.randint(0, 90))) for _ in range(150)]
    texts += [None, "", " \n ", "one", "a a a", "a a a a", "x y z " * 9000]
    df = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], SCHEMA)
    for r in quality_report(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected(texts[r.doc_id])
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert r.kept == (not r.base_failed and 10 * got[2] <= got[0] and 2 * got[3] <= r.n_lines)


def test_the_host_decides_borderline_documents(spark):
    """The same text with many symbols stays on a clean host and goes from a poor one."""
    rnd = random.Random(5)
    text = lambda symbols: " ".join(["#"] * symbols + [f"w{i}" for i in range(100 - symbols)])
    docs = [(h, rnd.choice([14, 30]) if rnd.random() < h / 10 else rnd.choice([0, 5, 9, 10]))
            for h in range(5) for _ in range(80)]
    docs += [(h, symbols) for h in range(5) for symbols in (8, 9, 10, 11)]
    rows = [(i, text(n), f"h{h}", "") for i, (h, n) in enumerate(docs)]
    got = {r.doc_id: r.kept for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}

    n, bad = Counter(h for h, _ in docs), Counter(h for h, s in docs if s > 10)
    total, mean = len(docs), sum(bad.values()) / len(docs)
    # The share of variance between hosts, by analysis of variance of zeros and ones.
    spread = sum(n[h] * (bad[h] / n[h] - mean) ** 2 for h in n)
    free = total - sum(v * v for v in n.values()) / total - (len(n) - 1)
    alike = (spread - (len(n) - 1) * mean * (1 - mean)) / (mean * (1 - mean) * free)
    prior = 1 / alike - 1
    rate = {h: (bad[h] + mean * prior) / (n[h] + prior) for h in n}
    assert got == {i: s / 10 * (1 + rate[h]) <= 1 + mean for i, (h, s) in enumerate(docs)}
    at = lambda h, s: got[max(i for i, d in enumerate(docs) if d == (h, s))]
    assert at(0, 11) and not at(4, 10)


def test_a_bad_host_takes_its_documents_with_it(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, f"host{i % 5}", "") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad", "") for i in range(100)]
    rows += [(2000, "short", "tiny", ""), (2001, good, "tiny", ""), (2002, good, None, "mine")]
    kept = keep_good(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "kept"]
    assert {r.doc_id for r in kept.collect()} == {*range(200), 2001, 2002}


def test_a_cluttered_document_goes_and_its_host_stays(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "host", "") for i in range(20)] + [(20, good.replace("w", "| w"), "host", "")]
    assert {r.doc_id for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()} == {*range(20)}


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert quality_report(df).count() == keep_good(df).count() == 0
