import math
import random
import re
from collections import Counter

from shelfwise.llm import lexical
from shelfwise.llm.lexical import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    """Every document scored for every item, one term at a time."""
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    total, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text))
            if score > 0:
                scored.append((-score, doc is None, doc))
        rows += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "FIRST_DOCS", 100)
    monkeypatch.setattr(lexical, "BATCH_CELLS", 20_000)
    rnd = random.Random(2)
    pools = [[f"{p}{rnd.choice('abÉéxy7')}{i}" for i in range(60)] for p in ("En", "ß", "q")]
    write = lambda n: "".join(rnd.choice(pool[:rnd.randint(2, 60)]) + rnd.choice(" .\n_\x7f")
                              for pool in [rnd.choice(pools)] for _ in range(n))
    docs = [(i, write(rnd.randint(0, 80))) for i in range(700)]
    docs += [(1000 + i, "same text here") for i in range(30)] + [(1, None), (2, ""), (2, "same text here"), (3, "!?")]
    docs += [(None, "Same TEXT here"), (5000, "same " + write(20_000))]
    items = [(i, write(rnd.randint(1, 40))) for i in range(60)]
    items += [(70, "same text text"), (70, "same text text"), (None, "here"), (71, None), (72, "unheard")]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, terms string")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    want = Counter(plain(docs, items, 20))
    assert Counter(map(tuple, best_documents(df, bench).collect())) == want
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 3000)
    assert Counter(map(tuple, best_documents(df, bench).collect())) == want
    assert best_documents(df.limit(0), bench).count() == 0
    assert best_documents(df, bench.limit(0)).count() == 0


def test_batches_are_passed_over(monkeypatch):
    """Documents without an item's terms are never scored once it has its best."""
    import numpy as np

    values = np.zeros((400, 40), dtype=np.float32)
    values[np.arange(400), np.arange(400) // 10] = 5
    weights = np.eye(40, dtype=np.int64)
    best, scored = lexical.Best(np.ones(40, dtype=np.int64), 3), []
    add = best.add
    monkeypatch.setattr(best, "add", lambda item, scores, ids: (scored.append(len(ids)), add(item, scores, ids)))
    rows = np.arange(400)
    lexical.search(lexical.tree(values, rows), lexical.tree(weights.astype(float), np.arange(40)),
                   values, weights, rows, best)
    assert all(f[:, 1].tolist() == [10 * i, 10 * i + 1, 10 * i + 2] for i, f in enumerate(best.found))
    assert sum(scored) < 400 * 40 / 3
