import random
import re
from collections import Counter, defaultdict

import numpy as np

from shelfwise.llm import divergence
from shelfwise.llm.divergence import source_divergence, tile_sums

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, top=200):
    """The same rows term by term, with Python's unbounded integers."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    rows = set()
    for lang in held.keys() | {g[0] for g in counts}:
        kept = [t for t, n in held[lang].items() if n >= 3]
        mine = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}
        p = {s: shares(c) for s, c in mine.items()}
        q = shares(sum(mine.values(), Counter()))
        price = lambda x, y: (x - y) ** 2 // y
        for s in mine:
            pairs = [(-sum(price(p[s][t], p[o][t]) for t in kept), o.encode()) for o in mine if o != s]
            terms = [(-price(p[s][t], q[t]), t.encode()) for t in kept if mine[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(items, 1)}
    return rows


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COLUMNS", 40)
    rnd = random.Random(3)
    names = [f"{a}{b}" for a in ("Ab", "é", "Zu", "ÀX", "q") for b in "abcdefghij"]
    docs = []
    for _ in range(400):
        source = rnd.choice(["a", "a", "a", "b", "c", "ä", "", None])
        few = names[:rnd.randint(3, 50)]
        docs.append((rnd.choice(["en", "en", "de", "", None]), source,
                     "".join(rnd.choice(few) + rnd.choice(" 1\n-\x7f") for _ in range(rnd.randint(0, 60)))))
    docs += [("xx", "only", "three"), ("yy", "a", None), ("yy", "b", "7 !"), ("en", "long", "the " * 50000)]
    docs += docs[:20]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs],
                               "lang string, source string, text string, term int, group string")
    got = [tuple(r) for r in source_divergence(df, top_terms=15).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, 15)
    assert source_divergence(df.limit(0)).count() == 0


def test_products_of_several_tiles_match_single_terms():
    rnd = np.random.default_rng(5)
    counts = rnd.geometric(0.01, (300, 70)) - 1
    size = counts.sum(axis=0) + len(counts)
    p = divergence.share(counts, size)
    want = ((p[:, :64, None] - p[:, None, 64:]) ** 2 // p[:, None, 64:]).sum(axis=0)
    assert (tile_sums(counts[:, :64], counts[:, 64:], size[:64], size[64:]) == want).all()
    assert int(divergence.share(np.array([3 * 10**13]), np.array([10**14 + 7]))[0]) == (
        1 + 10**9 * (3 * 10**13 + 1) // (10**14 + 7))
