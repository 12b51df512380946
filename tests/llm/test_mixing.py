import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.mixing import leaf_budgets, mix

LEVELS = {n: n for n in ("domain", "lang", "source")}


def budgets(spark, leaves, total, weights):
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity long")
    out = leaf_budgets(df, list(LEVELS), total, weights).collect()
    return {(r.domain, r.lang, r.source): r.budget for r in out}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 900), ("a", "y", "1", 900),
              ("b", "x", "1", 30), ("b", "x", "2", 20)]
    got = budgets(spark, leaves, 400, {})
    # b holds 50 of its 200, so a gets 350: 175 a language; in a-x source 1 gives all it has.
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 165, ("a", "y", "1"): 175,
                                 ("b", "x", "1"): 30, ("b", "x", "2"): 20})
    got = budgets(spark, leaves, 100, {"domain": {"a": 4}, "lang": {"y": 0}})
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 70,
                                 ("b", "x", "1"): 10, ("b", "x", "2"): 10})


def filled(leaves, total, weights, depth=0):
    """Budgets by repeatedly giving full children what they hold and sharing out the rest."""
    if depth == len(LEVELS):
        return {leaf: total for leaf in leaves}
    children = defaultdict(dict)
    for leaf, capacity in leaves.items():
        children[leaf[depth]][leaf] = capacity
    weight = {c: weights.get(list(LEVELS)[depth], {}).get(c, 1) for c in children}
    budget, still = {}, set(children)
    while still:
        level = (total - sum(budget.values())) / sum(weight[c] for c in still)
        full = {c for c in still if sum(children[c].values()) <= weight[c] * level}
        budget |= {c: sum(children[c].values()) if full else weight[c] * level for c in full or still}
        still -= full or still
    return {leaf: b for c in children for leaf, b in filled(children[c], budget[c], weights, depth + 1).items()}


def test_budgets_match_brute_force(spark):
    rnd = random.Random(2)
    for _ in range(4):
        leaves = {(rnd.choice("abc"), rnd.choice("xyz"), str(rnd.randrange(4))): rnd.randrange(1, 500) for _ in range(25)}
        weights = {"domain": {"a": 3, "b": 0.5}, "lang": {"x": rnd.randint(1, 5)}, "source": {"2": 4}}
        total = rnd.uniform(0.1, 0.9) * sum(leaves.values())
        got = budgets(spark, [(*leaf, capacity) for leaf, capacity in leaves.items()], total, weights)
        assert got == pytest.approx(filled(leaves, total, weights))


def test_texts_that_share_an_id_are_drawn_in_a_fixed_order(spark):
    rows = [(7, "d", "x", "s", 1, f"text {i}") for i in range(200)]
    found = []
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n long, text string")
        found.append(sorted(r.text for r in mix(df.repartition(parts), LEVELS, "n", 0.5).select("doc.text").collect()))
    assert len(found[0]) == 100 and found[0] == found[1]


def test_prefixes_of_seeded_epochs(spark):
    # Made up: one source holds most rows; null levels, null and zero counts, a repeated row.
    rows = [(i, "d", "x", "big" if i % 5 else "small", 1 + i % 9) for i in range(1000)]
    rows += [(2000, None, None, None, None), (2001, "d", "x", "small", 0), (3, "d", "x", "big", 4)]
    df = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n long")
    out = mix(df, LEVELS, "n", total_share=0.8, max_epochs=3, seed=4).select(
        "doc.*", F.col("epoch")).collect()
    available, taken, epochs = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        available[r[3]] += r[4] or 0
    for r in out:
        taken[r.source] += r.n or 0
        epochs[r.source].add(r.epoch)
    total = 0.8 * sum(available.values())
    small = min(3 * available["small"], total / 2)
    assert small - 9 <= taken["small"] <= small and epochs["small"] == {0, 1}
    assert total - small - 9 <= taken["big"] <= total - small and epochs["big"] == {0}
    again = mix(df, LEVELS, "n", 0.8, max_epochs=3, seed=4).select("doc.doc_id", "epoch")
    assert sorted(map(tuple, again.collect())) == sorted((r.doc_id, r.epoch) for r in out)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, domain string, lang string, source string, n long")
    assert mix(df, LEVELS, "n", 0.8).count() == 0
