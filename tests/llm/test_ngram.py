import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import ngram


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w] + ["</s>"]


def discounts(counts):
    n = [0] + [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if not all(n[1:]):
        return [0, 0.5, 1, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]


def plain_model(train, order):
    """How often each word occurs, and the probability of a word after ``order - 1`` others."""
    words, counts = Counter(), {order: Counter()}
    for text in train:
        w = split(text)
        words.update(w)
        padded = ["<s>"] * (order - 1) + w
        counts[order].update(tuple(padded[i:i + order]) for i in range(len(w)))
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    taken = {size: discounts(found.values()) for size, found in counts.items()}
    after = defaultdict(list)
    for found in counts.values():
        for gram, c in found.items():
            after[gram[:-1]].append(c)

    def chance(before, word):
        shorter = chance(before[1:], word) if before else 1 / (len(words) + 1)
        if before not in after:
            return shorter
        d, c = taken[len(before) + 1], counts[len(before) + 1][*before, word]
        left = sum(d[min(3, x)] for x in after[before])
        return (c - d[min(3, c)] + left * shorter) / sum(after[before])
    return words, chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(ngram, "SHARD_TOKENS", 300)  # several shards
    rnd = random.Random(8)
    vocabulary = [f"wö{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rnd.randint(0, 40))).title()
             for _ in range(200)] + [None, "", "\x0b new  words \x85", "the same " * 30000]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in ngram.score_documents(df, order).collect()}
    out = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10 == 0}
    count, chance = plain_model([t for i, t in enumerate(texts) if i not in out], order)
    n = sum(count.values())
    assert len(got) == len(texts) and {i for i, r in got.items() if r.held_out} == out
    for i, r in got.items():
        w = split(texts[i])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(count[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(
            sum(math.log10((count[x] + 0.1) / (n + 0.1 * (len(count) + 1))) for x in w))
        if len(w) < 1000:
            padded = ["<s>"] * (order - 1) + w
            assert r.score == pytest.approx(sum(
                math.log10(chance(tuple(padded[i:i + order - 1]), word)) for i, word in enumerate(w)))


def test_probabilities_add_up_to_one(spark):
    texts = ["a b a c", "b b a", "c a b d e", "a b", "e e e a"]
    model = ngram.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = np.unique(ngram.tokens("a b c d e unknown"))
    for before in product([ngram.START, *words], repeat=2):
        chance = [ngram.probabilities(model, np.array([*before, w]))[0][-1] for w in words]
        assert sum(chance) == pytest.approx(1)


def test_ngrams_that_occur_once_take_no_disk(spark, monkeypatch):
    folders = []
    monkeypatch.setattr(ngram, "array_folder", lambda *a, make=ngram.array_folder: folders.append(make(*a)) or folders[-1])
    rnd = random.Random(3)
    texts = [(i, " ".join(f"w{rnd.randrange(3000)}" for _ in range(50))) for i in range(2000)]
    ngram.score_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    files = Path(folders[0].removeprefix("file:")).iterdir()
    assert sum(f.stat().st_size for f in files) < 5 * 2000 * 51


def test_unknown_words_of_empty_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram, "SHARD_TOKENS", 10)  # more shards than words
    out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    texts = [(i, "a b" if i != out else " ".join(f"new{k}" for k in range(100))) for i in range(100)]
    got = {r.doc_id: r for r in ngram.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[out].n_tokens, got[out].n_known) == (101, 1) and math.isfinite(got[out].score)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ngram.score_documents(df).count() == 0
    one = ngram.score_documents(spark.createDataFrame([(5, "a b")], df.schema).where(F.lit(True)))
    assert one.first().n_tokens == 3
