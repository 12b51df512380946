"""Quality rules for documents and for the hosts they come from.

Every document is measured once. A host's failure rate of each rule is shrunk towards
all hosts' mean by a beta prior fitted to their spread, so a few bad documents do not
condemn a small host. The rate then weighs in each document's own verdict: what is
allowed on an average host is too much on a poor one, and a little more passes on a
clean one. A host that fails a rule in more than half of its documents takes all of
them with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACE_CLASS, let, saved, text_or_empty, words

#: Rules that ``base_failed`` reports.
BASE_RULES = {
    "short": lambda min_words: F.col("n_words") < min_words,
    "repetitive": lambda _: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
}
#: How much of what a rule allows on an average host a document has; it fails above 1.
LEVELS = {
    "symbols": lambda: F.try_divide(10 * F.col("n_symbols"), F.col("n_words")),
    "duplicate_lines": lambda: F.try_divide(2 * F.col("n_dup_lines"), F.col("n_lines")),
}
RULES = BASE_RULES | {name: lambda _, level=level: F.coalesce(level(), F.lit(0)) > 1
                      for name, level in LEVELS.items()}


def repeated_window_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first included."""
    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(p, k)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(p, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        def count(s: Column) -> Column:
            return F.aggregate(
                F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
                F.lit(0), lambda a, b: a + b)
        return let(let(pairs, starts), count)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return let(tokens, lambda w: F.when(F.size(w) > 3, let(windows(w), repeats)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """Counts a rule may use; null text counts as empty."""
    worded = lambda lines: F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return {name: value.cast("long") for name, value in {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.regexp_replace(text, SPACE_CLASS + "+", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(worded(F.split(text, "\n", -1))),
        "n_dup_lines": let(worded(F.split(text, "\n", -1)),
                           lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_window_words(words(text)),
    }.items()}


def host_rates(measured: DataFrame, min_words: int = 50) -> tuple[DataFrame, dict[str, float]]:
    """Every host's shrunk failure rate of each rule, and the mean rates of all documents."""
    hosts = saved(measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"),
        *(F.sum(rule(min_words).cast("long")).alias(name) for name, rule in RULES.items())),
        "hosts")
    totals = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        *(F.sum(name).alias(name) for name in RULES),
        *(F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_2") for name in RULES)).first()
    rates, means = [], {}
    for name in RULES:
        mean = means[name] = (totals[name] or 0) / (totals["n"] or 1)
        noise = mean * (1 - mean)
        spread = (totals[f"{name}_2"] or 0) - (totals["n"] or 0) * mean**2
        free = (totals["n"] or 0) - (totals["squares"] or 0) / (totals["n"] or 1) - (totals["hosts"] - 1)
        alike = (spread - (totals["hosts"] - 1) * noise) / (noise * free) if noise * free > 0 else 0
        strength = 1 / min(max(alike, 1e-3), 0.999) - 1  # the prior counts as so many documents
        rates.append(((F.col(name) + mean * strength) / (F.col("n") + strength)).alias(name))
    return saved(hosts.select("host", F.struct(*rates).alias("rates")), "host-rates"), means


def _judge(measured: DataFrame, min_words: int, max_rate: float = 0.5) -> DataFrame:
    hosts, means = host_rates(measured, min_words)
    any_of = lambda tests: reduce(Column.__or__, tests)
    rate = lambda name: F.coalesce(F.col("rates")[name], F.lit(means[name]))
    poor = any_of(rate(name) > max_rate for name in RULES) & F.col("rates").isNotNull()
    over = any_of(F.coalesce(level(), F.lit(0)) * (1 + rate(name)) > 1 + means[name] for name, level in LEVELS.items())
    return (measured.join(hosts, "host", "left")
            .withColumn("base_failed", any_of(rule(min_words) for rule in BASE_RULES.values()))
            .withColumn("host_rejected", poor)
            .withColumn("kept", ~F.col("base_failed") & ~over & ~poor).drop("rates"))


def quality_report(docs: DataFrame, host: str = "source", min_words: int = 50) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``host_rejected`` and ``kept``.

    Documents without a host are judged as on an average one. Repeated rows are judged alike.
    """
    return _judge(saved(docs.select("doc_id", F.col(host).alias("host"),
                                    text_or_empty().alias("text"))
                        .select("doc_id", "host", *(c.alias(n) for n, c in measures(F.col("text")).items())),
                        "quality"), min_words)


def keep_good(docs: DataFrame, host: str = "source", min_words: int = 50) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    measured = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"),
                           *(c.alias(n) for n, c in measures(text_or_empty()).items()))
    return _judge(saved(measured, "quality"), min_words).where("kept").select("doc.*")
