"""Removal of lines that many documents repeat, by levelled runs of line hashes.

A ``LineRuns`` index holds, for every line key, in how many documents it was found
and the largest ``doc_id`` among them, as sorted runs of Parquet files. Every batch
of documents anti-joins the runs, leaves out the lines about which it has nothing
new to say, and adds the others as a run of its own. When a level holds enough
runs they are merged into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACES, lower_ascii, saved, text_or_empty

KEY = ["key_a", "key_b"]


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_table(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points or more.

    A key is the line without white space at its ends and with A-Z lower-cased,
    kept as two independent 64-bit hashes.
    """
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.posexplode(split_lines(text_or_empty())).alias("pos", "line"))
    keys = lines.withColumn("line", F.btrim("line", F.lit(SPACES)))
    keys = keys.where(F.length("line") >= min_chars).withColumn("line", lower_ascii(F.col("line")))
    return keys.select("doc_id", "text_hash", "pos", F.xxhash64("line").alias("key_a"),
                       F.xxhash64(F.lit("second"), "line").alias("key_b"))


class LineRuns:
    """The levelled runs of one corpus; ``fan_in`` runs of a level are merged at once.

    A document is counted once, so it belongs to one batch only.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, fan_in: int = 3):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc")))

    def _write(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions(*KEY), f"line-run-{level}"))

    def add(self, lines: DataFrame) -> None:
        """Add one batch, a part of ``line_table``."""
        run = (lines.groupBy("doc_id", *KEY).agg(F.lit(1).alias("one"))
               .groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc")))
        for known in (r for level in self.levels for r in level):
            settled = known.where(F.col("n_docs") >= self.min_docs).alias("k")
            run = run.alias("b").join(
                settled, (F.col("b.key_a") == F.col("k.key_a"))
                & (F.col("b.key_b") == F.col("k.key_b"))
                & (F.coalesce("b.top_doc", F.lit(-2**63)) <= F.col("k.top_doc")), "left_anti")
        self._write(run, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_in:
                self._write(self._merged(self.levels[level]), level + 1)
                self.levels[level] = []

    def repeated(self) -> DataFrame:
        """Keys found in ``min_docs`` documents or more, with the document that keeps them."""
        runs = [r for level in self.levels for r in level]
        return saved(self._merged(runs).where(F.col("n_docs") >= self.min_docs), "line-repeats")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        batches: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Lines end at ``\\n``; null or empty text is one empty line. Keys found in
    ``min_docs`` documents lose all their lines except those of the largest
    ``doc_id``. Repeated rows are one document and get the same result each; a null
    ``doc_id`` counts as the smallest. Other columns are not read.
    """
    lines = saved(line_table(docs, min_chars), "lines")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    gone = (lines.join(runs.repeated(), KEY)
            .where(~F.col("doc_id").eqNullSafe(F.col("top_doc")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("gone")))
    whole = docs.select("doc_id", text_or_empty().alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    split = (whole.alias("d").join(
        gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id"))
        & (F.col("d.text_hash") == F.col("g.text_hash")), "left")
        .select("d.doc_id", "d.text", "g.gone", split_lines(F.col("d.text")).alias("lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"))
