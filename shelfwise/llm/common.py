"""Column helpers and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import run_folder

#: ASCII white space: space and the code points 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage, so that losing an executor repeats no earlier work, and
    gives later joins a measured size. ``options`` are those of Spark's Parquet writer.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character kept."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(folded)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def running_total(rows: DataFrame, group: list[str], order: list[str], value: Column,
                  name: str, buckets: int = 256) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows before this one.

    ``group`` names columns without nulls.
    ``order`` starts with a column of evenly spread 64-bit hashes. Groups of any
    size are cut into ``buckets`` ranges of that hash: bucket totals are summed
    first and rows are then numbered within their bucket, so no task holds a
    whole group.
    """
    width = 2**64 // buckets
    cut = rows.withColumns({
        "_bucket": F.floor(F.col(order[0]) / F.lit(float(width))).cast("int"),
        "_value": value.cast("long"),
    })
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .drop("_sum"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.join(starts, [*group, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_bucket", "_value", "_start"))
