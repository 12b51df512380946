"""Publish a report grid as files, in row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def export_grid(grid: DataFrame, out_dir: str) -> DataFrame:
    """Write the grid sorted by ``row_no`` (range-partitioned, so parts are in order).

    Returns the published grid read back, ordered by ``row_no``.
    """
    grid.orderBy("row_no").write.mode("errorifexists").parquet(out_dir)
    return grid.sparkSession.read.parquet(out_dir).orderBy("row_no")


def csv_field(text: Column) -> Column:
    """One CSV field: quoted only where commas, quotes or line breaks need it; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\\n\\r]'), quoted).otherwise(text), F.lit(""))


def export_csv(grid: DataFrame, out_dir: str) -> DataFrame:
    """Write the grid as one UTF-8 CSV file sorted by ``row_no``; returns its records.

    Short rows are padded to the widest one. A single file is what spreadsheets
    take, so one task sorts and writes it as a stream.
    """
    width = grid.select(F.max(F.size("cells"))).scalar()
    padded = F.concat("cells", F.array_repeat(F.lit(""), F.col("_width") - F.size("cells")))
    records = grid.withColumn("_width", width).select(
        "row_no", F.array_join(F.transform(padded, csv_field), ",").alias("record"))
    records.repartition(1).sortWithinPartitions("row_no").select("record").write.text(out_dir)
    return records
