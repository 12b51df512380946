"""Read the landed, flattened feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import FEED_SCHEMAS, ddl_schema


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed table, projected onto its declared columns.

    Parquet carries its own schema; selecting the declared columns keeps the
    scan pruned to what the jobs use and fails early on a missing column.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = FEED_SCHEMAS.get(name)
    if schema is None:
        return df
    fields = ddl_schema(schema).fields
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def nulls_to_zero(df: DataFrame) -> DataFrame:
    """Replace every NULL by zero: 0 in numeric columns, the text '0' in text ones."""
    return df.na.fill(0).na.fill("0")
