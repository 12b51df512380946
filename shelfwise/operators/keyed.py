"""Resolve a load to one row per key before it is upserted.

Both resolutions are partially aggregated ``min``/``max`` over structs, so a
key holding a large share of the rows is combined map-side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, version: str, order) -> DataFrame:
    """Per key, the row of the greatest ``version``; within it the first by ``order``.

    ``version`` must be numeric (it is negated to sort descending inside an
    ascending struct ``min``).  NULL keys group together.
    """
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(
        (-F.col(version)).alias("_neg_version"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in payload])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def greatest_per_key(df: DataFrame, keys, version: str) -> DataFrame:
    """Per key, the row of the greatest ``version``; within it the greatest by column order."""
    payload = [c for c in df.columns if c not in keys and c != version]
    best = df.groupBy(*keys).agg(F.max(F.struct(version, *payload)).alias("_best"))
    return best.select(*keys, "_best.*").select(*df.columns)


def latest_unique_per_key(df: DataFrame, keys, version: str, what: str = "key") -> DataFrame:
    """Per key, the row of the greatest ``version``, which must be unambiguous.

    Exact repeats count once.  Two different rows for one key in one
    version fail the job (checked in every version, not only the winning one).
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c != version]
    row = F.struct(*[F.col(c) for c in payload])
    per_version = df.groupBy(*keys, version).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = per_version.select(*keys, version, F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"differing rows share a {what} in one load: "),
                               F.to_json(F.col("_lo")), F.lit(" / "), F.to_json(F.col("_hi"))))
    ).otherwise(F.col("_lo")).alias("_row"))
    best = checked.groupBy(*keys).agg(F.max(F.struct(
        F.col(version).alias("_v"), F.col("_row"))).alias("_best"))
    return best.select(*keys, F.col("_best._v").alias(version),
                       *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(*df.columns)


def null_safe_equal(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
