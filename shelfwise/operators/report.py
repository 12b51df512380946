"""The stock spreadsheet as a grid of ``(row_no, cells)``: read by name and patch.

The header row is read once as a scalar subquery (``row_no`` is unique, so
it is one row) and every other row is handled on its own, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import run_folder

KEY_MARKER = "wild"
# Report headers of the four stock columns, each with its position field.
STOCK_HEADERS = {
    "Физ остаток\n(сервис)": "physical",
    "Свободный остаток\n(сервис)": "free",
    "Резерв ФБС\n(сервис)": "reserve_fbs",
    "Резерв ФБО\n(сервис)": "reserve_fbo",
}


def header_of(grid: DataFrame) -> Column:
    return grid.where(F.col("row_no") == 1).select("cells").scalar()


def positions(header: Column, predicate) -> Column:
    """1-based positions of header cells satisfying ``predicate``."""
    return F.filter(F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
                    lambda i: F.coalesce(predicate(F.get(header, i - 1)), F.lit(False)))


def named_cells(grid: DataFrame) -> DataFrame:
    """Rows 2+ as (row_no, col_no, header, value); short rows and NULL cells read ''."""
    header = header_of(grid)
    body = grid.where(F.col("row_no") >= 2).withColumn("_h", header)
    width = F.greatest(F.coalesce(F.size("_h"), F.lit(0)), F.size("cells"))
    exploded = body.select("row_no", "_h", "cells", F.explode(
        F.sequence(F.lit(1), width)).alias("col_no")).where(F.col("col_no").between(1, width))
    return exploded.select(
        "row_no", F.col("col_no").cast("int").alias("col_no"),
        F.coalesce(F.get(F.col("_h"), F.col("col_no") - 1), F.lit("")).alias("header"),
        F.coalesce(F.get(F.col("cells"), F.col("col_no") - 1), F.lit("")).alias("value"))


def _patched(grid: DataFrame, position: DataFrame, key_marker: str, targets: dict) -> DataFrame:
    header = header_of(grid)
    g = grid.withColumn("_h", header)
    key_pos = F.array_max(positions(F.col("_h"), lambda h: F.lower(h).contains(key_marker)))
    target_pos = F.array_max(positions(F.col("_h"), lambda h: h.isin(list(targets))))
    g = g.withColumn("_key_pos", key_pos).withColumn("_last", target_pos)
    g = g.withColumn("_key", F.when((F.col("row_no") >= 2) & F.col("_key_pos").isNotNull()
                                    & F.col("_last").isNotNull(),
                                    F.get(F.col("cells"), F.col("_key_pos") - 1)))
    pos = position.select(F.col("product_id").alias("_key"), F.lit(True).alias("_hit"),
                          *[F.col(f).cast("string").alias(f"_v_{f}") for f in targets.values()])
    joined = g.join(pos, "_key", "left")
    matched = F.col("_hit").isNotNull()
    padded = F.concat(F.col("cells"), F.array_repeat(
        F.lit(""), F.greatest(F.col("_last") - F.size("cells"), F.lit(0)).cast("int")))

    def rewrite(cell, i):
        h = F.get(F.col("_h"), i)
        expr = cell
        for name, field in targets.items():
            expr = F.when(h == F.lit(name), F.col(f"_v_{field}")).otherwise(expr)
        return expr

    new_cells = F.when(matched, F.transform(padded, rewrite)).otherwise(F.col("cells"))
    return joined.select("row_no", F.col("cells").alias("old_cells"),
                         new_cells.alias("cells"), "_h")


def patch_by_key(grid: DataFrame, position: DataFrame, key_marker: str = KEY_MARKER,
                 targets: dict | None = None) -> DataFrame:
    """Overwrite the stock cells of every row whose key cell equals a product id.

    The key column is the last header whose lower case contains
    ``key_marker``.  Other rows and cells stay as read, repeated keys are all
    updated, unknown products are not appended, and a grid without a key
    column or target headers comes back unchanged.  ``position`` must hold
    one row per ``product_id``.
    """
    return _patched(grid, position, key_marker, targets or STOCK_HEADERS).select("row_no", "cells")


def drift(grid: DataFrame, position: DataFrame, key_marker: str = KEY_MARKER,
          targets: dict | None = None) -> DataFrame:
    """Target cells a key patch would change, with old and new text ('' if missing)."""
    targets = targets or STOCK_HEADERS
    p = _patched(grid, position, key_marker, targets)
    cols = p.select("row_no", "old_cells", "cells", F.explode(
        positions(F.col("_h"), lambda h: h.isin(list(targets)))).alias("_pos"), "_h")
    out = cols.select(
        "row_no", F.get(F.col("_h"), F.col("_pos") - 1).alias("column"),
        F.coalesce(F.get(F.col("old_cells"), F.col("_pos") - 1), F.lit("")).alias("old_value"),
        F.coalesce(F.get(F.col("cells"), F.col("_pos") - 1), F.lit("")).alias("new_value"))
    return out.where(F.col("old_value") != F.col("new_value"))


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``row_idx``, their place from 0 in the order of the unique ``key``.

    Ranges of the key are sorted and stored apart; only their row counts meet in one task.
    """
    path = run_folder(rows.sparkSession, "numbered")
    (rows.repartitionByRange(key).sortWithinPartitions(key)
         .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at") - F.shiftleft("_range", 33)
    return stored.join(starts, "_range").withColumn("row_idx", place).drop("_at", "_range", "_start")


def patch_by_position(grid: DataFrame, headers: list[str], values: DataFrame,
                      start_row: int = 2, header_row: int = 1) -> DataFrame:
    """Overwrite the named columns from ``start_row`` on with a value matrix.

    ``values`` holds ``(row_idx, values array<string>)`` with ``row_idx``
    counted from 0 at ``start_row``; ``values[j]`` goes under ``headers[j]``.
    A header missing from the header row fails the job.  Rows beyond the
    grid are added.
    """
    header = grid.where(F.col("row_no") == header_row).select("cells").scalar()
    spots = F.array(*[F.array_position(F.col("_h"), F.lit(h)).cast("int") for h in headers])
    check = F.when(F.array_contains(spots, 0), F.raise_error(F.lit(
        f"a header of {headers} is not in row {header_row}")))
    v = values.select((F.col("row_idx") + start_row).cast("bigint").alias("row_no"),
                      F.col("values").alias("_vals"))
    joined = (grid.join(v, "row_no", "full").withColumn("_h", header)
                  .withColumn("_spots", F.coalesce(check, spots)))
    base = F.coalesce(F.col("cells"), F.array().cast("array<string>"))
    width = F.greatest(F.size(base), F.coalesce(F.array_max("_spots"), F.lit(0)))
    padded = F.concat(base, F.array_repeat(F.lit(""), (width - F.size(base)).cast("int")))

    def rewrite(cell, i):
        j = F.array_position(F.col("_spots"), (i + 1).cast("int"))
        return F.when(F.col("_vals").isNotNull() & (j > 0),
                      F.get(F.col("_vals"), (j - 1).cast("int"))).otherwise(cell)

    return joined.select("row_no", F.transform(padded, rewrite).alias("cells"))
