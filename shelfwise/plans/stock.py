"""Stock jobs: reserve and balance feeds, the stock position and the stock report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import report as rp
from shelfwise.operators import status_log as sl
from shelfwise.operators import stock as ops
from shelfwise.operators import tasks as task_ops
from shelfwise.session import run_folder
from shelfwise.sinks.report import export_csv, export_grid
from shelfwise.sources.tables import read_table


def _reserving_counts(spark, tables_dir, statuses):
    log = read_table(spark, tables_dir, "order_status_log")
    linked = sl.link_to_product(sl.open_rows(sl.latest_status(log)),
                                read_table(spark, tables_dir, "task_articles"),
                                read_table(spark, tables_dir, "article"))
    return sl.new_orders_by_vendor(linked, statuses)


def scan_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reserve feed unnested to one row per entry (empty lists kept as NULLs)."""
    return ops.scan_reserves(read_table(spark, tables_dir, "stock_reserves"))


def reserves_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reserves_by_type(read_table(spark, tables_dir, "stock_reserves"))


def balances_by_product(spark: SparkSession, tables_dir: str,
                        warehouse_id: int = ops.MAIN_WAREHOUSE) -> DataFrame:
    return ops.balances_by_product(read_table(spark, tables_dir, "stock_balances"), warehouse_id)


def merge_stock_sources(spark: SparkSession, tables_dir: str,
                        reserving_statuses=("NEW",)) -> DataFrame:
    """Reserves, main-warehouse balances and reserving order counts per product code."""
    return ops.merge_stock_sources(reserves_by_type(spark, tables_dir),
                                   balances_by_product(spark, tables_dir),
                                   _reserving_counts(spark, tables_dir, reserving_statuses))


def stock_position(spark: SparkSession, tables_dir: str, reserving_statuses=("NEW",)) -> DataFrame:
    """Physical, free and reserved stock per product code.

    Orders currently in ``reserving_statuses`` move from free stock to the
    seller-fulfilled reserve, so ``free + reserve_fbs`` always equals the
    main-warehouse available stock plus the FBS reserve.
    """
    return ops.stock_position(merge_stock_sources(spark, tables_dir, reserving_statuses))


def order_stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which waiting orders the main warehouse can still serve, first come first served."""
    linked = sl.link_to_product(sl.latest_status(read_table(spark, tables_dir, "order_status_log")),
                                read_table(spark, tables_dir, "task_articles"),
                                read_table(spark, tables_dir, "article"))
    return ops.cover_orders(sl.waiting_orders(linked), balances_by_product(spark, tables_dir))


def stock_position_with_technical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock position where orders in technical supply are reserved too."""
    return stock_position(spark, tables_dir, ("NEW", "IN_TECHNICAL_SUPPLY"))


def replenishment_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 9, 1),
                       window: int = 28, cover: int = 30) -> DataFrame:
    """Per product code: orders of the last days, free stock, days it lasts and units to buy."""
    daily = task_ops.daily_orders(read_table(spark, tables_dir, "assembly_tasks"))
    recent = daily.where(F.col("date").between(as_of - dt.timedelta(window), as_of - dt.timedelta(1)))
    ordered = recent.groupBy(F.col("local_vendor_code").alias("product_id")).agg(
        F.sum("tasks").alias("ordered"))
    return ops.replenishment(stock_position(spark, tables_dir), ordered, window, cover)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Expected orders per day of each product code, smoothed from its whole order history."""
    return ops.forecast(task_ops.daily_orders(read_table(spark, tables_dir, "assembly_tasks")), as_of)


def scan_report_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock spreadsheet as named cells (row 1 is the header)."""
    return rp.named_cells(read_table(spark, tables_dir, "stock_report"))


def stock_report_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patch the stock spreadsheet with the stock position and publish it in row order."""
    grid = read_table(spark, tables_dir, "stock_report")
    patched = rp.patch_by_key(grid, stock_position(spark, tables_dir))
    return export_grid(patched, out_dir or run_folder(spark, "stock_report"))


def stock_report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the updated stock spreadsheet as one CSV file in row order."""
    return export_csv(stock_report_update(spark, tables_dir), out_dir or run_folder(spark, "stock_csv"))


def report_stock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the stock spreadsheet the next update would change."""
    grid = read_table(spark, tables_dir, "stock_report")
    return rp.drift(grid, stock_position(spark, tables_dir))


def patch_report_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the key and stock columns from row 2 with the stock position in code order."""
    grid = read_table(spark, tables_dir, "stock_report")
    pos = stock_position(spark, tables_dir).where(F.col("product_id").isNotNull())
    fields = ["product_id", *rp.STOCK_HEADERS.values()]
    values = rp.numbered(pos, "product_id").select(
        "row_idx", F.array(*[F.col(f).cast("string") for f in fields]).alias("values"))
    return rp.patch_by_position(grid, ["Артикул WILD", *rp.STOCK_HEADERS], values)


# Expected results of the stock jobs as DuckDB SQL.

SCAN_RESERVES_SQL = """
SELECT product_id, e.reserve_type, e.current_reserve FROM (
  SELECT product_id, unnest(CASE WHEN len(delivery_type_data) = 0 THEN [NULL]
                                 ELSE delivery_type_data END) AS e FROM stock_reserves) x
"""

RESERVES_BY_TYPE_SQL = """
SELECT product_id,
  CAST(sum(coalesce(list_sum(list_transform(delivery_type_data, lambda x: CASE WHEN
    x.reserve_type = 'ФБС' THEN coalesce(x.current_reserve, 0) ELSE 0 END)), 0)) AS BIGINT) AS reserve_fbs,
  CAST(sum(coalesce(list_sum(list_transform(delivery_type_data, lambda x: CASE WHEN
    x.reserve_type = 'ФБО' THEN coalesce(x.current_reserve, 0) ELSE 0 END)), 0)) AS BIGINT) AS reserve_fbo
FROM stock_reserves GROUP BY product_id
"""

BALANCES_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(physical_quantity) AS BIGINT) AS physical,
       CAST(sum(available_quantity) AS BIGINT) AS available
FROM stock_balances WHERE warehouse_id = 1 GROUP BY product_id
"""


def _counts_sql(statuses: str) -> str:
    return f"""
WITH ranked AS (
  SELECT order_id, status, rank() OVER (PARTITION BY order_id ORDER BY created_at DESC) AS age
  FROM order_status_log WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
product AS (
  SELECT task_id, local_vendor_code FROM task_articles, article WHERE article_id = nm_id)
SELECT local_vendor_code AS product_id,
       CAST(sum(CASE WHEN status IN ({statuses}) THEN 1 ELSE 0 END) AS BIGINT) AS new_count
FROM ranked, product
WHERE age = 1 AND task_id = order_id AND status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
GROUP BY ALL
"""


def _merge_sql(statuses: str) -> str:
    return f"""
SELECT product_id, CAST(sum(reserve_fbs) AS BIGINT) AS reserve_fbs,
       CAST(sum(reserve_fbo) AS BIGINT) AS reserve_fbo, CAST(sum(physical) AS BIGINT) AS physical,
       CAST(sum(available) AS BIGINT) AS available, CAST(sum(new_count) AS BIGINT) AS new_count
FROM (
  SELECT product_id, reserve_fbs, reserve_fbo, 0 AS physical, 0 AS available, 0 AS new_count
  FROM ({RESERVES_BY_TYPE_SQL}) r
  UNION ALL
  SELECT product_id, 0, 0, physical, available, 0 FROM ({BALANCES_BY_PRODUCT_SQL}) b
  UNION ALL
  SELECT product_id, 0, 0, 0, 0, new_count FROM ({_counts_sql(statuses)}) c) u
GROUP BY product_id
"""


def _position_sql(statuses: str) -> str:
    return f"""
SELECT product_id, physical, available - new_count AS free, reserve_fbs + new_count AS reserve_fbs,
       reserve_fbo FROM ({_merge_sql(statuses)}) m
"""


MERGE_STOCK_SOURCES_SQL = _merge_sql("'NEW'")
STOCK_POSITION_SQL = _position_sql("'NEW'")
STOCK_POSITION_WITH_TECHNICAL_SQL = _position_sql("'NEW', 'IN_TECHNICAL_SUPPLY'")

SCAN_REPORT_GRID_SQL = """
WITH h AS (SELECT cells AS h FROM stock_report WHERE row_no = 1)
SELECT r.row_no, CAST(i AS INTEGER) AS col_no, coalesce(h.h[i], '') AS header,
       coalesce(r.cells[i], '') AS value
FROM stock_report r LEFT JOIN h ON true,
     range(1, greatest(coalesce(len(h.h), 0), len(r.cells)) + 1) t(i)
WHERE r.row_no >= 2
"""

ORDER_STOCK_COVER_SQL = """
WITH latest AS (
  SELECT order_id, max(created_at) AS created_at FROM order_status_log
  WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY order_id),
waiting AS (
  SELECT DISTINCT l.order_id, l.created_at AS since, a.local_vendor_code
  FROM order_status_log l JOIN latest USING (order_id, created_at)
  JOIN task_articles t ON t.task_id = l.order_id JOIN article a ON a.nm_id = t.article_id
  WHERE l.status = 'NEW'),
queue AS (
  SELECT *, row_number() OVER (PARTITION BY local_vendor_code ORDER BY since, order_id) AS place FROM waiting),
stock AS (
  SELECT product_id, sum(available_quantity) AS stock FROM stock_balances WHERE warehouse_id = 1 GROUP BY product_id)
SELECT order_id, local_vendor_code, since, place, CAST(coalesce(stock, 0) AS BIGINT) AS stock,
       place <= coalesce(stock, 0) AS covered
FROM queue LEFT JOIN stock ON product_id = local_vendor_code
"""
