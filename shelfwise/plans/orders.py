"""Open-order jobs over the order status log, the task links and the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import status_log as sl
from shelfwise.sources.tables import read_table

DEFAULT_AGE_AS_OF = dt.datetime(2025, 9, 6, tzinfo=dt.timezone.utc)


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "order_status_log")


def _linked_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sl.open_rows(sl.latest_status(_log(spark, tables_dir)))
    return sl.link_to_product(rows, read_table(spark, tables_dir, "task_articles"),
                              read_table(spark, tables_dir, "article"))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state rows of every order (all rows tied at its latest time)."""
    return sl.latest_status(_log(spark, tables_dir))


def latest_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state rows that are NEW or IN_TECHNICAL_SUPPLY."""
    return sl.open_rows(sl.latest_status(_log(spark, tables_dir)))


def status_to_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row linked to its product code through task and catalog."""
    return sl.link_to_product(_log(spark, tables_dir),
                              read_table(spark, tables_dir, "task_articles"),
                              read_table(spark, tables_dir, "article"))


def new_orders_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders currently NEW per product code (codes with only
    technical-supply orders appear with 0)."""
    return sl.new_orders_by_vendor(_linked_open(spark, tables_dir))


def open_orders_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders per product code, in total and split by state."""
    return sl.open_orders_by_vendor(_linked_open(spark, tables_dir))


def rank_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes ranked by new open orders, most first (ties share a rank)."""
    return sl.rank_by_count(new_orders_by_vendor(spark, tables_dir))


def open_order_age(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime = DEFAULT_AGE_AS_OF) -> DataFrame:
    """Hours each still-open order has been in its current state at ``as_of``."""
    open_latest = sl.open_rows(sl.latest_status(_log(spark, tables_dir)))
    return sl.open_order_age(open_latest, as_of)


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each order's first NEW state to its first closing state."""
    return sl.status_durations(_log(spark, tables_dir))


def reservation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that hold stock though they ended, or that no product code can be charged with."""
    return sl.reservation_problems(sl.latest_status(_log(spark, tables_dir)), *(
        read_table(spark, tables_dir, name) for name in ("task_statuses", "task_articles", "article")))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often orders move from one logged status to the next."""
    return sl.status_transitions(_log(spark, tables_dir))


# Expected results as DuckDB SQL, by ranks where the jobs aggregate.

LATEST_STATUS_SQL = """
SELECT order_id, status, created_at FROM order_status_log
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
"""

LATEST_OPEN_ORDERS_SQL = f"""
SELECT * FROM ({LATEST_STATUS_SQL}) s WHERE status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
"""

RESERVATION_AUDIT_SQL = f"""
WITH waiting AS (SELECT order_id, max(created_at) AS since, count(*) AS units
                 FROM ({LATEST_STATUS_SQL}) s WHERE status = 'NEW' GROUP BY order_id),
answers AS (SELECT id, supplier_status, wb_status FROM task_statuses
            QUALIFY rank() OVER (PARTITION BY id ORDER BY batch DESC) = 1),
linked AS (SELECT task_id, local_vendor_code FROM task_articles, article WHERE article_id = nm_id)
SELECT order_id, 'ended' AS problem, local_vendor_code, since, units
FROM waiting LEFT JOIN linked ON task_id = order_id
WHERE order_id IN (SELECT id FROM answers WHERE supplier_status = 'cancel'
                   OR wb_status IN ('canceled', 'canceled_by_client', 'declined_by_client', 'sold'))
UNION ALL
SELECT order_id, CASE WHEN task_id IS NULL THEN 'unlinked' ELSE 'uncoded' END, NULL, since, units
FROM waiting LEFT JOIN linked ON task_id = order_id WHERE local_vendor_code IS NULL
"""

STATUS_TO_PRODUCT_SQL = """
SELECT l.order_id, l.status, l.created_at, a.local_vendor_code
FROM order_status_log l
JOIN task_articles t ON t.task_id = l.order_id
JOIN article a ON t.article_id = a.nm_id
"""

_LINKED_OPEN = f"""
SELECT o.status, a.local_vendor_code
FROM ({LATEST_OPEN_ORDERS_SQL}) o
JOIN task_articles t ON t.task_id = o.order_id
JOIN article a ON t.article_id = a.nm_id
"""

NEW_ORDERS_BY_VENDOR_SQL = f"""
SELECT local_vendor_code, count(*) FILTER (WHERE status = 'NEW') AS new_count
FROM ({_LINKED_OPEN}) j GROUP BY local_vendor_code
"""

OPEN_ORDERS_BY_VENDOR_SQL = f"""
SELECT local_vendor_code, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'IN_TECHNICAL_SUPPLY') AS in_technical_supply_count,
       count(*) FILTER (WHERE status = 'NEW') AS new_count
FROM ({_LINKED_OPEN}) j GROUP BY local_vendor_code
"""

RANK_VENDORS_SQL = f"""
SELECT local_vendor_code, new_count,
       CAST(rank() OVER (ORDER BY new_count DESC) AS INTEGER) AS rank
FROM ({NEW_ORDERS_BY_VENDOR_SQL}) c
"""

OPEN_ORDER_AGE_SQL = f"""
SELECT order_id,
       CASE WHEN bool_or(status = 'NEW') THEN 'NEW' ELSE 'IN_TECHNICAL_SUPPLY' END AS status,
       max(created_at) AS since,
       (epoch_us(TIMESTAMPTZ '2025-09-06 00:00:00+00') - epoch_us(max(created_at)))
         / 3600000000.0 AS age_hours
FROM ({LATEST_OPEN_ORDERS_SQL}) o GROUP BY order_id
"""

ORDER_STATUS_DURATIONS_SQL = """
WITH v AS (SELECT * FROM order_status_log
           WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT order_id, min(created_at) AS first_new_at FROM v
      WHERE status = 'NEW' GROUP BY order_id),
e AS (SELECT f.order_id, v.created_at, v.status,
             row_number() OVER (PARTITION BY f.order_id
                                ORDER BY v.created_at, v.status = 'CANCELLED') AS rn
      FROM f JOIN v ON v.order_id = f.order_id
      WHERE v.status IN ('CLOSED', 'CANCELLED') AND v.created_at >= f.first_new_at)
SELECT f.order_id, f.first_new_at, e.created_at AS ended_at, e.status AS end_status,
       (epoch_us(e.created_at) - epoch_us(f.first_new_at)) / 3600000000.0 AS hours_to_end
FROM f LEFT JOIN e ON e.order_id = f.order_id AND e.rn = 1
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT order_id, status, created_at FROM order_status_log
           WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
p AS (SELECT order_id,
             lag(status) OVER (PARTITION BY order_id ORDER BY created_at, status) AS from_status,
             status AS to_status FROM d)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM p WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
"""
