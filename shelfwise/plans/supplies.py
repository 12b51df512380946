"""Supply jobs: the supply registry, supply contents, reshipments and supply reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import supplies as ops
from shelfwise.operators.status_log import state_at
from shelfwise.schemas import RE_SHIPMENTS, SUPPLIES_AND_ORDERS, SUPPLIES_DATA, SUPPLY_HISTORY
from shelfwise.session import run_folder
from shelfwise.sinks.keyed import TableStore, append, current, upsert
from shelfwise.sources.tables import nulls_to_zero, read_table

DEFAULT_AS_OF = dt.date(2025, 9, 1)


def _store(spark, store):
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or run_folder(spark, "tables"))


def load_supplies_registry(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Upsert every landing of the supply feed into ``supplies_data`` by supply id."""
    store = _store(spark, store)
    load = ops.typed_supplies(read_table(spark, tables_dir, "supplies"))
    upsert(store, SUPPLIES_DATA, load.withColumnRenamed("batch", SUPPLIES_DATA.version))
    return current(store, SUPPLIES_DATA)


def supplies_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every supply."""
    return load_supplies_registry(spark, tables_dir)


def registry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supply registry computed from the feed, without writing a table."""
    return ops.registry_load(read_table(spark, tables_dir, "supplies")).drop("batch")


def order_state_at_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state every shipped order had in the seller's log when its supply was scanned."""
    scans = registry_view(spark, tables_dir).where("scan_dt IS NOT NULL").select(
        "account", F.col("id").alias("supply_id"), F.col("scan_dt").alias("scanned_at"))
    shipped = read_table(spark, tables_dir, "supply_orders").select("account", "supply_id", "id").distinct()
    found = state_at(shipped.join(scans, ["account", "supply_id"]),
                     read_table(spark, tables_dir, "order_status_log"), at="scanned_at")
    return found.select("account", "supply_id", "id", "status", "scanned_at", "since")


def recent_supplies(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    days: int = 11) -> DataFrame:
    """Supplies created within the look-back period (strictly after its first midnight)."""
    return ops.recent_supplies(registry_view(spark, tables_dir), as_of, days)


def orders_of_recent_supplies(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF, days: int = 11) -> DataFrame:
    """Landed supply orders that belong to recent supplies of known accounts."""
    orders = read_table(spark, tables_dir, "supply_orders")
    kept = ops.orders_of_recent_supplies(orders, recent_supplies(spark, tables_dir, as_of, days))
    return kept.select("account", "batch", "supply_id", "id")


def supply_contents(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    days: int = 11, store=None) -> DataFrame:
    """Orders of supplies created in the look-back period, upserted by order id.

    The recent supplies are read from the stored ``supplies_data`` table.
    """
    store = _store(spark, store)
    registry = load_supplies_registry(spark, tables_dir, store)
    orders = read_table(spark, tables_dir, "supply_orders")
    kept = ops.orders_of_recent_supplies(orders, ops.recent_supplies(registry, as_of, days))
    load = ops.supply_order_rows(kept).withColumnRenamed("batch", SUPPLIES_AND_ORDERS.version)
    upsert(store, SUPPLIES_AND_ORDERS, load)
    return current(store, SUPPLIES_AND_ORDERS)


def supply_history_append(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Append every landed supply record, typed, to a keyless history table."""
    store = _store(spark, store)
    rows = ops.typed_supplies(read_table(spark, tables_dir, "supplies"))
    return append(store, SUPPLY_HISTORY, rows)


def table_nulls_to_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supply feed with every NULL replaced by 0 or the text '0'."""
    return nulls_to_zero(read_table(spark, tables_dir, "supplies"))


def load_reshipment_register(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Upsert reshipment answers into ``re_shipments`` by (order_id, account)."""
    store = _store(spark, store)
    load = ops.reshipment_load(read_table(spark, tables_dir, "reshipments"))
    upsert(store, RE_SHIPMENTS, load)
    return current(store, RE_SHIPMENTS)


def reshipment_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the marketplace asks to ship again, with supply and last day listed."""
    return load_reshipment_register(spark, tables_dir)


def supply_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lead_times(registry_view(spark, tables_dir),
                          read_table(spark, tables_dir, "supply_orders"))


def supply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on each supply from one landing to the next, which the registry overwrites."""
    return ops.change_log(read_table(spark, tables_dir, "supplies"))


def supply_open_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_time_quantiles(supply_lead_times(spark, tables_dir))


def reshipment_rate_by_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reshipment_rate(registry_view(spark, tables_dir),
                               read_table(spark, tables_dir, "supply_orders"),
                               read_table(spark, tables_dir, "reshipments"))


# Expected results of the supply jobs as DuckDB SQL.

def _wall(col: str) -> str:
    return f"CAST(regexp_replace({col}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"


SUPPLIES_REGISTRY_SQL = f"""
SELECT {_wall('closed_at')} AS closed_at, {_wall('scan_dt')} AS scan_dt,
       {_wall('reject_dt')} AS reject_dt, destination_office_id, id, name,
       {_wall('created_at')} AS created_at, cargo_type, done, account,
       CAST(NULL AS TIMESTAMP) AS created_at_db
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC) AS rn
      FROM (SELECT DISTINCT * FROM supplies) d) x WHERE rn = 1
"""

RECENT_SUPPLIES_SQL = f"""
SELECT id, account FROM ({SUPPLIES_REGISTRY_SQL}) r
WHERE created_at > TIMESTAMP '2025-08-21 00:00:00'
"""

ORDERS_OF_RECENT_SUPPLIES_SQL = f"""
SELECT o.account, o.batch, o.supply_id, o.id FROM supply_orders o
WHERE (o.account, o.supply_id) IN (SELECT (account, id) FROM ({RECENT_SUPPLIES_SQL}) r)
  AND o.account IN (SELECT account FROM supplies)
"""

TABLE_NULLS_TO_ZERO_SQL = """
SELECT coalesce(account, '0') AS account, coalesce(batch, 0) AS batch, coalesce(id, '0') AS id,
       coalesce(name, '0') AS name, done, coalesce(created_at, '0') AS created_at,
       coalesce(closed_at, '0') AS closed_at, coalesce(scan_dt, '0') AS scan_dt,
       coalesce(reject_dt, '0') AS reject_dt,
       coalesce(destination_office_id, 0) AS destination_office_id,
       coalesce(cargo_type, 0) AS cargo_type
FROM supplies
"""

SUPPLY_HISTORY_APPEND_SQL = f"""
SELECT {_wall('closed_at')} AS closed_at, {_wall('scan_dt')} AS scan_dt,
       {_wall('reject_dt')} AS reject_dt, destination_office_id, id, name,
       {_wall('created_at')} AS created_at, cargo_type, done, account,
       CAST(NULL AS TIMESTAMP) AS created_at_db, batch
FROM supplies
"""

SUPPLY_CHANGE_LOG_SQL = """
WITH landed AS (
  SELECT DISTINCT account, id, batch, name, CAST(done AS VARCHAR) AS done, created_at, closed_at,
         scan_dt, reject_dt, CAST(destination_office_id AS VARCHAR) AS destination_office_id,
         CAST(cargo_type AS VARCHAR) AS cargo_type FROM supplies),
cell AS (SELECT * FROM landed UNPIVOT INCLUDE NULLS (new_value FOR field IN (
  name, done, created_at, closed_at, scan_dt, reject_dt, destination_office_id, cargo_type)))
SELECT account, id, batch, field, lag(batch) OVER w AS previous_batch,
       lag(new_value) OVER w AS old_value, new_value
FROM cell WINDOW w AS (PARTITION BY account, id, field ORDER BY batch)
QUALIFY previous_batch IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

RESHIPMENT_REGISTER_SQL = """
SELECT supply_id, order_id, fetched_on AS date, account FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, account
                               ORDER BY fetched_on DESC, supply_id DESC NULLS LAST) AS rn
  FROM reshipments WHERE supply_id IS NOT NULL OR order_id IS NOT NULL) x WHERE rn = 1
"""

SUPPLY_LEAD_TIMES_SQL = f"""
SELECT r.id, r.account, r.created_at, r.closed_at,
       (epoch_us(r.closed_at) - epoch_us(r.created_at)) / 3600000000.0 AS hours_open,
       coalesce(o.orders, 0) AS orders
FROM ({SUPPLIES_REGISTRY_SQL}) r
LEFT JOIN (SELECT account, supply_id, count(DISTINCT id) AS orders FROM supply_orders
           GROUP BY account, supply_id) o ON o.account = r.account AND o.supply_id = r.id
"""

RESHIPMENT_RATE_BY_SUPPLY_SQL = f"""
SELECT r.id AS supply_id, coalesce(o.n, 0) AS orders, coalesce(s.n, 0) AS reshipped,
       CASE WHEN coalesce(o.n, 0) > 0 THEN coalesce(s.n, 0)::DOUBLE / o.n END AS rate
FROM ({SUPPLIES_REGISTRY_SQL}) r
LEFT JOIN (SELECT supply_id, count(DISTINCT id) AS n FROM supply_orders GROUP BY 1) o
  ON o.supply_id = r.id
LEFT JOIN (SELECT supply_id, count(DISTINCT order_id) AS n FROM reshipments
           WHERE order_id IS NOT NULL GROUP BY 1) s ON s.supply_id = r.id
"""

_CONTENT_CODE = "nullif(regexp_extract(article, 'wild[0-9]+'), '')"


def _contents_sql() -> str:
    from shelfwise.plans.tasks import _list_text, _options_text

    return f"""
SELECT supply_id, CAST(scan_price AS DECIMAL(38,6)) AS scan_price, order_uid,
       {_CONTENT_CODE} AS local_vendor_code, article, color_code, rid,
       {_wall('created_at')} AS created_at, {_list_text('offices')} AS offices,
       {_list_text('skus')} AS skus, id, warehouse_id, nm_id, chrt_id,
       CAST(CAST(price AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS price,
       CAST(CAST(converted_price AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS converted_price,
       currency_code, converted_currency_code, cargo_type, is_zero_order,
       {_options_text('options')} AS options, account
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC) AS rn
      FROM ({ORDERS_OF_RECENT_SUPPLIES_SQL.replace('SELECT o.account, o.batch, o.supply_id, o.id',
                                                   'SELECT DISTINCT o.*')}) k) x
WHERE rn = 1
"""


SUPPLY_CONTENTS_SQL = _contents_sql()

ORDER_STATE_AT_SCAN_SQL = f"""
WITH shipped AS (
  SELECT DISTINCT o.account, o.supply_id, o.id, r.scan_dt AS scanned_at
  FROM supply_orders o JOIN ({SUPPLIES_REGISTRY_SQL}) r ON r.account = o.account AND r.id = o.supply_id
  WHERE r.scan_dt IS NOT NULL),
last AS (
  SELECT s.account, s.supply_id, s.id, s.scanned_at, max(l.created_at) AS since
  FROM shipped s LEFT JOIN order_status_log l
    ON l.order_id = s.id AND CAST(l.created_at AS TIMESTAMP) <= s.scanned_at
  GROUP BY ALL)
SELECT DISTINCT a.account, a.supply_id, a.id, l.status, a.scanned_at, a.since
FROM last a LEFT JOIN order_status_log l ON l.order_id = a.id AND l.created_at = a.since
"""
