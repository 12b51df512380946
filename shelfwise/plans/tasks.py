"""Assembly-task jobs: the keyed task state history and reports over the task feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import numbers as nu
from shelfwise.functions import text as tx
from shelfwise.functions import times as tm
from shelfwise.operators import tasks as ops
from shelfwise.operators.landings import duplicate_landings
from shelfwise.operators.landings import open_field_types as landed_field_types
from shelfwise.operators.keyed import null_safe_equal
from shelfwise.schemas import STATUS_MODEL
from shelfwise.session import run_folder
from shelfwise.sinks.keyed import TableStore, current, newest_rows, upsert
from shelfwise.sources.tables import read_table

TASK_KEY_COLS = ["account", "batch", "page", "pos"]


def _tasks(spark, tables_dir):
    return read_table(spark, tables_dir, "assembly_tasks")


def _joined(spark, tables_dir):
    return ops.tasks_with_status(_tasks(spark, tables_dir),
                                 read_table(spark, tables_dir, "task_statuses"))


def _store(spark: SparkSession, store: TableStore | str | None) -> TableStore:
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or run_folder(spark, "tables"))


def load_status_model(spark: SparkSession, tables_dir: str, store=None,
                      filtered: bool = True, report_duplicates: bool = True) -> DataFrame:
    """Load every landing of the task and status feeds into the state history table.

    Task rows join status rows of their batch; with ``filtered`` rows lacking a
    marketplace status or still waiting after a seller cancel are dropped and
    ``scan_price`` is filled from ``price`` (the scripted load), otherwise every
    joined state stays and ``scan_price`` keeps kopecks.  The per-batch count of
    repeated state keys is written next to the table.  The load is an upsert by
    ``(id, supplier_status, wb_status)`` with NULL keys matching, so loading the
    same batches again leaves the table unchanged.
    """
    store = _store(spark, store)
    joined = _joined(spark, tables_dir)
    if report_duplicates:
        store.write(f"{STATUS_MODEL.name}_duplicate_keys", ops.count_duplicate_keys(joined))
    if filtered:
        joined = ops.drop_cancelled_waiting(ops.drop_missing_status(joined))
    rows = ops.status_model_rows(joined, scan_price_from_price=filtered)
    upsert(store, STATUS_MODEL, rows)
    return current(store, STATUS_MODEL)


def assembly_status_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed history of the distinct states each task was seen in."""
    return load_status_model(spark, tables_dir)


def assembly_status_model_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined state, including missing and cancelled-waiting ones; scan price in kopecks."""
    return load_status_model(spark, tables_dir, filtered=False, report_duplicates=False)


def status_model_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state history as computed from the feeds, without writing a table."""
    joined = ops.drop_cancelled_waiting(ops.drop_missing_status(_joined(spark, tables_dir)))
    rows = ops.status_model_rows(joined)
    return newest_rows(rows, STATUS_MODEL).select(*STATUS_MODEL.names)


def tasks_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks with their looked-up statuses; several answers fan out."""
    return _joined(spark, tables_dir).select(*TASK_KEY_COLS, "id", "supplier_status", "wb_status")


def drop_missing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_missing_status(tasks_with_status(spark, tables_dir))


def drop_cancelled_waiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_cancelled_waiting(tasks_with_status(spark, tables_dir))


def dedup_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_status_rows(tasks_with_status(spark, tables_dir))


def count_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_duplicate_keys(tasks_with_status(spark, tables_dir))


def ids_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ids_by_account(_tasks(spark, tables_dir))


def batch_ids(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    return ops.batch_ids(_tasks(spark, tables_dir), size)


def preview_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five smallest state keys of the history with their ruble prices."""
    joined = ops.drop_cancelled_waiting(ops.drop_missing_status(_joined(spark, tables_dir)))
    # Only the states of five keys are rendered and compared, not the whole history.
    first = (joined.select(*ops.STATE_KEY).distinct()
             .orderBy(*[F.col(c).asc_nulls_first() for c in ops.STATE_KEY]).limit(5))
    rows = joined.join(F.broadcast(first), null_safe_equal(joined, first, ops.STATE_KEY), "left_semi")
    return newest_rows(ops.status_model_rows(rows), STATUS_MODEL).select(
        *ops.STATE_KEY, "nm_id", "price", "converted_price", "scan_price")


def product_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose orders and stock run under different codes, with the tasks affected."""
    return ops.code_conflicts(_tasks(spark, tables_dir), read_table(spark, tables_dir, "article"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often product codes share a basket, against chance."""
    return ops.bought_together(_tasks(spark, tables_dir))


def open_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of the undeclared parts of landed tasks, per run."""
    return landed_field_types(_tasks(spark, tables_dir))


def _distinct_landings(spark, tables_dir):
    return _tasks(spark, tables_dir).dropDuplicates(TASK_KEY_COLS)


def local_vendor_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    arts = _tasks(spark, tables_dir).select("article").distinct()
    return arts.select("article", tx.local_vendor_code(F.col("article")).alias("local_vendor_code"))


def list_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_landings(spark, tables_dir).select(
        *TASK_KEY_COLS, tx.list_to_text(F.col("offices")).alias("offices_text"),
        tx.list_to_text(F.col("skus")).alias("skus_text"))


def options_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_landings(spark, tables_dir).select(
        *TASK_KEY_COLS, tx.options_to_text(F.col("options")).alias("options_text"))


def kopecks_to_rubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_landings(spark, tables_dir).select(
        *TASK_KEY_COLS,
        *[nu.kopecks_to_rubles(F.col(c)).alias(f"{c}_rub")
          for c in ("price", "converted_price", "scan_price")])


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _tasks(spark, tables_dir).select("created_at").distinct()
    return texts.select("created_at", tm.iso_instant(F.col("created_at")).alias("instant"),
                        tm.iso_wall(F.col("created_at")).alias("wall"))


def moscow_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _tasks(spark, tables_dir).select("created_at").distinct()
    msk = tm.zone_wall(tm.iso_instant(F.col("created_at")))
    return texts.select("created_at", msk.alias("created_at_msk"), F.to_date(msk).alias("date"))


def daily_orders_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_orders(_tasks(spark, tables_dir))


def cancellation_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancellation_rate(status_model_view(spark, tables_dir))


def late_arriving_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_arrivals(_tasks(spark, tables_dir))


def approx_distinct_orders_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_tasks(_tasks(spark, tables_dir))


LANDED_FEEDS = ("assembly_tasks", "task_statuses", "supplies", "supply_orders")


def duplicate_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each feed and run repeat another row exactly."""
    return duplicate_landings({name: read_table(spark, tables_dir, name) for name in LANDED_FEEDS})


# Expected results of the task jobs as DuckDB SQL.

DUPLICATE_LANDING_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS feed, batch, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated
FROM (SELECT x.batch, count(*) AS n FROM {name} x GROUP BY x.batch, CAST(x AS VARCHAR)) GROUP BY batch
""" for name in LANDED_FEEDS)

TASKS_WITH_STATUS_SQL = """
SELECT t.account, t.batch, t.page, t.pos, t.id, s.supplier_status, s.wb_status
FROM assembly_tasks t LEFT JOIN task_statuses s
  ON s.batch = t.batch AND s.account = t.account AND s.id = t.id
"""

DROP_MISSING_STATUS_SQL = f"""
SELECT * FROM ({TASKS_WITH_STATUS_SQL}) j WHERE wb_status IS NOT NULL AND wb_status <> 'NaN'
"""

DROP_CANCELLED_WAITING_SQL = f"""
SELECT * FROM ({TASKS_WITH_STATUS_SQL}) j
WHERE NOT (wb_status IS NOT DISTINCT FROM 'waiting' AND supplier_status IS NOT DISTINCT FROM 'cancel')
"""

DEDUP_STATUS_ROWS_SQL = f"""
SELECT batch, id, supplier_status, wb_status, account, page, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY batch, id, supplier_status, wb_status
                               ORDER BY account, page, pos) AS rn
  FROM ({TASKS_WITH_STATUS_SQL}) j) x WHERE rn = 1
"""

COUNT_DUPLICATE_KEYS_SQL = f"""
SELECT batch, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows FROM (
  SELECT batch, count(*) AS n FROM ({TASKS_WITH_STATUS_SQL}) j
  GROUP BY batch, id, supplier_status, wb_status) k GROUP BY batch
"""

IDS_BY_ACCOUNT_SQL = """
SELECT account, batch, list_sort(list(id)) AS ids FROM assembly_tasks
WHERE account IS NOT NULL GROUP BY account, batch
"""

BATCH_IDS_SQL = """
SELECT account, batch, CAST(idx // 1000 AS INTEGER) AS chunk_no, list(id ORDER BY idx) AS ids FROM (
  SELECT account, batch, id,
         row_number() OVER (PARTITION BY account, batch ORDER BY page, pos) - 1 AS idx
  FROM assembly_tasks) x GROUP BY account, batch, idx // 1000
"""

_ESCAPED = r"""replace(replace(replace(replace({x}, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')"""
_QUOTE = rf"""CASE WHEN {{x}} IS NULL THEN 'None'
  WHEN contains({{x}}, '''') AND NOT contains({{x}}, '"') THEN '"' || {_ESCAPED} || '"'
  ELSE '''' || replace({_ESCAPED}, '''', '\''') || '''' END"""


def _list_text(col: str) -> str:
    quoted = f"list_transform({col}, lambda x: {_QUOTE.format(x='x')})"
    return f"translate(array_to_string({quoted}, ', '), '[]', '')"


def _options_text(col: str) -> str:
    entry = f"{_QUOTE.format(x='e.key')} || ': ' || {_QUOTE.format(x='e.value')}"
    return f"array_to_string(list_transform(map_entries({col}), lambda e: {entry}), ', ')"


_CODE = "nullif(regexp_extract(article, 'wild[0-9]+'), '')"
_MSK = "timezone('Europe/Moscow', CAST(created_at AS TIMESTAMPTZ))"


def _rub(col: str) -> str:
    return f"CAST(CAST({col} AS DECIMAL(20,0)) / 100 AS DECIMAL(10,3))"


LOCAL_VENDOR_CODE_SQL = f"""
SELECT DISTINCT article, {_CODE} AS local_vendor_code FROM assembly_tasks
"""

LIST_TO_TEXT_SQL = f"""
SELECT DISTINCT account, batch, page, pos, {_list_text('offices')} AS offices_text,
       {_list_text('skus')} AS skus_text FROM assembly_tasks
"""

OPTIONS_TO_TEXT_SQL = f"""
SELECT DISTINCT account, batch, page, pos, {_options_text('options')} AS options_text
FROM assembly_tasks
"""

KOPECKS_TO_RUBLES_SQL = f"""
SELECT DISTINCT account, batch, page, pos, {_rub('price')} AS price_rub,
       {_rub('converted_price')} AS converted_price_rub, {_rub('scan_price')} AS scan_price_rub
FROM assembly_tasks
"""

PARSE_TIMESTAMP_SQL = """
SELECT DISTINCT created_at, CAST(created_at AS TIMESTAMPTZ) AS instant,
       CAST(regexp_replace(created_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS wall
FROM assembly_tasks
"""

MOSCOW_BUSINESS_DATE_SQL = f"""
SELECT DISTINCT created_at, {_MSK} AS created_at_msk, CAST({_MSK} AS DATE) AS date
FROM assembly_tasks
"""


def _model_sql(filtered: bool) -> str:
    where = ("WHERE wb_status IS NOT NULL AND wb_status <> 'NaN' AND NOT (wb_status "
             "IS NOT DISTINCT FROM 'waiting' AND supplier_status IS NOT DISTINCT FROM 'cancel')"
             if filtered else "")
    scan = _rub("price") if filtered else "CAST(scan_price AS DECIMAL(10,3))"
    return f"""
SELECT CAST({_MSK} AS DATE) AS date, nm_id, {_CODE} AS local_vendor_code, article AS vendor_code,
       id, supplier_status, wb_status, supply_id, address, {scan} AS scan_price,
       {_rub('price')} AS price, {_rub('converted_price')} AS converted_price, comment,
       delivery_type, order_uid, color_code, rid, CAST(created_at AS TIMESTAMPTZ) AS created_at,
       {_MSK} AS created_at_msk, {_list_text('offices')} AS offices, {_list_text('skus')} AS skus,
       warehouse_id, chrt_id, currency_code, converted_currency_code, cargo_type, is_zero_order,
       {_options_text('options')} AS options, office_id, account
FROM (SELECT *, row_number() OVER (PARTITION BY id, supplier_status, wb_status
                                   ORDER BY batch DESC, account, page, pos) AS rn
      FROM (SELECT t.*, s.supplier_status, s.wb_status FROM assembly_tasks t
            LEFT JOIN task_statuses s ON s.batch = t.batch AND s.account = t.account AND s.id = t.id) j
      {where}) x
WHERE rn = 1
"""


ASSEMBLY_STATUS_MODEL_SQL = _model_sql(True)
ASSEMBLY_STATUS_MODEL_UNFILTERED_SQL = _model_sql(False)

PREVIEW_PRICES_SQL = f"""
SELECT id, supplier_status, wb_status, nm_id, price, converted_price, scan_price
FROM ({ASSEMBLY_STATUS_MODEL_SQL}) m
ORDER BY id NULLS FIRST, supplier_status NULLS FIRST, wb_status NULLS FIRST LIMIT 5
"""

_LATEST_TASKS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC, account, page, pos) rn
               FROM assembly_tasks) x WHERE rn = 1
"""

DAILY_ORDERS_BY_VENDOR_SQL = f"""
SELECT CAST({_MSK} AS DATE) AS date, account, {_CODE} AS local_vendor_code, count(*) AS tasks,
       CAST(sum(CAST(price AS DECIMAL(20,0)) / 100) AS DECIMAL(20,2)) AS revenue_rub,
       count(*) FILTER (WHERE is_zero_order) AS zero_orders
FROM ({_LATEST_TASKS}) t GROUP BY 1, 2, 3
"""

CANCELLATION_RATE_BY_VENDOR_SQL = f"""
SELECT local_vendor_code, count(DISTINCT id) AS tasks,
       count(DISTINCT id) FILTER (WHERE supplier_status = 'cancel' OR wb_status IN
         ('canceled', 'canceled_by_client', 'declined_by_client')) AS cancelled,
       (count(DISTINCT id) FILTER (WHERE supplier_status = 'cancel' OR wb_status IN
         ('canceled', 'canceled_by_client', 'declined_by_client')))::DOUBLE / count(DISTINCT id) AS rate
FROM ({ASSEMBLY_STATUS_MODEL_SQL}) m GROUP BY local_vendor_code
"""

LATE_ARRIVING_TASKS_SQL = """
WITH f AS (
  SELECT id, batch AS first_batch, account, CAST(created_at AS TIMESTAMPTZ) AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch, account, page, pos) rn
    FROM assembly_tasks) x WHERE rn = 1),
w AS (SELECT a.id, max(b.created_at) AS watermark FROM f a JOIN f b
      ON a.account = b.account AND b.first_batch < a.first_batch GROUP BY a.id)
SELECT f.id, f.account, f.first_batch, f.created_at, w.watermark,
       (epoch_us(w.watermark) - epoch_us(f.created_at)) / 3600000000.0 AS lag_hours
FROM f JOIN w ON f.id = w.id WHERE f.created_at < w.watermark
"""

PRODUCT_CODE_CONFLICTS_SQL = f"""
WITH seen AS (
  SELECT nm_id, article, {_CODE} AS text_code,
         count(DISTINCT id) AS tasks
  FROM assembly_tasks GROUP BY nm_id, article)
SELECT s.nm_id, s.article, s.text_code, a.local_vendor_code AS catalog_code,
       a.nm_id IS NOT NULL AS in_catalog, s.tasks
FROM seen s LEFT JOIN article a ON a.nm_id = s.nm_id
WHERE s.text_code IS DISTINCT FROM a.local_vendor_code
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH codes AS (
  SELECT DISTINCT order_uid, {_CODE} AS code FROM assembly_tasks
  WHERE order_uid IS NOT NULL AND {_CODE} IS NOT NULL),
each AS (SELECT code, count(*) AS n FROM codes GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS baskets, any_value(x.n) AS baskets_a,
       any_value(y.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_uid) FROM codes) / (any_value(x.n) * any_value(y.n)) AS lift
FROM codes a JOIN codes b ON a.order_uid = b.order_uid AND a.code < b.code
JOIN each x ON x.code = a.code JOIN each y ON y.code = b.code
GROUP BY a.code, b.code
"""
