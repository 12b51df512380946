"""Acceptance-act jobs over the landed act workbooks (as cell grids)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import numbers as nu
from shelfwise.functions import text as tx
from shelfwise.functions import times as tm
from shelfwise.operators import acts as ops
from shelfwise.plans import supplies as supply_plans
from shelfwise.schemas import ACCEPTANCE_FBO, ACCEPTANCE_FBS
from shelfwise.session import run_folder
from shelfwise.sinks.keyed import TableStore, current, refresh, upsert
from shelfwise.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 9, 1)
ACT_CHECK_TABLE = "check_act_fbs"


def _sheets(spark, tables_dir):
    return read_table(spark, tables_dir, "act_sheets")


def _store(spark, store):
    if isinstance(store, TableStore):
        return store
    return TableStore(spark, store or run_folder(spark, "tables"))


def _body(spark, tables_dir, category=None):
    sheets = _sheets(spark, tables_dir)
    if category is not None:
        sheets = sheets.where(F.col("category") == category)
    return ops.body_rows(sheets)


def combine_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each act's combined column headers from sheet rows 9 and 10."""
    return ops.header_rows(ops.sheet_info(_sheets(spark, tables_dir)))


def act_header_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed, missing and new column headers of every landed act."""
    return ops.header_changes(ops.sheet_info(_sheets(spark, tables_dir)))


def bind_body_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every act data cell named by its combined header."""
    return ops.bind(_body(spark, tables_dir))


def raw_act_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untyped act lines of both categories with totals footers removed."""
    return ops.bind(ops.without_totals(_body(spark, tables_dir)))


def document_date_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sheet_info(_sheets(spark, tables_dir)).select(*ops.SHEET, "date_text")


def drop_total_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller-act body rows whose sticker is not the totals text (no sticker stays)."""
    body = _body(spark, tables_dir, ops.FBS_CATEGORY)
    keep = ~F.coalesce(ops.value_under(ops.STICKER) == F.lit(ops.TOTAL), F.lit(False))
    return body.where(keep).select(*ops.SHEET, "row_no")


def route_act_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.route(_body(spark, tables_dir))


def document_window(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.document_window(_sheets(spark, tables_dir), as_of)


def all_act_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One index of act documents with first and last landing and landing days."""
    return _sheets(spark, tables_dir).groupBy("account", "category", "document").agg(
        F.min("landed_on").alias("first_landed"), F.max("landed_on").alias("last_landed"),
        F.count_distinct("landed_on").alias("landings"))


def scan_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sheets(spark, tables_dir).select("account", "category", "landed_on", "document").distinct()


def document_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _sheets(spark, tables_dir).select("category", "document").distinct()
    return docs.withColumn("document_number", tx.document_number(F.col("category"), F.col("document")))


def _dates(spark, tables_dir, category, parser):
    info = ops.sheet_info(_sheets(spark, tables_dir).where(F.col("category") == category))
    return info.select(*ops.SHEET, "date_text", parser(F.col("date_text")).alias("date"))


def fbs_act_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dates(spark, tables_dir, ops.FBS_CATEGORY, tm.fbs_act_date)


def fbo_act_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dates(spark, tables_dir, ops.FBO_CATEGORY, tm.fbo_act_date)


def spaced_act_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dates(spark, tables_dir, ops.FBO_CATEGORY, tm.spaced_act_date)


def lenient_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    body = _body(spark, tables_dir, ops.FBS_CATEGORY)
    num = ops.value_under(ops.FBS_COLUMNS["num"])
    qty = ops.value_under(ops.FBS_COLUMNS["quantity"])
    return body.select(*ops.SHEET, "row_no", num.alias("num_text"), qty.alias("quantity_text"),
                       nu.lenient_int(num).alias("num"), nu.lenient_int(qty).alias("quantity"))


def fbo_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    body = _body(spark, tables_dir, ops.FBO_CATEGORY)
    rows = body.where(ops.value_under(ops.BOX_BARCODE).isNotNull())
    c = ops.FBO_COLUMNS
    return rows.select(
        *ops.SHEET, "row_no",
        F.coalesce(ops.value_under(c["kiz"]), F.lit(ops.NO_KIZ)).alias("kiz"),
        nu.strict_int(F.coalesce(ops.value_under(c["quantity"]), F.lit("1")), "int", "quantity")
        .alias("quantity"),
        nu.strict_int(F.coalesce(ops.value_under(c["shk_id"]), F.lit("0")), "bigint", "shk_id")
        .alias("shk_id"))


def _fbs_lines(spark, tables_dir, landings=None) -> DataFrame:
    sheets = landings if landings is not None else _sheets(spark, tables_dir)
    return ops.fbs_lines(ops.body_rows(sheets.where(F.col("category") == ops.FBS_CATEGORY)))


def _fbo_lines(spark, tables_dir) -> DataFrame:
    return ops.fbo_lines(_body(spark, tables_dir, ops.FBO_CATEGORY))


def fbs_lines_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved seller-act lines (one per key, latest landing) without writing."""
    return ops.resolve_lines(_fbs_lines(spark, tables_dir), ACCEPTANCE_FBS.keys)


def fbo_lines_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.resolve_lines(_fbo_lines(spark, tables_dir), ACCEPTANCE_FBO.keys)


def load_fbs_lines(spark: SparkSession, tables_dir: str, store=None, landings=None,
                   refresh_check: bool = True) -> DataFrame:
    """Upsert seller-act lines into ``acceptance_fbs_acts_new`` and refresh the act check."""
    store = _store(spark, store)
    lines = _fbs_lines(spark, tables_dir, landings)
    upsert(store, ACCEPTANCE_FBS, lines.withColumnRenamed("landed_on", ACCEPTANCE_FBS.version))
    table = current(store, ACCEPTANCE_FBS)
    if refresh_check:
        refresh(store, ACT_CHECK_TABLE, ops.act_check(table))
    return table


def fbs_acceptance_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed seller-act lines, one per accepted order sticker."""
    return load_fbs_lines(spark, tables_dir)


def fbo_acceptance_lines(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Typed box-act lines, one per accepted box item."""
    store = _store(spark, store)
    lines = _fbo_lines(spark, tables_dir).withColumnRenamed("landed_on", ACCEPTANCE_FBO.version)
    upsert(store, ACCEPTANCE_FBO, lines)
    return current(store, ACCEPTANCE_FBO)


def fbs_acts_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      days_back: int = 30, store=None) -> DataFrame:
    """Look-back load of seller acts landed in the ``days_back - 1`` days before ``as_of``.

    A daily loop that re-upserts the growing set converges on the latest
    landing per key; this loads the whole window in one plan and one write,
    then refreshes the act check table once.
    """
    sheets = _sheets(spark, tables_dir).where(
        (F.col("category") == ops.FBS_CATEGORY)
        & F.col("landed_on").between(F.date_sub(F.lit(as_of), days_back - 1),
                                     F.date_sub(F.lit(as_of), 1)))
    return load_fbs_lines(spark, tables_dir, store, landings=sheets)


def refresh_acceptance_view(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Load seller-act lines, then recompute the act check table and return it."""
    store = _store(spark, store)
    load_fbs_lines(spark, tables_dir, store)
    return store.read(ACT_CHECK_TABLE)


def act_check_summary(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """Load seller-act lines, then replace the stored summary with one row per act."""
    lines = load_fbs_lines(spark, tables_dir, store := _store(spark, store), refresh_check=False)
    return refresh(store, "act_check_summary",
                   ops.act_check(lines, by=("account", "document", "document_number")))


def act_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total each landed seller act declares in its footer, compared with its lines."""
    sheets = _sheets(spark, tables_dir).where(F.col("category") == ops.FBS_CATEGORY)
    info = ops.sheet_info(sheets)
    return ops.declared_totals(info, ops.body_rows(sheets, info))


def fbo_units_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fbo_units(fbo_lines_view(spark, tables_dir))


def unaccepted_supply_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of scanned supplies that no seller acceptance line lists."""
    scanned = (supply_plans.registry_view(spark, tables_dir)
               .where(F.col("scan_dt").isNotNull())
               .select("account", F.col("id").alias("supply_id")))
    orders = (read_table(spark, tables_dir, "supply_orders")
              .join(scanned, ["account", "supply_id"], "left_semi")
              .select("account", "supply_id", "id").distinct())
    accepted = fbs_lines_view(spark, tables_dir).select(F.col("order_number")).distinct()
    return orders.join(accepted, orders["id"].cast("string") == accepted["order_number"],
                       "left_anti")


def unknown_act_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller acceptance lines naming an order number no landed task has."""
    lines = fbs_lines_view(spark, tables_dir)
    ids = (read_table(spark, tables_dir, "assembly_tasks")
           .select(F.col("id").cast("string").alias("_id")).distinct())
    return (lines.join(ids, lines["order_number"] == ids["_id"], "left_anti")
                 .select("account", "document_number", "order_number", "sticker"))


# Expected results of the act jobs as DuckDB SQL.

def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def _combined(i: str) -> str:
    h9 = f"coalesce({_strip(f'r9[{i}]')}, '')"
    h10 = f"coalesce({_strip(f'r10[{i}]')}, '')"
    return f"CASE WHEN {h10} <> '' THEN {h9} || ' - ' || {h10} ELSE {h9} END"


_SHEETS_SQL = f"""
WITH s AS (
  SELECT account, category, document, landed_on,
         max(CASE WHEN row_no = 3 THEN cells END) AS r3,
         max(CASE WHEN row_no = 9 THEN cells END) AS r9,
         max(CASE WHEN row_no = 10 THEN cells END) AS r10
  FROM act_sheets GROUP BY account, category, document, landed_on),
h AS (
  SELECT account, category, document, landed_on,
         list_transform(range(1, greatest(coalesce(len(r9), 0), coalesce(len(r10), 0)) + 1),
                        lambda i: {_combined('i')}) AS headers,
         coalesce(nullif(r3[4], ''), nullif(r3[6], ''), 'Нет даты') AS date_text
  FROM s),
body AS (
  SELECT b.account, b.category, b.landed_on, b.document, b.row_no, b.cells, h.headers, h.date_text
  FROM act_sheets b JOIN h ON h.document = b.document AND h.landed_on = b.landed_on
  WHERE b.row_no >= 13 AND len(list_filter(b.cells, lambda c: c IS NOT NULL)) > 0)
"""


def _under(header: str) -> str:
    return f"cells[list_position(headers, '{header}')]"


def _has(header: str, text: str) -> str:
    return (f"len(list_filter(range(1, len(headers) + 1), "
            f"lambda i: headers[i] = '{header}' AND cells[i] = '{text}')) > 0")


_BIND = """
SELECT account, category, landed_on, document, row_no, CAST(i AS INTEGER) AS col_no,
       headers[i] AS header, cells[i] AS value
FROM {src}, range(1, len(headers) + 1) t(i)
"""

COMBINE_HEADERS_SQL = _SHEETS_SQL + """
SELECT document, landed_on, CAST(i AS INTEGER) AS col_no, headers[i] AS header
FROM h, range(1, len(headers) + 1) t(i)
"""

BIND_BODY_ROWS_SQL = _SHEETS_SQL + _BIND.format(src="body")

RAW_ACT_LINES_SQL = _SHEETS_SQL + _BIND.format(src=f"""(SELECT * FROM body WHERE NOT (
    {_has(ops.STICKER, ops.TOTAL)} OR {_has(ops.ROW_NUMBER_HEADER, ops.TOTAL)})) k""")

DOCUMENT_DATE_CELL_SQL = _SHEETS_SQL + "SELECT document, landed_on, date_text FROM h"

DROP_TOTAL_ROWS_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, row_no FROM body
WHERE category = 'act-income-mp' AND {_under(ops.STICKER)} IS DISTINCT FROM 'Итого'
"""

ROUTE_ACT_ROWS_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, row_no, category, 'fbs' AS form, category = 'act-income' AS misfiled
FROM body WHERE {_under(ops.STICKER)} IS NOT NULL
UNION ALL
SELECT document, landed_on, row_no, category, 'fbo' AS form, category = 'act-income-mp' AS misfiled
FROM body WHERE {_under(ops.BOX_BARCODE)} IS NOT NULL
"""

DOCUMENT_WINDOW_SQL = """
SELECT DISTINCT account, category, landed_on, document FROM act_sheets
WHERE (category = 'act-income-mp' AND landed_on BETWEEN DATE '2025-08-03' AND DATE '2025-08-31')
   OR (category = 'act-income' AND landed_on = DATE '2025-08-31')
"""

ALL_ACT_DOCUMENTS_SQL = """
SELECT account, category, document, min(landed_on) AS first_landed, max(landed_on) AS last_landed,
       count(DISTINCT landed_on) AS landings
FROM act_sheets GROUP BY account, category, document
"""

SCAN_DOCUMENT_INDEX_SQL = """
SELECT DISTINCT account, category, landed_on, document FROM act_sheets
"""

_DOC_NUMBER = """CASE
  WHEN category = 'act-income-mp' THEN nullif(regexp_extract(document, 'act-income-mp-([0-9]+)\\.zip', 1), '')
  WHEN category = 'act-income' THEN nullif(regexp_extract(document, '([0-9]+)\\.zip', 1), '') END"""

DOCUMENT_NUMBER_SQL = f"""
SELECT category, document, {_DOC_NUMBER} AS document_number
FROM (SELECT DISTINCT category, document FROM act_sheets) d
"""


def _fbs_date(t: str) -> str:
    s = _strip(f"replace({t}, ' г.', '')")
    p = f"string_split({s}, '.')"
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN "
            f"TRY_CAST({p}[3] || '-' || lpad({p}[2], 2, '0') || '-' || lpad({p}[1], 2, '0') AS DATE) END")


def _fbo_date(t: str) -> str:
    r = f"regexp_extract_all({t}, '[0-9]+')"
    part = "lpad(CAST(TRY_CAST({r}[{k}] AS INTEGER) AS VARCHAR), 2, '0')"
    return (f"CASE WHEN len({r}) >= 3 AND len({r}[3]) = 4 THEN TRY_CAST({r}[3] || '-' || "
            f"{part.format(r=r, k=2)} || '-' || {part.format(r=r, k=1)} AS DATE) END")


def _spaced_date(t: str) -> str:
    s = _strip(f"replace(replace({t}, '\"', ''), 'г', '')")
    p = f"regexp_split_to_array({s}, '\\s+')"
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}\\s+[0-9]{{1,2}}\\s+[0-9]{{4}}') THEN "
            f"TRY_CAST({p}[3] || '-' || lpad({p}[2], 2, '0') || '-' || lpad({p}[1], 2, '0') AS DATE) END")


FBS_ACT_DATE_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, date_text, {_fbs_date('date_text')} AS date FROM h
WHERE category = 'act-income-mp'
"""

FBO_ACT_DATE_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, date_text, {_fbo_date('date_text')} AS date FROM h
WHERE category = 'act-income'
"""

SPACED_ACT_DATE_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, date_text, {_spaced_date('date_text')} AS date FROM h
WHERE category = 'act-income'
"""


def _lenient(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim({t}) AS DOUBLE)) AS INTEGER), 0) ELSE 0 END")


LENIENT_INT_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, row_no, num_text, quantity_text,
       {_lenient('num_text')} AS num, {_lenient('quantity_text')} AS quantity
FROM (SELECT *, {_under(ops.FBS_COLUMNS['num'])} AS num_text,
             {_under(ops.FBS_COLUMNS['quantity'])} AS quantity_text
      FROM body WHERE category = 'act-income-mp') b
"""

FBO_DEFAULTS_SQL = _SHEETS_SQL + f"""
SELECT document, landed_on, row_no,
       coalesce({_under(ops.FBO_COLUMNS['kiz'])}, 'Нет КИЗов') AS kiz,
       CAST(coalesce({_under(ops.FBO_COLUMNS['quantity'])}, '1') AS INTEGER) AS quantity,
       CAST(coalesce({_under(ops.FBO_COLUMNS['shk_id'])}, '0') AS BIGINT) AS shk_id
FROM body WHERE category = 'act-income' AND {_under(ops.BOX_BARCODE)} IS NOT NULL
"""


def _fbs_lines_sql(where: str = "") -> str:
    c = ops.FBS_COLUMNS
    return _SHEETS_SQL + f""",
raw AS (
  SELECT {_under(c['num'])} AS num_t, {_under(c['order_number'])} AS order_number,
         {_under(c['unit'])} AS unit, {_under(c['sticker'])} AS sticker,
         {_under(c['quantity'])} AS qty_t, document, category, date_text, account, landed_on
  FROM body WHERE category = 'act-income-mp' {where}),
lines AS (
  SELECT DISTINCT {_lenient('num_t')} AS num, order_number, unit, sticker,
         {_lenient('qty_t')} AS quantity, document, {_DOC_NUMBER} AS document_number,
         {_fbs_date('date_text')} AS date, account, landed_on
  FROM raw WHERE sticker IS NOT NULL AND sticker <> 'Итого')
SELECT num, order_number, unit, sticker, quantity, document, document_number, date, account
FROM (SELECT *, row_number() OVER (PARTITION BY order_number, sticker, document_number
                                   ORDER BY landed_on DESC) AS rn FROM lines) x
WHERE rn = 1
"""


FBS_ACCEPTANCE_LINES_SQL = _fbs_lines_sql()
FBS_ACTS_BACKFILL_SQL = _fbs_lines_sql(
    "AND landed_on BETWEEN DATE '2025-08-03' AND DATE '2025-08-31'")


def _fbo_lines_sql() -> str:
    c = ops.FBO_COLUMNS
    return _SHEETS_SQL + f""",
raw AS (
  SELECT *, {', '.join(f"{_under(h)} AS {k}" for k, h in c.items())}
  FROM body WHERE category = 'act-income'),
lines AS (
  SELECT DISTINCT CAST(num AS INTEGER) AS num, product_name, unit, barcode, vendor_code, size,
         coalesce(kiz, 'Нет КИЗов') AS kiz, box_barcode,
         CAST(coalesce(quantity, '1') AS INTEGER) AS quantity, document,
         {_DOC_NUMBER} AS document_number, {_fbo_date('date_text')} AS date,
         CAST(coalesce(shk_id, '0') AS BIGINT) AS shk_id, account, landed_on
  FROM raw WHERE box_barcode IS NOT NULL)
SELECT num, product_name, unit, barcode, vendor_code, size, kiz, box_barcode, quantity, document,
       document_number, date, shk_id, account
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_code, box_barcode, document_number, shk_id
                                   ORDER BY landed_on DESC) AS rn FROM lines) x
WHERE rn = 1
"""


FBO_ACCEPTANCE_LINES_SQL = _fbo_lines_sql()

FBO_UNITS_BY_VENDOR_SQL = f"""
SELECT account, vendor_code, date, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT box_barcode) AS boxes, count(DISTINCT document_number) AS documents
FROM ({FBO_ACCEPTANCE_LINES_SQL}) l GROUP BY account, vendor_code, date
"""

UNKNOWN_ACT_ORDERS_SQL = f"""
SELECT account, document_number, order_number, sticker FROM ({FBS_ACCEPTANCE_LINES_SQL}) l
WHERE order_number IS NULL
   OR order_number NOT IN (SELECT CAST(id AS VARCHAR) FROM assembly_tasks)
"""

UNACCEPTED_SUPPLY_ORDERS_SQL = f"""
SELECT DISTINCT o.account, o.supply_id, o.id FROM supply_orders o
JOIN ({supply_plans.SUPPLIES_REGISTRY_SQL}) r ON r.account = o.account AND r.id = o.supply_id
WHERE r.scan_dt IS NOT NULL
  AND CAST(o.id AS VARCHAR) NOT IN (SELECT order_number FROM ({FBS_ACCEPTANCE_LINES_SQL}) l
                                    WHERE order_number IS NOT NULL)
"""
