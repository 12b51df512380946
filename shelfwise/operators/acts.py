"""Acceptance-act workbooks as cell grids: headers, body rows and typed lines.

A sheet is one ``(document, landed_on)``.  Its combined headers come from
sheet rows 9 and 10, its date from row 3, and its data from rows 13 on.
Headers are data: they stay in an array and are looked up by value, never
turned into column names (two of them differ only by case).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers as nu
from shelfwise.functions import text as tx
from shelfwise.functions import times as tm
from shelfwise.operators import keyed

FBS_CATEGORY = "act-income-mp"  # seller-fulfilled acts
FBO_CATEGORY = "act-income"     # warehouse box acts
SHEET = ("document", "landed_on")
HEADER_ROWS = (9, 10)
DATE_ROW = 3
FIRST_BODY_ROW = 13
TOTAL = "Итого"          # totals footer text
NO_KIZ = "Нет КИЗов"     # "no marking codes" default

# Combined headers of the seller-fulfilled act and the line columns they fill.
FBS_COLUMNS = {
    "num": "№ п\\п",
    "order_number": "Номер заказа",
    "unit": "Ед. изм.",
    "sticker": "Фактически принято - Стикер/этикетка",
    "quantity": " - Кол-во",
}

# Combined headers of the warehouse box act and the line columns they fill.
FBO_COLUMNS = {
    "num": "№ п\\п",
    "product_name": "Товар (наименование)",
    "unit": "Ед. изм.",
    "barcode": "Фактически принято - баркод",
    "vendor_code": " - артикул продавца",
    "size": " - сорт, размер",
    "kiz": " - КИЗ",
    "box_barcode": " - ШК короба",
    "quantity": " - кол-во",
    "shk_id": " - ШК товара",
}

STICKER = FBS_COLUMNS["sticker"]
BOX_BARCODE = FBO_COLUMNS["box_barcode"]
ROW_NUMBER_HEADER = FBS_COLUMNS["num"]


def sheets(act_sheets: DataFrame) -> DataFrame:
    """One row per sheet with its date row and header rows (partial aggregation)."""
    def row(n):
        return F.max(F.when(F.col("row_no") == n, F.col("cells"))).alias(f"r{n}")

    return act_sheets.groupBy("account", "category", *SHEET).agg(
        row(DATE_ROW), *[row(n) for n in HEADER_ROWS])


def combined_headers(r9: Column, r10: Column) -> Column:
    """``h9 - h10`` when h10 is non-empty, else h9; cells stripped, NULL as ''."""
    width = F.greatest(F.coalesce(F.size(r9), F.lit(0)), F.coalesce(F.size(r10), F.lit(0)))

    def one(i):
        h9 = F.coalesce(tx.strip_space(F.get(r9, i - 1)), F.lit(""))
        h10 = F.coalesce(tx.strip_space(F.get(r10, i - 1)), F.lit(""))
        return F.when(h10 != "", F.concat(h9, F.lit(" - "), h10)).otherwise(h9)

    return F.when(width > 0, F.transform(F.sequence(F.lit(1), width), one)).otherwise(
        F.array().cast("array<string>"))


def sheet_info(act_sheets: DataFrame) -> DataFrame:
    """Per sheet: headers array and raw date text (D3, else F3, else no-date)."""
    s = sheets(act_sheets)
    return s.select("account", "category", *SHEET,
                    combined_headers(F.col("r9"), F.col("r10")).alias("headers"),
                    tm.date_cell(F.get(F.col("r3"), 3), F.get(F.col("r3"), 5)).alias("date_text"))


def header_rows(info: DataFrame) -> DataFrame:
    """Combined headers exploded to (document, landed_on, col_no, header)."""
    return info.select(*SHEET, F.posexplode("headers").alias("col_no", "header")).select(
        *SHEET, (F.col("col_no") + 1).cast("int").alias("col_no"), "header")


def body_rows(act_sheets: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Data rows (row 13 on, at least one non-NULL cell) with their sheet's headers.

    Joined to the per-sheet table on ``(document, landed_on)``; the body side
    is the large one, so AQE can split a very large sheet.
    """
    info = info if info is not None else sheet_info(act_sheets)
    body = act_sheets.where((F.col("row_no") >= FIRST_BODY_ROW)
                            & F.exists("cells", lambda c: c.isNotNull()))
    return body.join(info.select(*SHEET, "headers", "date_text"), list(SHEET)).select(
        "account", "category", *SHEET, "row_no", "cells", "headers", "date_text")


def value_under(header: str) -> Column:
    """The cell under the first column with this exact header; NULL if absent."""
    pos = F.array_position(F.col("headers"), F.lit(header))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def has_value(header: str, predicate) -> Column:
    """Whether any column with this header holds a cell satisfying ``predicate``."""
    idx = F.sequence(F.lit(1), F.greatest(F.size("headers"), F.lit(1)))
    return F.exists(idx, lambda i: (F.get(F.col("headers"), i - 1) == F.lit(header))
                    & F.coalesce(predicate(F.get(F.col("cells"), i - 1)), F.lit(False)))


def bind(body: DataFrame) -> DataFrame:
    """Body rows exploded to one row per header position with the cell value."""
    return body.select("account", "category", *SHEET, "row_no", "cells",
                       F.posexplode("headers").alias("_i", "header")).select(
        "account", "category", *SHEET, "row_no", (F.col("_i") + 1).cast("int").alias("col_no"),
        "header", F.get(F.col("cells"), F.col("_i")).alias("value"))


def without_totals(body: DataFrame) -> DataFrame:
    """Drop body rows holding the totals text under the sticker or row-number header."""
    def is_total(cell):
        return cell == F.lit(TOTAL)

    return body.where(~(has_value(STICKER, is_total) | has_value(ROW_NUMBER_HEADER, is_total)))


def route(body: DataFrame) -> DataFrame:
    """Form of each body row from the identifying column it carries."""
    forms = F.array_compact(F.array(
        F.when(value_under(STICKER).isNotNull(), F.lit("fbs")),
        F.when(value_under(BOX_BARCODE).isNotNull(), F.lit("fbo"))))
    out = body.select(*SHEET, "row_no", "category", F.explode(forms).alias("form"))
    misfiled = (((F.col("form") == "fbs") & (F.col("category") == FBO_CATEGORY))
                | ((F.col("form") == "fbo") & (F.col("category") == FBS_CATEGORY)))
    return out.withColumn("misfiled", misfiled)


def document_window(act_sheets: DataFrame, as_of: dt.date, fbs_days: int = 29) -> DataFrame:
    """Documents a daily run requests: FBS acts of the last days, FBO acts of yesterday."""
    day = F.col("landed_on")
    fbs = (F.col("category") == FBS_CATEGORY) & day.between(
        F.date_sub(F.lit(as_of), fbs_days), F.date_sub(F.lit(as_of), 1))
    fbo = (F.col("category") == FBO_CATEGORY) & (day == F.date_sub(F.lit(as_of), 1))
    return (act_sheets.where(fbs | fbo)
                      .select("account", "category", "landed_on", "document").distinct())


def fbs_lines(body: DataFrame) -> DataFrame:
    """Typed seller-act lines (before the per-key resolution)."""
    rows = body.where(F.col("category") == FBS_CATEGORY)
    picked = rows.select("*", *[value_under(h).alias(c) for c, h in FBS_COLUMNS.items()])
    kept = picked.where(F.col("sticker").isNotNull() & (F.col("sticker") != F.lit(TOTAL)))
    return kept.select(
        nu.lenient_int(F.col("num")).alias("num"), "order_number", "unit", "sticker",
        nu.lenient_int(F.col("quantity")).alias("quantity"), "document",
        tx.document_number(F.col("category"), F.col("document")).alias("document_number"),
        tm.fbs_act_date(F.col("date_text")).alias("date"), "account", "landed_on")


def fbo_lines(body: DataFrame) -> DataFrame:
    """Typed box-act lines with their defaults (before the per-key resolution)."""
    rows = body.where(F.col("category") == FBO_CATEGORY)
    picked = rows.select("*", *[value_under(h).alias(c) for c, h in FBO_COLUMNS.items()])
    kept = picked.where(F.col("box_barcode").isNotNull())
    return kept.select(
        nu.strict_int(F.col("num"), "int", "num").alias("num"), "product_name", "unit",
        "barcode", "vendor_code", "size", F.coalesce(F.col("kiz"), F.lit(NO_KIZ)).alias("kiz"),
        "box_barcode",
        nu.strict_int(F.coalesce(F.col("quantity"), F.lit("1")), "int", "quantity").alias("quantity"),
        "document", tx.document_number(F.col("category"), F.col("document")).alias("document_number"),
        tm.fbo_act_date(F.col("date_text")).alias("date"),
        nu.strict_int(F.coalesce(F.col("shk_id"), F.lit("0")), "bigint", "shk_id").alias("shk_id"),
        "account", "landed_on")


def resolve_lines(lines: DataFrame, keys) -> DataFrame:
    """Per key the line of the latest landing; identical lines in a day count once."""
    return keyed.latest_unique_per_key(lines, keys, "landed_on", "line key")


def declared_totals(info: DataFrame, body: DataFrame) -> DataFrame:
    """Per landed seller act: the total its footer declares against its own lines.

    The first footer counts. Acts without lines or footer stay, with 0 and NULL.
    """
    sticker = value_under(STICKER)
    rows = body.select(*SHEET, "row_no", (sticker == TOTAL).alias("footer"),
                       nu.lenient_int(value_under(FBS_COLUMNS["quantity"])).cast("long").alias("units"))
    sums = rows.groupBy(*SHEET).agg(
        F.min(F.when(F.col("footer"), F.struct("row_no", "units")))["units"].alias("declared"),
        F.count_if(~F.col("footer")).alias("lines"),
        F.sum(F.when(~F.col("footer"), F.col("units"))).alias("units"))
    return info.select("account", *SHEET).join(sums, list(SHEET), "left").na.fill(0, ["lines", "units"]).select(
        "account", *SHEET, "declared", "lines", "units", (F.col("declared") - F.col("units")).alias("difference"))


def act_check(lines: DataFrame, by=("account", "document", "document_number", "date")) -> DataFrame:
    """Per loaded seller act: lines, distinct orders and stickers, units accepted."""
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("sticker").alias("stickers"),
        F.sum("quantity").cast("bigint").alias("units"))


def fbo_units(lines: DataFrame) -> DataFrame:
    """Units, boxes and documents per account, seller code and act date."""
    return lines.groupBy("account", "vendor_code", "date").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("box_barcode").alias("boxes"),
        F.count_distinct("document_number").alias("documents"))


def matched_headers(headers: Column, expected: Column) -> Column:
    """Pairs the expected headers with those found, closest first: (distance, wanted, found).

    Positions count from 0. Headers pair if at most a third of the expected one's
    characters would have to change; ties go to the earlier expected and found header.
    """
    def pairs_of(want: Column, i: Column) -> Column:
        return F.transform(headers, lambda have, k: F.struct(
            F.levenshtein(want, have).alias("distance"), i.alias("wanted"), k.alias("found"),
            ((have != "") & (3 * F.levenshtein(want, have) <= F.length(want))).alias("near")))

    near = F.array_sort(F.filter(F.flatten(F.transform(expected, pairs_of)), lambda p: p["near"]))
    taken = lambda done, p: F.exists(done, lambda d: (d["wanted"] == p["wanted"]) | (d["found"] == p["found"]))
    return F.aggregate(near, F.filter(near, lambda p: F.lit(False)),
                       lambda done, p: F.when(taken(done, p), done).otherwise(F.array_append(done, p)))


def header_changes(info: DataFrame) -> DataFrame:
    """Each sheet's expected and found headers, paired where one may be the other renamed.

    Headers without a partner keep a row of their own. Sheets share few forms, so
    each distinct form is matched once.
    """
    wanted = {FBS_CATEGORY: FBS_COLUMNS, FBO_CATEGORY: FBO_COLUMNS}
    form = F.coalesce(*(F.when(F.col("category") == c, F.array(*map(F.lit, names.values())))
                        for c, names in wanted.items()))
    forms = info.select("category", "headers").distinct().withColumn("expected", form)
    pairs = forms.withColumn("pairs", matched_headers(F.col("headers"), F.col("expected")))
    row = lambda want, found, distance: F.struct(
        F.get("expected", want).alias("expected"), (found + 1).cast("int").alias("col_no"),
        F.get("headers", found).alias("header"), distance.cast("int").alias("distance"))
    none = F.lit(None).cast("int")
    unpaired = lambda names, side: F.filter(F.sequence(F.lit(0), F.size(names) - 1), lambda i: ~F.exists(
        "pairs", lambda p: p[side] == i) & (F.get(names, i) != ""))
    rows = F.concat(F.transform("pairs", lambda p: row(p["wanted"], p["found"], p["distance"])),
                    F.transform(unpaired("expected", "wanted"), lambda i: row(i, none, none)),
                    F.when(F.size("headers") > 0, F.transform(unpaired("headers", "found"), lambda i: row(none, i, none)))
                    .otherwise(F.array()))
    matched = pairs.select("category", "headers", rows.alias("rows"))
    # The plain ``inline`` would have Spark match the headers of every sheet first, to drop those without rows.
    changes = info.join(matched, ["category", "headers"]).select(*SHEET, F.inline_outer("rows"))
    return changes.where(F.coalesce("expected", "header").isNotNull())
