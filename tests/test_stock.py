import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import report as rp
from shelfwise.operators import stock as ops
from shelfwise.plans import stock as plan
from shelfwise.sinks.report import export_csv
from tests.compare import assert_same_bag

CASES = [
    (plan.scan_reserves, plan.SCAN_RESERVES_SQL),
    (plan.reserves_by_type, plan.RESERVES_BY_TYPE_SQL),
    (plan.balances_by_product, plan.BALANCES_BY_PRODUCT_SQL),
    (plan.merge_stock_sources, plan.MERGE_STOCK_SOURCES_SQL),
    (plan.stock_position, plan.STOCK_POSITION_SQL),
    (plan.stock_position_with_technical, plan.STOCK_POSITION_WITH_TECHNICAL_SQL),
    (plan.scan_report_grid, plan.SCAN_REPORT_GRID_SQL),
    (plan.order_stock_cover, plan.ORDER_STOCK_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert assert_same_bag(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_position_invariant(spark, sf_mid):
    merged = plan.merge_stock_sources(spark, sf_mid)
    pos = ops.stock_position(merged)
    bad = (pos.join(merged.select("product_id", "available", F.col("reserve_fbs").alias("fbs0")),
                    pos["product_id"].eqNullSafe(merged["product_id"]))
              .where(F.col("free") + pos["reserve_fbs"] != F.col("available") + F.col("fbs0")))
    assert bad.count() == 0


def test_hand_case(spark):
    reserves = spark.createDataFrame(
        [("wild1", [("ФБС", 4)]), ("wild3", [])],
        "product_id string, delivery_type_data array<struct<reserve_type:string,current_reserve:bigint>>")
    balances = spark.createDataFrame([("wild1", 1, 10, 2), ("wild2", 2, 5, 5)],
                                     "product_id string, warehouse_id int, physical_quantity bigint, "
                                     "available_quantity bigint")
    counts = spark.createDataFrame([("wild1", 3)], "local_vendor_code string, new_count bigint")
    got = {r["product_id"]: tuple(r)[1:] for r in ops.stock_position(ops.merge_stock_sources(
        ops.reserves_by_type(reserves), ops.balances_by_product(balances), counts)).collect()}
    assert got == {"wild1": (10, -1, 7, 0), "wild3": (0, 0, 0, 0)}


def _brute_patch(grid_rows, pos_rows):
    header = next(c for r, c in grid_rows if r == 1)
    keys = [i for i, h in enumerate(header) if h is not None and "wild" in h.lower()]
    targets = {h: f for h, f in rp.STOCK_HEADERS.items()}
    tpos = [i for i, h in enumerate(header) if h in targets]
    out = {}
    for row_no, cells in grid_rows:
        cells = list(cells)
        if row_no >= 2 and keys and tpos:
            key = cells[keys[-1]] if keys[-1] < len(cells) else None
            if key is not None and key in pos_rows:
                cells += [""] * (tpos[-1] + 1 - len(cells))
                for i in tpos:
                    cells[i] = str(pos_rows[key][targets[header[i]]])
        out[row_no] = cells
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_update_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    grid = [(r["row_no"], r["cells"]) for r in spark.read.parquet(f"{tables}/stock_report.parquet").collect()]
    pos = {r["product_id"]: r.asDict() for r in plan.stock_position(spark, tables).collect()}
    expected = _brute_patch(grid, pos)
    got = {r["row_no"]: list(r["cells"]) for r in plan.stock_report_update(spark, tables).collect()}
    assert got == expected
    drift = {(r["row_no"], r["column"]): (r["old_value"], r["new_value"])
             for r in plan.report_stock_drift(spark, tables).collect()}
    old = dict(grid)
    header = old[1]
    want = {}
    for row_no, cells in expected.items():
        for i, h in enumerate(header):
            if h in rp.STOCK_HEADERS:
                before = old[row_no][i] if i < len(old[row_no]) and old[row_no][i] is not None else ""
                after = cells[i] if i < len(cells) and cells[i] is not None else ""
                if before != after:
                    want[(row_no, h)] = (before, after)
    assert drift == want


def test_grid_without_key_is_unchanged(spark):
    grid = spark.createDataFrame([(1, ["name", "Резерв ФБО\n(сервис)"]), (2, ["x", "1"])],
                                 "row_no bigint, cells array<string>")
    pos = spark.createDataFrame([("x", 1, 2, 3, 4)], "product_id string, physical bigint, free bigint, "
                                "reserve_fbs bigint, reserve_fbo bigint")
    got = {r[0]: list(r[1]) for r in rp.patch_by_key(grid, pos).collect()}
    assert got == {1: ["name", "Резерв ФБО\n(сервис)"], 2: ["x", "1"]}


def test_patch_by_position(spark):
    grid = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["1", "2"]), (3, ["4", "5", "6"])],
                                 "row_no bigint, cells array<string>")
    values = spark.createDataFrame([(0, ["x", "y"]), (1, ["z", "w"]), (2, ["p", "q"])],
                                   "row_idx bigint, values array<string>")
    got = {r[0]: list(r[1]) for r in rp.patch_by_position(grid, ["c", "a"], values).collect()}
    assert got == {1: ["a", "b", "c"], 2: ["y", "2", "x"], 3: ["w", "5", "z"], 4: ["q", "", "p"]}
    with pytest.raises(Exception, match="is not in row 1"):
        rp.patch_by_position(grid, ["missing"], values).collect()


def test_report_holds_the_position_in_code_order(spark, sf_small):
    rows = {r["row_no"]: list(r["cells"]) for r in plan.patch_report_by_position(spark, sf_small).collect()}
    spots = [rows[1].index(h) for h in ["Артикул WILD", *rp.STOCK_HEADERS]]
    position = plan.stock_position(spark, sf_small).where("product_id IS NOT NULL").collect()
    want = sorted([r["product_id"], *(str(r[f]) for f in rp.STOCK_HEADERS.values())] for r in position)
    assert [[rows[n][i] for i in spots] for n in range(2, len(want) + 2)] == want


def test_csv_reads_back_as_the_sheet(spark, tmp_path):
    grid = [(1, ["код", 'a "b"', "c,d"]), (2, [" 007 ", None]), (3, []), (4, ["x\ny", "\\", "\r"])]
    df = spark.createDataFrame(grid, "row_no bigint, cells array<string>").repartition(3)
    records = export_csv(df, str(tmp_path / "csv")).orderBy("row_no").collect()
    assert records[1]["record"] == " 007 ,,"
    (file,) = (tmp_path / "csv").glob("part-*")
    with file.open(encoding="utf-8", newline="") as text:
        got = list(csv.reader(text))
    assert got == [[c or "" for c in cells] + [""] * (3 - len(cells)) for _, cells in grid]


def test_replenishment_rounds_need_up(spark):
    position = spark.createDataFrame([("a", 30), ("b", 0), ("c", -2), (None, 5)], "product_id string, free bigint")
    ordered = spark.createDataFrame([("a", 28), ("b", 1), ("d", 14)], "product_id string, ordered bigint")
    got = {r["product_id"]: (r["days_left"], r["to_order"])
           for r in ops.replenishment(position, ordered, window=28, cover=30).collect()}
    assert got == {"a": (30.0, 0), "b": (0.0, 2), "c": (None, 2), "d": (0.0, 15)}


def test_forecast_matches_a_plain_loop(spark):
    rnd = random.Random(3)
    start, as_of = dt.date(2025, 7, 1), dt.date(2025, 8, 1)
    daily = [(code, account, start + dt.timedelta(d), rnd.randint(1, 9))
             for code in ("wild1", "wild2", None) for account in "ab" for d in range(40) if rnd.random() < 0.6]
    daily += [("flat", "a", start + dt.timedelta(d), 3) for d in range(31)] + [
        ("one", "a", as_of - dt.timedelta(1), 5), ("late", "a", as_of, 5)]
    got = {r.local_vendor_code: tuple(r)[1:] for r in ops.forecast(spark.createDataFrame(
        daily, "local_vendor_code string, account string, date date, tasks long"), as_of).collect()}
    assert got.keys() == {"wild1", "wild2", "flat", "one"}
    assert got["one"] == (1, 0.1, None, 5.0) and got["flat"] == (31, 0.1, 0.0, pytest.approx(3.0))
    for code in ("wild1", "wild2"):
        first = min(d for c, _, d, _ in daily if c == code)
        series = [sum(n for c, _, d, n in daily if c == code and d == first + dt.timedelta(k))
                  for k in range((as_of - first).days)]
        fits = []
        for alpha in (k / 10 for k in range(1, 10)):
            level, error = series[0], 0
            for value in series[1:]:
                error += (value - level) ** 2
                level = alpha * value + (1 - alpha) * level
            fits.append((error / (len(series) - 1), alpha, level))
        error, alpha, level = min(fits)
        assert got[code] == (len(series), alpha, pytest.approx(error), pytest.approx(level))
