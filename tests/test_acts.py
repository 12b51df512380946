import datetime as dt

import pytest

from shelfwise.operators import acts as ops
from shelfwise.plans import acts as plan
from tests.compare import assert_same_bag

CASES = [
    (plan.combine_headers, plan.COMBINE_HEADERS_SQL),
    (plan.bind_body_rows, plan.BIND_BODY_ROWS_SQL),
    (plan.raw_act_lines, plan.RAW_ACT_LINES_SQL),
    (plan.document_date_cell, plan.DOCUMENT_DATE_CELL_SQL),
    (plan.drop_total_rows, plan.DROP_TOTAL_ROWS_SQL),
    (plan.route_act_rows, plan.ROUTE_ACT_ROWS_SQL),
    (plan.document_window, plan.DOCUMENT_WINDOW_SQL),
    (plan.all_act_documents, plan.ALL_ACT_DOCUMENTS_SQL),
    (plan.scan_document_index, plan.SCAN_DOCUMENT_INDEX_SQL),
    (plan.document_number, plan.DOCUMENT_NUMBER_SQL),
    (plan.fbs_act_date, plan.FBS_ACT_DATE_SQL),
    (plan.fbo_act_date, plan.FBO_ACT_DATE_SQL),
    (plan.spaced_act_date, plan.SPACED_ACT_DATE_SQL),
    (plan.lenient_int, plan.LENIENT_INT_SQL),
    (plan.fbo_defaults, plan.FBO_DEFAULTS_SQL),
    (plan.fbs_acceptance_lines, plan.FBS_ACCEPTANCE_LINES_SQL),
    (plan.fbs_acts_backfill, plan.FBS_ACTS_BACKFILL_SQL),
    (plan.fbo_acceptance_lines, plan.FBO_ACCEPTANCE_LINES_SQL),
    (plan.fbo_units_by_vendor, plan.FBO_UNITS_BY_VENDOR_SQL),
    (plan.unknown_act_orders, plan.UNKNOWN_ACT_ORDERS_SQL),
    (plan.unaccepted_supply_orders, plan.UNACCEPTED_SUPPLY_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_bag(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_act_check_refresh_matches_brute_force(spark, sf_small):
    from collections import defaultdict

    check = {(r["account"], r["document"], r["document_number"], r["date"]): r
             for r in plan.refresh_acceptance_view(spark, sf_small).collect()}
    lines = plan.fbs_acceptance_lines(spark, sf_small).collect()
    groups = defaultdict(list)
    for r in lines:
        groups[(r["account"], r["document"], r["document_number"], r["date"])].append(r)
    assert set(check) == set(groups)
    for key, rows in groups.items():
        got = check[key]
        assert got["lines"] == len(rows)
        assert got["orders"] == len({r["order_number"] for r in rows if r["order_number"] is not None})
        assert got["stickers"] == len({r["sticker"] for r in rows if r["sticker"] is not None})
        assert got["units"] == sum(r["quantity"] for r in rows)


def test_declared_total_is_compared_with_the_lines(spark):
    headers = [ops.STICKER, ops.FBS_COLUMNS["quantity"]]
    info = spark.createDataFrame(
        [("a", name, dt.date(2025, 8, 1), headers) for name in ("full", "short", "empty")],
        "account string, document string, landed_on date, headers array<string>")
    cells = [("full", 13, ["s1", "2"]), ("full", 14, [None, "9"]), ("full", 15, [ops.TOTAL, "2"]),
             ("full", 16, [ops.TOTAL, "7"]), ("short", 13, ["s1", "1.0"])]
    body = spark.createDataFrame(cells, "document string, row_no int, cells array<string>").join(info, "document")
    got = {r["document"]: tuple(r)[3:] for r in ops.declared_totals(info, body).collect()}
    assert got == {"full": (2, 1, 2, 0), "short": (None, 1, 1, None), "empty": (None, 0, 0, None)}
