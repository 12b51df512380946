import datetime as dt

import pytest

from shelfwise.plans import orders as plan
from shelfwise.operators import status_log as sl
from tests.compare import assert_same_bag

CASES = [
    (plan.latest_status, plan.LATEST_STATUS_SQL),
    (plan.latest_open_orders, plan.LATEST_OPEN_ORDERS_SQL),
    (plan.status_to_product, plan.STATUS_TO_PRODUCT_SQL),
    (plan.new_orders_by_vendor, plan.NEW_ORDERS_BY_VENDOR_SQL),
    (plan.open_orders_by_vendor, plan.OPEN_ORDERS_BY_VENDOR_SQL),
    (plan.rank_vendors, plan.RANK_VENDORS_SQL),
    (plan.open_order_age, plan.OPEN_ORDER_AGE_SQL),
    (plan.order_status_durations, plan.ORDER_STATUS_DURATIONS_SQL),
    (plan.status_transition_counts, plan.STATUS_TRANSITION_COUNTS_SQL),
    (plan.reservation_audit, plan.RESERVATION_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert assert_same_bag(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def _log(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, status string, created_at timestamp")


def test_ties_count_twice_and_closed_after_new_is_gone(spark):
    t0 = dt.datetime(2025, 8, 1, 10)
    t1 = dt.datetime(2025, 8, 1, 11)
    log = _log(spark, [(1, "NEW", t1), (1, "NEW", t1), (1, "CLOSED", t0),
                       (2, "NEW", t0), (2, "CLOSED", t1),
                       (3, "IN_TECHNICAL_SUPPLY", t1), (None, "NEW", t1), (4, "NEW", None)])
    tasks = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "task_id bigint, article_id bigint")
    art = spark.createDataFrame([(10, "wild1"), (20, "wild2"), (30, None)],
                                "nm_id bigint, local_vendor_code string")
    linked = sl.link_to_product(sl.open_rows(sl.latest_status(log)), tasks, art)
    got = {r["local_vendor_code"]: r["new_count"] for r in sl.new_orders_by_vendor(linked).collect()}
    assert got == {"wild1": 2, None: 0}
    ranked = {r["local_vendor_code"]: r["rank"] for r in sl.rank_by_count(
        sl.new_orders_by_vendor(linked)).collect()}
    assert ranked == {"wild1": 1, None: 2}


def test_durations_prefer_closed_on_tie(spark):
    t0 = dt.datetime(2025, 8, 1, 10)
    t1 = dt.datetime(2025, 8, 1, 12)
    log = _log(spark, [(1, "CANCELLED", t0), (1, "NEW", t0), (1, "CANCELLED", t1),
                       (1, "CLOSED", t1), (2, "NEW", t1), (3, "CLOSED", t0)])
    rows = {r["order_id"]: r for r in sl.status_durations(log).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["end_status"] == "CANCELLED" and rows[1]["hours_to_end"] == 0.0
    assert rows[2]["ended_at"] is None and rows[2]["hours_to_end"] is None


def test_transitions_cross_bucket_boundaries(spark):
    t = [dt.datetime(2025, 8, 1, 10, 0, s) for s in (1, 2, 3)]
    later = dt.datetime(2025, 8, 1, 10, 5)
    log = _log(spark, [(1, "NEW", t[0]), (1, "IN_TECHNICAL_SUPPLY", t[1]), (1, "NEW", t[2]),
                       (1, "CLOSED", later), (1, "CLOSED", later), (2, "NEW", t[0]),
                       (2, "CLOSED", later), (2, "CLOSED", t[0])])
    got = {(r[0], r[1]): (r[2], r[3]) for r in sl.status_transitions(log).collect()}
    assert got == {("NEW", "IN_TECHNICAL_SUPPLY"): (1, 1), ("IN_TECHNICAL_SUPPLY", "NEW"): (1, 1),
                   ("NEW", "CLOSED"): (2, 2), ("CLOSED", "NEW"): (1, 1)}
