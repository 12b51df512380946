import pytest

from shelfwise.plans import supplies as plan
from tests.compare import assert_same_bag, duck

CASES = [
    (plan.supplies_registry, plan.SUPPLIES_REGISTRY_SQL),
    (plan.recent_supplies, plan.RECENT_SUPPLIES_SQL),
    (plan.orders_of_recent_supplies, plan.ORDERS_OF_RECENT_SUPPLIES_SQL),
    (plan.table_nulls_to_zero, plan.TABLE_NULLS_TO_ZERO_SQL),
    (plan.supply_history_append, plan.SUPPLY_HISTORY_APPEND_SQL),
    (plan.reshipment_register, plan.RESHIPMENT_REGISTER_SQL),
    (plan.supply_lead_times, plan.SUPPLY_LEAD_TIMES_SQL),
    (plan.reshipment_rate_by_supply, plan.RESHIPMENT_RATE_BY_SUPPLY_SQL),
    (plan.supply_change_log, plan.SUPPLY_CHANGE_LOG_SQL),
    (plan.supply_contents, plan.SUPPLY_CONTENTS_SQL),
    (plan.order_state_at_scan, plan.ORDER_STATE_AT_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert assert_same_bag(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_quantiles_within_rank_bounds(spark, sf_mid):
    got = {r["account"]: r for r in plan.supply_open_time_quantiles(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, f"SELECT account, list_sort(list(hours_open)) FROM "
                           f"({plan.SUPPLY_LEAD_TIMES_SQL}) l WHERE hours_open IS NOT NULL GROUP BY 1")
    assert len(got) == len(rows)
    for account, hours in rows:
        n = len(hours)
        assert got[account]["supplies"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            lo = hours[max(0, min(n - 1, int((q - 0.01) * n) - 1))]
            hi = hours[max(0, min(n - 1, int((q + 0.01) * n + 1)))]
            assert lo - 1e-9 <= got[account][col] <= hi + 1e-9
