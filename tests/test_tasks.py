import pytest

from pyspark.sql import functions as F

from shelfwise.functions.text import list_to_text
from shelfwise.plans import ledger
from shelfwise.plans import tasks as plan
from tests.compare import assert_same_bag, duck

CASES = [
    (plan.tasks_with_status, plan.TASKS_WITH_STATUS_SQL),
    (plan.drop_missing_status, plan.DROP_MISSING_STATUS_SQL),
    (plan.drop_cancelled_waiting, plan.DROP_CANCELLED_WAITING_SQL),
    (plan.dedup_status_rows, plan.DEDUP_STATUS_ROWS_SQL),
    (plan.count_duplicate_keys, plan.COUNT_DUPLICATE_KEYS_SQL),
    (plan.ids_by_account, plan.IDS_BY_ACCOUNT_SQL),
    (plan.batch_ids, plan.BATCH_IDS_SQL),
    (plan.local_vendor_code, plan.LOCAL_VENDOR_CODE_SQL),
    (plan.list_to_text, plan.LIST_TO_TEXT_SQL),
    (plan.options_to_text, plan.OPTIONS_TO_TEXT_SQL),
    (plan.kopecks_to_rubles, plan.KOPECKS_TO_RUBLES_SQL),
    (plan.parse_timestamp, plan.PARSE_TIMESTAMP_SQL),
    (plan.moscow_business_date, plan.MOSCOW_BUSINESS_DATE_SQL),
    (plan.assembly_status_model, plan.ASSEMBLY_STATUS_MODEL_SQL),
    (plan.assembly_status_model_unfiltered, plan.ASSEMBLY_STATUS_MODEL_UNFILTERED_SQL),
    (plan.preview_prices, plan.PREVIEW_PRICES_SQL),
    (plan.daily_orders_by_vendor, plan.DAILY_ORDERS_BY_VENDOR_SQL),
    (plan.cancellation_rate_by_vendor, plan.CANCELLATION_RATE_BY_VENDOR_SQL),
    (plan.late_arriving_tasks, plan.LATE_ARRIVING_TASKS_SQL),
    (ledger.order_fulfilment_ledger, ledger.ORDER_FULFILMENT_LEDGER_SQL),
    (plan.product_code_conflicts, plan.PRODUCT_CODE_CONFLICTS_SQL),
    (plan.products_bought_together, plan.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_bag(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    got = {r[0]: r[1] for r in plan.approx_distinct_orders_by_vendor(spark, sf_mid).collect()}
    _, exact = duck(sf_mid, "SELECT nullif(regexp_extract(article, 'wild[0-9]+'), ''), "
                            "count(DISTINCT id) FROM assembly_tasks GROUP BY 1")
    assert len(got) == len(exact)
    for code, n in exact:
        assert abs(got[code] - n) <= 0.05 * n


def test_list_text_is_quoted_like_a_python_list(spark):
    values = ["a", "it's", 'both \' and "', "back\\slash", "tab\t\r\n", "Склад", '"', None]
    got = spark.createDataFrame([(values,)], "v array<string>").select(list_to_text(F.col("v"))).first()[0]
    assert got == str(values)[1:-1]
    assert spark.sql("SELECT array('a[1]') AS v").select(list_to_text(F.col("v"))).first()[0] == "'a1'"
