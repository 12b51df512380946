import pytest

from shelfwise.operators import tasks as task_ops
from shelfwise.plans import acts, orders, stock, supplies, tasks
from shelfwise.schemas import STATUS_MODEL
from shelfwise.sinks.keyed import newest_rows
from shelfwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [orders.new_orders_by_vendor, orders.status_transition_counts, orders.order_status_durations,
        tasks.status_model_view, tasks.daily_orders_by_vendor, tasks.batch_ids,
        supplies.registry_view, supplies.supply_lead_times, stock.stock_position,
        stock.report_stock_drift, acts.fbs_lines_view, acts.fbo_lines_view, acts.raw_act_lines]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scans_are_pruned(spark, sf_small):
    df = orders.new_orders_by_vendor(spark, sf_small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,status:string,created_at:timestamp>" in text \
        or "order_id:bigint,status:string,created_at:timestamp" in text
    assert "title" not in text and "vendor_code:string" not in text.replace("local_vendor_code:string", "")


def test_open_orders_use_no_window(spark, sf_small):
    for job in (orders.latest_status, orders.new_orders_by_vendor, orders.open_order_age):
        assert "Window" not in _plan(job(spark, sf_small))


@pytest.fixture
def no_broadcast(spark):
    """Plans as for feeds too large to broadcast."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def _model_rows(spark, tables_dir, filtered):
    joined = task_ops.tasks_with_status(read_table(spark, tables_dir, "assembly_tasks"),
                                        read_table(spark, tables_dir, "task_statuses"))
    if filtered:
        joined = task_ops.drop_cancelled_waiting(task_ops.drop_missing_status(joined))
    return newest_rows(task_ops.status_model_rows(joined, filtered), STATUS_MODEL)


def test_unfiltered_state_history_shuffles_each_feed_once(spark, sf_small, no_broadcast):
    assert _plan(_model_rows(spark, sf_small, False)).count("Exchange hashpartitioning") == 2


def test_filtered_state_history_shuffles_each_feed_once(spark, sf_small, no_broadcast):
    assert _plan(_model_rows(spark, sf_small, True)).count("Exchange hashpartitioning") == 2


def test_wide_task_rows_are_not_sorted_for_the_join(spark, sf_small, no_broadcast):
    plan = _plan(task_ops.tasks_with_status(read_table(spark, sf_small, "assembly_tasks"),
                                            read_table(spark, sf_small, "task_statuses")))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "SortMergeJoin" not in plan
