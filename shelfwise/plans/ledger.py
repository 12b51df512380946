"""One row per marketplace order with its milestones from every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions import times as tm
from shelfwise.operators import supplies as supply_ops
from shelfwise.operators import tasks as task_ops
from shelfwise.plans import acts, supplies, tasks
from shelfwise.sources.tables import read_table


def order_fulfilment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each order was created, shipped, accepted, cancelled or asked to ship again.

    Every side is reduced to one row per order or supply before it is joined, so
    the joins neither multiply rows nor meet a hot key.
    """
    orders = task_ops.latest_task_rows(read_table(spark, tables_dir, "assembly_tasks"),
                                       ["created_at", "article"])
    shipped = (read_table(spark, tables_dir, "supply_orders").groupBy("id", "account")
               .agg(F.max(F.struct("batch", "supply_id"))["supply_id"].alias("supply_id")))
    supply = supplies.registry_view(spark, tables_dir).select(
        F.col("id").alias("supply_id"), "account", "closed_at", "scan_dt")
    accepted = acts.fbs_lines_view(spark, tables_dir).groupBy("order_number").agg(
        F.count("*").alias("acceptances"), F.min("date").alias("accepted_on"))
    cancelled = (tasks.status_model_view(spark, tables_dir).where(task_ops.is_cancelled())
                 .select("id", F.lit(True).alias("cancelled")).distinct())
    again = supply_ops.reshipment_load(read_table(spark, tables_dir, "reshipments")).select(
        F.col("order_id").alias("id"), "account", F.col("date").alias("reshipment_on"))
    joined = (orders.withColumn("order_number", F.col("id").cast("string"))
              .join(shipped, ["id", "account"], "left").join(cancelled, "id", "left")
              .join(again, ["id", "account"], "left").join(accepted, "order_number", "left")
              .join(supply, ["supply_id", "account"], "left"))
    created = tm.iso_instant(F.col("created_at"))
    return joined.select(
        "id", "account", created.alias("created_at"),
        tx.local_vendor_code(F.col("article")).alias("local_vendor_code"), "supply_id", "closed_at", "scan_dt",
        F.coalesce("acceptances", F.lit(0)).alias("acceptances"), "accepted_on",
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"), "reshipment_on",
        tm.hours_between(tm.zone_wall(created, "UTC"), F.col("scan_dt")).alias("hours_to_scan"))


# Expected result as DuckDB SQL.

ORDER_FULFILMENT_LEDGER_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (id) id, account, article, CAST(created_at AS TIMESTAMPTZ) AS created_at
  FROM assembly_tasks ORDER BY id, batch DESC, account, page, pos),
shipped AS (
  SELECT DISTINCT ON (id, account) id, account, supply_id
  FROM supply_orders ORDER BY id, account, batch DESC, supply_id DESC)
SELECT t.id, t.account, t.created_at,
       nullif(regexp_extract(t.article, 'wild[0-9]+'), '') AS local_vendor_code,
       o.supply_id, s.closed_at, s.scan_dt,
       (SELECT count(*) FROM lines l WHERE l.order_number = CAST(t.id AS VARCHAR)) AS acceptances,
       (SELECT min(date) FROM lines l WHERE l.order_number = CAST(t.id AS VARCHAR)) AS accepted_on,
       t.id IN (SELECT id FROM states WHERE id IS NOT NULL AND (supplier_status = 'cancel' OR wb_status IN
         ('canceled', 'canceled_by_client', 'declined_by_client'))) AS cancelled,
       r.date AS reshipment_on,
       (epoch_us(s.scan_dt) - epoch_us(t.created_at)) / 3600000000.0 AS hours_to_scan
FROM latest t
LEFT JOIN shipped o ON o.id = t.id AND o.account = t.account
LEFT JOIN ({supplies.SUPPLIES_REGISTRY_SQL}) s ON s.id = o.supply_id AND s.account = t.account
LEFT JOIN ({supplies.RESHIPMENT_REGISTER_SQL}) r ON r.order_id = t.id AND r.account = t.account
""".replace("WITH latest", f"""WITH lines AS ({acts.FBS_ACCEPTANCE_LINES_SQL}),
states AS ({tasks.ASSEMBLY_STATUS_MODEL_SQL}),
latest""", 1)
