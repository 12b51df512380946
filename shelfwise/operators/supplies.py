"""Operators over the supply feed, supply orders and reshipment answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import numbers as nu
from shelfwise.functions import text as tx
from shelfwise.functions import times as tm
from shelfwise.operators import keyed

SUPPLY_TIMES = ("created_at", "closed_at", "scan_dt", "reject_dt")


def typed_supplies(supplies: DataFrame, keep_batch: bool = True) -> DataFrame:
    """Supply rows with their UTC time texts read as zone-less wall times."""
    cols = [tm.iso_wall(F.col(c)).alias(c) if c in SUPPLY_TIMES else F.col(c)
            for c in ("closed_at", "scan_dt", "reject_dt", "destination_office_id", "id", "name",
                      "created_at", "cargo_type", "done", "account")]
    cols.append(F.lit(None).cast("timestamp_ntz").alias("created_at_db"))
    if keep_batch:
        cols.append(F.col("batch"))
    return supplies.select(*cols)


def registry_load(supplies: DataFrame) -> DataFrame:
    """One row per supply id from the latest batch listing it.

    Exact repeats count once; differing rows for one id in one batch fail.
    """
    return keyed.latest_unique_per_key(typed_supplies(supplies), ["id"], "batch", "supply id")


def recent_supplies(registry: DataFrame, as_of: dt.date, days: int = 11) -> DataFrame:
    """Supplies created strictly after midnight ``days`` before ``as_of``."""
    cutoff = F.to_timestamp_ntz(F.date_sub(F.lit(as_of), days).cast("string"))
    return registry.where(F.col("created_at") > cutoff).select("id", "account")


def orders_of_recent_supplies(orders: DataFrame, recent: DataFrame) -> DataFrame:
    """Landed supply orders of recent supplies, matched by account and supply."""
    wanted = recent.select("account", F.col("id").alias("supply_id"))
    return orders.join(wanted, ["account", "supply_id"], "left_semi")


def supply_order_rows(orders: DataFrame) -> DataFrame:
    """Typed order rows as stored with their supplies (prices to two places)."""
    return orders.select(
        "supply_id", F.col("scan_price").cast("decimal(38,6)").alias("scan_price"), "order_uid",
        tx.local_vendor_code(F.col("article")).alias("local_vendor_code"), "article",
        "color_code", "rid", tm.iso_wall(F.col("created_at")).alias("created_at"),
        tx.list_to_text(F.col("offices")).alias("offices"),
        tx.list_to_text(F.col("skus")).alias("skus"), "id", "warehouse_id", "nm_id", "chrt_id",
        nu.kopecks_to_rubles(F.col("price"), 10, 2).alias("price"),
        nu.kopecks_to_rubles(F.col("converted_price"), 10, 2).alias("converted_price"),
        "currency_code", "converted_currency_code", "cargo_type", "is_zero_order",
        tx.options_to_text(F.col("options")).alias("options"), "account", "batch")


def lead_times(registry: DataFrame, orders: DataFrame) -> DataFrame:
    """Hours each supply stayed open and the distinct orders it carried."""
    counts = (orders.groupBy("account", "supply_id")
                    .agg(F.count_distinct("id").alias("orders"))
                    .withColumnRenamed("supply_id", "id"))
    hours = tm.hours_between(F.col("created_at"), F.col("closed_at"))
    return (registry.join(counts, ["id", "account"], "left")
                    .select("id", "account", "created_at", "closed_at", hours.alias("hours_open"),
                            F.coalesce(F.col("orders"), F.lit(0)).alias("orders")))


LANDED_FIELDS = ("name", "done", "created_at", "closed_at", "scan_dt", "reject_dt",
                 "destination_office_id", "cargo_type")


def change_log(supplies: DataFrame) -> DataFrame:
    """Every field of a supply that differs from the supply's landing before, as text.

    Exact repeats count once, NULL equals NULL, and the first landing gives no rows.
    """
    texts = [F.col(c).cast("string").alias(c) for c in LANDED_FIELDS]
    landings = supplies.select("account", "id", "batch", F.struct(*texts).alias("new")).distinct()
    landing = Window.partitionBy("account", "id").orderBy("batch")
    pairs = landings.withColumns({"previous_batch": F.lag("batch").over(landing),
                                  "old": F.lag("new").over(landing)})
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"),
                                F.col(f"new.{c}").alias("new_value")) for c in LANDED_FIELDS])
    return (pairs.where(F.col("previous_batch").isNotNull())
            .select("account", "id", "batch", "previous_batch", F.inline(fields))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("account", "id", "batch", "field", "previous_batch", "old_value", "new_value"))


def open_time_quantiles(lead: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of open hours per account (mergeable sketches)."""
    q = (lead.where(F.col("hours_open").isNotNull())
             .groupBy("account")
             .agg(F.count(F.lit(1)).alias("supplies"),
                  F.percentile_approx("hours_open", [0.5, 0.9], accuracy).alias("_q")))
    return q.select("account", "supplies", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"))


def reshipment_load(reshipments: DataFrame) -> DataFrame:
    """Per (order_id, account): last day listed and that day's greatest supply id."""
    rows = reshipments.where(F.col("supply_id").isNotNull() | F.col("order_id").isNotNull())
    best = rows.groupBy("order_id", "account").agg(
        F.max(F.struct(F.col("fetched_on"), F.col("supply_id"))).alias("_b"))
    return best.select(F.col("_b.supply_id").alias("supply_id"), "order_id",
                       F.col("_b.fetched_on").alias("date"), "account",
                       F.col("_b.fetched_on").alias("load_day"))


def reshipment_rate(registry: DataFrame, orders: DataFrame, reshipments: DataFrame) -> DataFrame:
    """Share of each supply's distinct orders that were asked to ship again."""
    o = orders.groupBy("supply_id").agg(F.count_distinct("id").alias("orders"))
    r = (reshipments.where(F.col("order_id").isNotNull()).groupBy("supply_id")
                    .agg(F.count_distinct("order_id").alias("reshipped")))
    base = registry.select(F.col("id").alias("supply_id"))
    out = base.join(o, "supply_id", "left").join(r, "supply_id", "left").select(
        "supply_id", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("reshipped", F.lit(0)).alias("reshipped"))
    return out.withColumn("rate", F.when(F.col("orders") > 0,
                                         F.col("reshipped") / F.col("orders")))
