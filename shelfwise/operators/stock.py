"""Stock position from the reserve feed, the balance feed and open orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Reserve types of the reserve feed: seller-fulfilled and warehouse-fulfilled.
RESERVE_FBS = "ФБС"
RESERVE_FBO = "ФБО"
MAIN_WAREHOUSE = 1
COUNTERS = ("reserve_fbs", "reserve_fbo", "physical", "available", "new_count")


def scan_reserves(reserves: DataFrame) -> DataFrame:
    """One row per reserve entry; a product with an empty list keeps one NULL row."""
    return reserves.select("product_id", F.inline_outer("delivery_type_data")).select(
        "product_id", "reserve_type", "current_reserve")


def _typed_sum(entries, reserve_type: str):
    return F.aggregate(entries, F.lit(0).cast("bigint"), lambda acc, e: acc + F.when(
        e["reserve_type"] == F.lit(reserve_type), F.coalesce(e["current_reserve"], F.lit(0))
    ).otherwise(F.lit(0)))


def reserves_by_type(reserves: DataFrame) -> DataFrame:
    """Per product, summed FBS and FBO reserves; other types add nothing.

    Summing inside each row's list avoids exploding the feed; the per-product
    sum is then partially aggregated.
    """
    per_row = reserves.select("product_id",
                              _typed_sum(F.col("delivery_type_data"), RESERVE_FBS).alias("reserve_fbs"),
                              _typed_sum(F.col("delivery_type_data"), RESERVE_FBO).alias("reserve_fbo"))
    return per_row.groupBy("product_id").agg(F.sum("reserve_fbs").alias("reserve_fbs"),
                                             F.sum("reserve_fbo").alias("reserve_fbo"))


def balances_by_product(balances: DataFrame, warehouse_id: int = MAIN_WAREHOUSE) -> DataFrame:
    """Per product, physical and available stock summed over one warehouse."""
    return (balances.where(F.col("warehouse_id") == warehouse_id)
                    .groupBy("product_id")
                    .agg(F.sum("physical_quantity").alias("physical"),
                         F.sum("available_quantity").alias("available")))


def merge_stock_sources(reserves: DataFrame, balances: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Full outer merge by product code, absent counters 0, as a union and one aggregate.

    A union of zero-padded rows and a single grouped sum gives the same
    result as two full outer joins with one shuffle instead of three.
    """
    def padded(df, present):
        return df.select("product_id", *[
            (F.col(c) if c in present else F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])

    parts = (padded(reserves, ("reserve_fbs", "reserve_fbo"))
             .unionByName(padded(balances, ("physical", "available")))
             .unionByName(padded(new_counts.withColumnRenamed("local_vendor_code", "product_id"),
                                 ("new_count",))))
    return parts.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def replenishment(position: DataFrame, ordered: DataFrame, window: int, cover: int) -> DataFrame:
    """Units to buy per product code, so that free stock lasts ``cover`` days.

    ``ordered`` holds the orders of the last ``window`` days; need is rounded up in
    whole numbers.
    """
    both = position.select("product_id", "free").join(ordered, "product_id", "full").where(
        "product_id IS NOT NULL").na.fill(0, ["free", "ordered"])
    days_left = F.col("free") * window / F.nullif("ordered", F.lit(0))
    return both.select("product_id", "ordered", "free", days_left.cast("double").alias("days_left"), F.expr(
        f"greatest(0, (ordered * {cover} - free * {window} + {window - 1}) div {window})").alias("to_order"))


def stock_position(merged: DataFrame) -> DataFrame:
    """Orders waiting for shipment move from free stock into the FBS reserve."""
    n = F.col("new_count")
    return merged.select("product_id", "physical", (F.col("available") - n).alias("free"),
                         (F.col("reserve_fbs") + n).alias("reserve_fbs"), "reserve_fbo")


def cover_orders(waiting: DataFrame, available: DataFrame, span: str = "hour") -> DataFrame:
    """Which waiting orders the stock of their product code covers, first come first served.

    ``waiting`` has one row per order with ``since`` and ``local_vendor_code``. Places in
    a code's queue are counted per ``span`` of time first and then within it, so the
    queue of a best-selling product is spread over many tasks.
    """
    code = "local_vendor_code"
    timed = waiting.withColumn("_span", F.date_trunc(span, "since"))
    earlier = Window.partitionBy(code).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = timed.groupBy(code, "_span").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(code).alias("_code"), F.col("_span").alias("_at"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(code, "_span").orderBy("since", "order_id"))
    placed = timed.withColumn("_place", within).join(
        starts, F.col(code).eqNullSafe(F.col("_code")) & (F.col("_span") == F.col("_at")))
    place, stock = F.col("_before") + F.col("_place"), F.coalesce("available", F.lit(0))
    return placed.join(available, F.col(code) == F.col("product_id"), "left").select(
        "order_id", code, "since", place.alias("place"), stock.alias("stock"),
        (place <= stock).alias("covered"))


ALPHAS = tuple(k / 10 for k in range(1, 10))


def forecast(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected orders per day of each product code, smoothed from its first day up to ``as_of``.

    ``daily`` has local_vendor_code, date and tasks; days without a row count as zero.
    The weight of the newest day, ``alpha``, is the one that would have foretold each
    day from those before it with the least squared error; near ties go to the smallest.
    """
    known = daily.where((F.col("date") < F.lit(as_of)) & F.col("local_vendor_code").isNotNull())
    dated = known.groupBy("local_vendor_code", "date").agg(F.sum("tasks").alias("tasks"))
    history = dated.groupBy("local_vendor_code").agg(
        F.min("date").alias("first"), F.map_from_entries(F.collect_list(F.struct("date", "tasks"))).alias("by_day"))
    days = F.sequence("first", F.date_sub(F.lit(as_of), 1))
    series = history.select("local_vendor_code", F.transform(days, lambda d: F.coalesce(
        F.try_element_at("by_day", d), F.lit(0)).cast("double")).alias("series"))

    def fit(alpha: float) -> Column:
        step = lambda so_far, value: F.struct(
            (alpha * value + (1 - alpha) * so_far["level"]).alias("level"),
            (so_far["error"] + F.pow(value - so_far["level"], F.lit(2))).alias("error"))
        start = F.struct(F.get("series", F.lit(0)).alias("level"), F.lit(0.0).alias("error"))
        return F.aggregate(F.slice("series", 2, F.size("series")), start, step, lambda end: F.struct(
            F.lit(alpha).alias("alpha"), end["level"].alias("level"),
            F.try_divide(end["error"], F.size("series") - 1).alias("error")))

    fits = series.select("local_vendor_code", F.size("series").cast("long").alias("days"),
                         F.array(*map(fit, ALPHAS)).alias("fits"))
    least = F.array_min(F.transform("fits", lambda f: f["error"]))
    good = F.filter("fits", lambda f: f["error"].isNull() | (f["error"] <= least + 1e-9))
    return fits.withColumn("best", F.get(good, F.lit(0))).select(
        "local_vendor_code", "days", "best.alpha", "best.error", F.col("best.level").alias("daily_demand"))
