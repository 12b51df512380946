"""Operators over the seller's order status log.

The log holds ``(order_id, status, created_at)`` rows; an order's current
state is every row at its greatest ``created_at`` (ties all count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.times import zone_wall

OPEN_STATUSES = ("NEW", "IN_TECHNICAL_SUPPLY")
CLOSING_STATUSES = ("CLOSED", "CANCELLED")


def latest_status(log: DataFrame) -> DataFrame:
    """Rows at each order's latest ``created_at``; ties and repeats all survive.

    Expressed as a per-order ``max`` (partially aggregated before the shuffle)
    and a semi-join on ``(order_id, created_at)``.  Hashing on both columns
    spreads an order with very many rows over many tasks, which a window
    partitioned by ``order_id`` alone would not.
    """
    valid = log.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    latest = valid.groupBy("order_id").agg(F.max("created_at").alias("created_at"))
    return valid.join(latest, ["order_id", "created_at"], "left_semi").select(
        "order_id", "status", "created_at")


def open_rows(latest: DataFrame, statuses=OPEN_STATUSES) -> DataFrame:
    """Latest rows whose status is still open (judged after picking the latest)."""
    return latest.where(F.col("status").isin(list(statuses)))


def link_to_product(rows: DataFrame, task_articles: DataFrame, article: DataFrame) -> DataFrame:
    """Inner join log rows to the catalog: order -> task -> article's product code.

    Every match counts.  The catalog side is small and usually broadcast by
    AQE from its measured size; beyond the threshold Spark falls back to a
    sort-merge join, so nothing here assumes a size.
    """
    tasks = task_articles.select("task_id", "article_id")
    codes = article.select("nm_id", "local_vendor_code")
    return (rows.join(tasks, rows["order_id"] == tasks["task_id"])
                .join(codes, F.col("article_id") == F.col("nm_id"))
                .select("order_id", "status", "created_at", "local_vendor_code"))


def count_status(status: str) -> Column:
    return F.count_if(F.col("status") == F.lit(status))


ENDED_STATUSES = ("canceled", "canceled_by_client", "declined_by_client", "sold")


def reservation_problems(latest: DataFrame, task_statuses: DataFrame, task_articles: DataFrame,
                         article: DataFrame) -> DataFrame:
    """Orders still NEW whose stock reservation is wrong, one row per order and problem.

    ``ended``: the last lookup says sold or cancelled; ``unlinked``: no product is
    known; ``uncoded``: the product has no code.
    """
    orders = latest.where(F.col("status") == "NEW").groupBy("order_id").agg(
        F.max("created_at").alias("since"), F.count(F.lit(1)).alias("units"))
    over = (F.col("supplier_status") == "cancel") | F.col("wb_status").isin(*ENDED_STATUSES)
    last = task_statuses.groupBy(F.col("id").alias("order_id")).agg(
        F.max(F.struct("batch", F.coalesce(over, F.lit(False)).alias("ended"))).alias("last"))
    product = task_articles.join(article, task_articles["article_id"] == article["nm_id"]).select(
        F.col("task_id").alias("order_id"), "nm_id", "local_vendor_code")
    problems = F.array_compact(F.array(
        F.when(F.col("last.ended"), "ended"),
        F.when(F.col("nm_id").isNull(), "unlinked").when(F.col("local_vendor_code").isNull(), "uncoded")))
    return orders.join(last, "order_id", "left").join(product, "order_id", "left").select(
        "order_id", F.explode(problems).alias("problem"), "local_vendor_code", "since", "units")


def new_orders_by_vendor(linked: DataFrame, statuses=("NEW",)) -> DataFrame:
    """Per product code, the number of linked rows in one of ``statuses``.

    Codes whose rows are all in other states still appear, with 0.
    """
    return linked.groupBy("local_vendor_code").agg(
        F.count_if(F.col("status").isin(list(statuses))).alias("new_count"))


def open_orders_by_vendor(linked: DataFrame) -> DataFrame:
    """Per product code: all open rows, technical-supply rows and new rows."""
    return linked.groupBy("local_vendor_code").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_status("IN_TECHNICAL_SUPPLY").alias("in_technical_supply_count"),
        count_status("NEW").alias("new_count"))


def rank_by_count(counts: DataFrame, count_col: str = "new_count",
                  rank_col: str = "rank") -> DataFrame:
    """Competition rank: 1 + number of rows with a strictly greater count.

    The ranking window runs over the histogram of distinct counts, not over
    the codes, so it stays small however many codes there are; the rank is
    then joined back on the count value.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_codes"))
    above = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_col,
        (F.coalesce(F.sum("_codes").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return counts.join(ranks, count_col).select(*counts.columns, rank_col)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def open_order_age(open_latest: DataFrame, as_of) -> DataFrame:
    """One row per still-open order: NEW wins over technical supply, age in hours."""
    as_of_col = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    per_order = open_latest.groupBy("order_id").agg(
        F.max((F.col("status") == "NEW").cast("int")).alias("_new"),
        F.max("created_at").alias("since"))
    return per_order.select(
        "order_id",
        F.when(F.col("_new") == 1, F.lit("NEW")).otherwise(F.lit("IN_TECHNICAL_SUPPLY"))
         .alias("status"),
        "since",
        hours_between(as_of_col, F.col("since")).alias("age_hours"))


def status_durations(log: DataFrame) -> DataFrame:
    """From each order's first NEW row to its first closing row not before it.

    The per-order first NEW time is one row per order; closing rows are
    joined to it (the large side streams, so AQE can split a hot order) and
    reduced with a partial aggregation.  CLOSED wins a tie with CANCELLED.
    """
    valid = log.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    firsts = (valid.where(F.col("status") == "NEW").groupBy("order_id")
                   .agg(F.min("created_at").alias("first_new_at")))
    closing = valid.where(F.col("status").isin(list(CLOSING_STATUSES)))
    ends = (closing.join(firsts, "order_id")
                   .where(F.col("created_at") >= F.col("first_new_at"))
                   .groupBy("order_id")
                   .agg(F.min(F.struct(
                       F.col("created_at"),
                       (F.col("status") != "CLOSED").cast("int").alias("_rank"),
                       F.col("status"))).alias("_end")))
    return (firsts.join(ends, "order_id", "left")
                  .select("order_id", "first_new_at",
                          F.col("_end.created_at").alias("ended_at"),
                          F.col("_end.status").alias("end_status"),
                          hours_between(F.col("_end.created_at"), F.col("first_new_at"))
                          .alias("hours_to_end")))


def status_transitions(log: DataFrame, bucket: str = "minute") -> DataFrame:
    """Counts of consecutive status changes per (from_status, to_status).

    Rows are de-duplicated and ordered per order by ``(created_at, status)``;
    each neighbouring pair with different statuses is a transition.

    An order with a huge share of the log must not land in one window task,
    so neighbours are found inside ``(order_id, time bucket)`` windows, and
    the pairs that cross buckets come from a second window over the small
    per-bucket table of first and last rows (at most one row per order and
    bucket).  Buckets follow time, so the concatenation keeps the order.
    """
    rows = (log.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
               .select("order_id", "status", "created_at").distinct()
               .withColumn("_b", F.date_trunc(bucket, "created_at")))
    inside = Window.partitionBy("order_id", "_b").orderBy("created_at", "status")
    inner = rows.select("order_id", F.lag("status").over(inside).alias("from_status"),
                        F.col("status").alias("to_status"))
    ends = rows.groupBy("order_id", "_b").agg(
        F.min(F.struct("created_at", "status")).alias("_first"),
        F.max(F.struct("created_at", "status")).alias("_last"))
    across = Window.partitionBy("order_id").orderBy("_b")
    boundary = ends.select("order_id", F.lag("_last.status").over(across).alias("from_status"),
                           F.col("_first.status").alias("to_status"))
    pairs = inner.unionByName(boundary).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"))


def waiting_orders(linked: DataFrame) -> DataFrame:
    """One row per linked order now in state NEW, with the time since when."""
    return linked.where(F.col("status") == "NEW").groupBy("order_id").agg(
        F.max("created_at").alias("since"), F.min("local_vendor_code").alias("local_vendor_code"))


def state_at(moments: DataFrame, log: DataFrame, at: str = "at") -> DataFrame:
    """Adds to each row the state its order ``id`` had at the wall time (UTC) in column ``at``.

    ``since`` is the order's last log time up to then; a time with several statuses
    gives a row for each, an order without a log row yet keeps one with NULLs. The
    rows of one time are first folded into one, so a single join and a partially
    aggregated ``max`` find the state.
    """
    times = log.where("order_id IS NOT NULL AND created_at IS NOT NULL").groupBy(
        "order_id", "created_at").agg(F.collect_set("status").alias("statuses"))
    known = (F.col("id") == F.col("order_id")) & (zone_wall(F.col("created_at"), "UTC") <= F.col(at))
    last = moments.join(times, known, "left").groupBy(*moments.columns).agg(
        F.max(F.struct("created_at", "statuses")).alias("last"))
    return last.select(*moments.columns, F.col("last.created_at").alias("since"),
                       F.explode_outer("last.statuses").alias("status"))
