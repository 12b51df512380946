"""Operators over landed assembly tasks and their status lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import numbers as nu
from shelfwise.functions import text as tx
from shelfwise.functions import times as tm

STATE_KEY = ("id", "supplier_status", "wb_status")
LANDING_ORDER = ("account", "page", "pos")
CANCELLED_STATES = {"supplier_status": ("cancel",),
                    "wb_status": ("canceled", "canceled_by_client", "declined_by_client")}


def tasks_with_status(tasks: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left join of task rows to status rows of the same batch, account and id.

    Several status answers for one task fan out; tasks without one keep NULL
    statuses.  The few answers of each id are gathered first and the join hashes
    on the id alone: a large account or a best-selling product does not
    concentrate rows in one task, and states can be resolved per id without
    shuffling the wide task rows again.  They are not sorted for the join either,
    which would spill them: the narrow answers are the side that is hashed.
    """
    at = ("batch", "account")
    answers = statuses.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.collect_list(F.struct(*at, "supplier_status", "wb_status")).alias("_answers"))
    own = F.filter("_answers", lambda a: (a["batch"] == F.col("batch")) & (a["account"] == F.col("account")))
    rest = [c for c in tasks.columns if c not in (*at, "id")]
    return tasks.join(answers.hint("shuffle_hash"), "id", "left").select(*at, "id", *rest, F.explode_outer(own).alias("_answer")).select(
        *at, "id", *rest, "_answer.supplier_status", "_answer.wb_status")


def drop_missing_status(df: DataFrame) -> DataFrame:
    """Keep rows whose marketplace status is neither NULL nor the text NaN."""
    return df.where(F.col("wb_status").isNotNull() & (F.col("wb_status") != F.lit("NaN")))


def drop_cancelled_waiting(df: DataFrame) -> DataFrame:
    """Drop rows still waiting in the marketplace although the seller cancelled them.

    NULL-safe comparison keeps rows where either status is NULL.
    """
    bad = (F.col("wb_status").eqNullSafe(F.lit("waiting"))
           & F.col("supplier_status").eqNullSafe(F.lit("cancel")))
    return df.where(~bad)


def dedup_status_rows(df: DataFrame) -> DataFrame:
    """Per batch and state key, the first row in landing order (NULL keys equal)."""
    best = df.groupBy("batch", *STATE_KEY).agg(
        F.min(F.struct(*[F.col(c) for c in LANDING_ORDER])).alias("_first"))
    return best.select("batch", *STATE_KEY, *[F.col(f"_first.{c}").alias(c) for c in LANDING_ORDER])


def count_duplicate_keys(df: DataFrame) -> DataFrame:
    """Per batch, rows beyond the first of each state key (0 when none repeat)."""
    per_key = df.groupBy("batch", *STATE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("batch").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))


def ids_by_account(tasks: DataFrame) -> DataFrame:
    """All task ids of each (account, batch), repeats kept, ascending."""
    return (tasks.where(F.col("account").isNotNull())
                 .groupBy("account", "batch")
                 .agg(F.sort_array(F.collect_list("id")).alias("ids")))


def batch_ids(tasks: DataFrame, size: int = 1000) -> DataFrame:
    """Each (account, batch)'s ids in landing order, cut into chunks of ``size``.

    Positions come from per-page row counts (a running sum over the small
    per-page table) plus the rank inside the page, so no window ever spans
    a whole account; each output chunk holds at most ``size`` ids.
    """
    rows = tasks.select("account", "batch", "page", "pos", "id")
    pages = rows.groupBy("account", "batch", "page").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("account", "batch").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pages.select("account", "batch", "page",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_page = Window.partitionBy("account", "batch", "page").orderBy("pos")
    placed = (rows.withColumn("_rn", F.row_number().over(in_page))
                  .join(offsets, ["account", "batch", "page"])
                  .withColumn("_idx", F.col("_offset") + F.col("_rn") - 1))
    chunks = placed.groupBy("account", "batch", (F.col("_idx") / size).cast("int").alias("chunk_no")) \
        .agg(F.sort_array(F.collect_list(F.struct("_idx", "id"))).alias("_items"))
    return chunks.select("account", "batch", "chunk_no",
                         F.transform("_items", lambda x: x["id"]).alias("ids"))


def status_model_rows(joined: DataFrame, scan_price_from_price: bool = True) -> DataFrame:
    """Typed columns of the task state history from joined task/status rows.

    ``scan_price_from_price`` keeps the scripted load's behaviour of filling
    ``scan_price`` from ``price`` (in rubles); without it ``scan_price`` is the
    task's own value in kopecks.
    """
    instant = tm.iso_instant(F.col("created_at"))
    msk = tm.zone_wall(instant)
    scan = (nu.kopecks_to_rubles(F.col("price")) if scan_price_from_price
            else F.col("scan_price").cast("decimal(10,3)"))
    return joined.select(
        F.to_date(msk).alias("date"), "nm_id",
        tx.local_vendor_code(F.col("article")).alias("local_vendor_code"),
        F.col("article").alias("vendor_code"), "id", "supplier_status", "wb_status",
        "supply_id", "address", scan.alias("scan_price"),
        nu.kopecks_to_rubles(F.col("price")).alias("price"),
        nu.kopecks_to_rubles(F.col("converted_price")).alias("converted_price"),
        "comment", "delivery_type", "order_uid", "color_code", "rid",
        instant.alias("created_at"), msk.alias("created_at_msk"),
        tx.list_to_text(F.col("offices")).alias("offices"),
        tx.list_to_text(F.col("skus")).alias("skus"),
        "warehouse_id", "chrt_id", "currency_code", "converted_currency_code", "cargo_type",
        "is_zero_order", tx.options_to_text(F.col("options")).alias("options"), "office_id",
        "account", F.col("batch").alias("load_batch"), F.col("page").alias("load_page"),
        F.col("pos").alias("load_pos"))


def is_cancelled() -> Column:
    cond = None
    for col, values in CANCELLED_STATES.items():
        c = F.col(col).isin(list(values))
        cond = c if cond is None else cond | c
    return cond


def cancellation_rate(model: DataFrame) -> DataFrame:
    """Per product code: distinct tasks, distinct tasks ever cancelled, and the share."""
    each = model.groupBy("local_vendor_code", "id").agg(
        F.max(F.coalesce(is_cancelled(), F.lit(False)) & F.col("id").isNotNull()).cast("long").alias("cancelled"))
    agg = each.groupBy("local_vendor_code").agg(
        F.count("id").alias("tasks"), F.sum("cancelled").alias("cancelled"))
    return agg.withColumn("rate", F.col("cancelled") / F.col("tasks"))


def latest_task_rows(tasks: DataFrame, columns) -> DataFrame:
    """Each task id once: its row in the greatest batch, first in landing order."""
    payload = [c for c in columns if c not in ("id", "batch", *LANDING_ORDER)]
    best = tasks.groupBy("id").agg(F.min(F.struct(
        (-F.col("batch")).alias("_nb"), *[F.col(c) for c in LANDING_ORDER],
        *[F.col(c) for c in payload], (F.col("batch")).alias("batch"))).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c)
                               for c in ("batch", *LANDING_ORDER, *payload)])


def daily_orders(tasks: DataFrame) -> DataFrame:
    """Tasks, revenue and zero-price orders per Moscow date, account and product code."""
    rows = latest_task_rows(tasks, ["created_at", "article", "price", "is_zero_order"])
    keyed = rows.select(
        F.to_date(tm.zone_wall(tm.iso_instant(F.col("created_at")))).alias("date"), "account",
        tx.local_vendor_code(F.col("article")).alias("local_vendor_code"),
        "price", "is_zero_order")
    return keyed.groupBy("date", "account", "local_vendor_code").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(F.col("price").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")
         .alias("revenue_rub"),
        F.count_if(F.col("is_zero_order")).alias("zero_orders"))


def late_arrivals(tasks: DataFrame) -> DataFrame:
    """Tasks first landed after newer tasks of their account had already landed.

    The watermark is a running max over the small per-(account, batch)
    table of newest creation times, joined back to the first landings.
    """
    firsts = tasks.groupBy("id").agg(F.min(F.struct(
        "batch", *LANDING_ORDER, "created_at")).alias("_f"))
    firsts = firsts.select("id", F.col("_f.batch").alias("first_batch"),
                           F.col("_f.account").alias("account"),
                           tm.iso_instant(F.col("_f.created_at")).alias("created_at"))
    newest = firsts.groupBy("account", "first_batch").agg(F.max("created_at").alias("_newest"))
    earlier = Window.partitionBy("account").orderBy("first_batch").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = newest.select("account", "first_batch", F.max("_newest").over(earlier).alias("watermark"))
    late = (firsts.join(marks, ["account", "first_batch"])
                  .where(F.col("created_at") < F.col("watermark")))
    hours = (F.unix_micros("watermark") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return late.select("id", "account", "first_batch", "created_at", "watermark",
                       hours.alias("lag_hours"))


def approx_distinct_tasks(tasks: DataFrame, lg_size: int = 14) -> DataFrame:
    """Sketched estimate of distinct task ids per product code, near exact for small codes."""
    return (tasks.select(tx.local_vendor_code(F.col("article")).alias("local_vendor_code"), "id")
                 .groupBy("local_vendor_code")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_size)).cast("double").alias("approx_tasks")))


def code_conflicts(tasks: DataFrame, article: DataFrame) -> DataFrame:
    """Products whose code in the seller's article text is not the catalog's, with their tasks."""
    seen = tasks.groupBy("nm_id", "article").agg(F.count_distinct("id").alias("tasks"))
    catalog = article.select("nm_id", F.col("local_vendor_code").alias("catalog_code"),
                             F.lit(True).alias("in_catalog"))
    both = seen.join(catalog, "nm_id", "left").select(
        "nm_id", "article", tx.local_vendor_code(F.col("article")).alias("text_code"), "catalog_code",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "tasks")
    return both.where(~F.col("text_code").eqNullSafe(F.col("catalog_code")))


def bought_together(tasks: DataFrame) -> DataFrame:
    """Pairs of product codes ordered in one basket, and how much more often than by chance."""
    codes = tasks.select("order_uid", tx.local_vendor_code(F.col("article")).alias("code")).dropna().distinct()
    each = codes.groupBy("code").agg(F.count(F.lit(1)).alias("baskets"))
    a, b = codes.alias("a"), codes.alias("b")
    pairs = a.join(b, (F.col("a.order_uid") == F.col("b.order_uid")) & (F.col("a.code") < F.col("b.code"))).groupBy(
        F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("code").alias(f"code_{side}"),
                                       F.col("baskets").alias(f"baskets_{side}")), f"code_{side}")
    total = codes.agg(F.count_distinct("order_uid").alias("n"))
    lift = F.col("baskets") * F.col("n") / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.join(F.broadcast(total)).select(
        "code_a", "code_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
