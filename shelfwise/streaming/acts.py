"""Acceptance acts loaded from the landed archives, each of which is read once.

The archives are a file stream, whose checkpoint lies beside the loaded tables and
records what was read; a later run opens only archives that landed since. Every step
of a load can be repeated: what a stopped run has finished is kept or gives the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import acts as ops
from shelfwise.operators.keyed import null_safe_equal
from shelfwise.schemas import ACCEPTANCE_FBO, ACCEPTANCE_FBS, ACT_CHECKS, TableSpec, ddl_schema
from shelfwise.sinks.keyed import TableStore, conform, current, newest_rows, upsert
from shelfwise.sources import documents

FORMS = {ops.FBS_CATEGORY: (ACCEPTANCE_FBS, ops.fbs_lines), ops.FBO_CATEGORY: (ACCEPTANCE_FBO, ops.fbo_lines)}
UNREADABLE = "unreadable_acts"


def effects(acts: DataFrame, lines: DataFrame, stored: DataFrame | None, spec: TableSpec) -> DataFrame:
    """Per landed act: its distinct lines, and how many the table lacked, held otherwise or held alike.

    Each day is a load of its own: a line is compared with the last one of its key
    that an earlier day or the table as it was holds.
    """
    values = F.struct(*(c for c in spec.names if c not in spec.keys))
    rows = lines.select(*spec.keys, spec.version, "document", values.alias("now"), F.lit(1).alias("new"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*spec.keys, spec.version, "document", values.alias("now"),
                                              F.lit(0).alias("new")))
    order = Window.partitionBy(*spec.keys).orderBy("new", spec.version)
    seen = rows.select("new", F.col(spec.version).alias("landed_on"), "document", "now",
                       F.lag("new").over(order).isNotNull().alias("held"), F.lag("now").over(order).alias("before"))
    same = F.col("held") & F.col("now").eqNullSafe(F.col("before"))
    counts = seen.where("new = 1").groupBy("landed_on", "document").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("held")).alias("added"),
        F.count_if(F.col("held") & ~same).alias("changed"), F.count_if(same).alias("unchanged"))
    return acts.join(counts, ["landed_on", "document"], "left").na.fill(0).select(
        "landed_on", "document", "account", "lines", "added", "changed", "unchanged")


def _refresh_checks(store: TableStore, touched: DataFrame, load: int) -> None:
    """Recomputes the check rows of the touched acts only; an act that lost all lines gets zeros."""
    lines = current(store, ACCEPTANCE_FBS)
    mine = lines.join(touched, null_safe_equal(lines, touched, ACT_CHECKS.keys), "left_semi")
    checks = ops.act_check(mine, by=ACT_CHECKS.keys)
    gone = touched.join(checks, null_safe_equal(touched, checks, ACT_CHECKS.keys), "left_anti")
    empty = gone.select("*", *(F.lit(0).alias(c) for c in ("lines", "orders", "stickers", "units")))
    upsert(store, ACT_CHECKS, checks.unionByName(empty).withColumn(ACT_CHECKS.version, F.lit(load)))


def load_act_archives(spark: SparkSession, landed: str, store: TableStore,
                      category: str = ops.FBS_CATEGORY) -> DataFrame:
    """Loads the acts of all archives that landed since the last run; returns the lines table.

    Writes, beside the lines: ``act_load_log``, what each act added, changed or left
    alone; ``unreadable_acts``; and for seller acts the check table of the acts touched.
    """
    spec, typed = FORMS[category]
    log, touched_acts = f"{spec.name}_log", f"{spec.name}_touched"

    def once(name: str, load: int, rows: DataFrame) -> None:
        """Kept from the first try of a load, whose table was not yet changed."""
        known = store.read(name)
        if known is None or known.where(F.col("load_no") == load).isEmpty():
            store.add(name, rows.withColumn("load_no", F.lit(load)))

    def apply(bundles: DataFrame, load: int) -> None:
        archives = bundles.where(F.col("category") == category).select(
            *documents.BUNDLE_PLACE, F.unbase64("data.document").alias("archive"))
        rows, failed = documents.split_errors(
            documents.extract_workbook_rows(documents.one_per_document(archives)))
        store.add(UNREADABLE, failed)
        lines = typed(ops.body_rows(rows)).withColumnRenamed("landed_on", spec.version)
        distinct = conform(lines, spec, keep=(spec.version,)).distinct()
        stored = store.read(spec.name)
        held = None if stored is None else newest_rows(stored, spec)
        once(log, load, effects(rows.select("landed_on", "document", "account").distinct(), distinct, held, spec))
        if category == ops.FBS_CATEGORY:
            acts = distinct.select(*ACT_CHECKS.keys)
            if held is not None:  # a line may move from one act to another
                acts = acts.union(held.join(distinct, null_safe_equal(held, distinct, spec.keys), "left_semi")
                                  .select(*ACT_CHECKS.keys))
            once(touched_acts, load, acts.distinct())
        upsert(store, spec, lines)
        if category == ops.FBS_CATEGORY:
            _refresh_checks(store, store.read(touched_acts).where(F.col("load_no") == load).drop("load_no"), load)

    stream = spark.readStream.schema(ddl_schema(documents.BUNDLE_SCHEMA)).option("multiLine", "true").json(landed)
    query = (stream.writeStream.foreachBatch(apply).trigger(availableNow=True)
             .option("checkpointLocation", f"{store.root}/{spec.name}_archives").start())
    query.awaitTermination()
    return current(store, spec)


def act_load_log(store: TableStore, category: str = ops.FBS_CATEGORY) -> DataFrame:
    """What every landed act of all loads so far added to, changed in or left alone in the table."""
    return store.read(f"{FORMS[category][0].name}_log").drop("load_no")


def act_checks(store: TableStore) -> DataFrame:
    """One check row per loaded seller act, as of the last load."""
    return current(store, ACT_CHECKS).where("lines > 0")
