"""Checks over landed feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duplicate_landings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and batch: landed rows, distinct rows and the rows that repeat another exactly.

    Rows are compared by all columns, maps by their entries; copies are counted
    before they are shuffled.
    """
    def counts(name: str, rows: DataFrame) -> DataFrame:
        maps = {c: F.array_sort(F.map_entries(c)) for c, kind in rows.dtypes if kind.startswith("map")}
        each = rows.withColumns(maps).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return each.groupBy("batch").agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("feed"), "batch", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"))
    return reduce(DataFrame.unionByName, (counts(n, df) for n, df in feeds.items()))


VALUE_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _value_type(value: str) -> Column:
    """JSON's own name for the type of a VARIANT column's value; every other one is a number."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.coalesce(*(F.when(kind == k, v) for k, v in VALUE_TYPES.items()), F.lit("number"))


def json_fields(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``field`` and ``type``, a row for each member.

    Null texts give none. Members of inner objects carry the names above them, joined by full stops. Other
    valid JSON gives the field '' with its type, anything else one of type ``invalid``,
    as does an object that repeats a name.
    One level of nesting is opened at a time, until none is left.
    """
    keep = [c for c in rows.columns if c != text]
    # The parser stops after the first value; inside brackets, anything behind it is an error.
    whole = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"":', "}"))]
    level = rows.where(F.col(text).isNotNull()).select(*keep, F.lit("").alias("field"), F.lit(0).alias("depth"),
                                                       F.when(whole[0] & whole[1], F.try_parse_json(text)).alias("value"))
    typed = lambda df: df.withColumn("type", F.when(F.col("value").isNull(), "invalid").otherwise(_value_type("value")))
    level = typed(level)
    found = level.where("type != 'object'")
    while not (objects := level.where("type = 'object'")).isEmpty():
        members = objects.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("value").outer()).select(
            "key", F.col("value").alias("inner")))
        name = F.when(F.col("depth") == 0, F.col("key")).otherwise(F.concat("field", F.lit("."), "key"))
        level = typed(members.select(*keep, name.alias("field"), (F.col("depth") + 1).alias("depth"),
                                     F.col("inner").alias("value")))
        found = found.unionByName(level)
    return found.select(*keep, "field", "type")


def open_field_types(tasks: DataFrame) -> DataFrame:
    """Per run: the fields and value types in the open parts of landed tasks, and which are new."""
    address = json_fields(tasks.select("batch", "id", "address").distinct(), "address")
    options = tasks.select("batch", "id", F.explode("options").alias("field", "value")).select(
        "batch", "id", "field", F.when(F.col("value").isNull(), "null").otherwise("string").alias("type"))
    both = address.withColumn("part", F.lit("address")).unionByName(options.withColumn("part", F.lit("options")))
    seen = both.groupBy("batch", "part", "field", "type").agg(F.count_distinct("id").alias("tasks"))
    first = Window.partitionBy("part", "field", "type")
    return seen.withColumn("is_new", F.col("batch") == F.min("batch").over(first)).select(
        "batch", "part", "field", "type", "tasks", "is_new")
