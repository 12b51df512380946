"""Keyed tables on plain Parquet: conform, upsert, append, refresh and compact.

A table lives in ``<root>/<name>/`` as generations (``v000001/``, ``v000002/`` ...)
of load folders. A load writes only its own rows, into a new folder that counts
once its marker is set; readers take every marked load of the newest generation
and keep the newest row per key. An interrupted load is therefore never read and
blocks nothing, and a repeated one changes nothing. ``compact`` starts a
generation that holds each key once. There is a single writer per table.

Tables whose keys grow with time keep each load in folders by key range. Their
compaction reads and rewrites only the ranges that several loads hold, as a load
that replaces the earlier ones in these ranges.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import keyed
from shelfwise.schemas import TableSpec

log = logging.getLogger(__name__)

# Declared column types a keyed table may use.
ALLOWED_TYPES = ("smallint", "int", "bigint", "boolean", "date", "timestamp",
                 "timestamp_ntz", "string")
# The markers of a load and of one that replaces earlier ones in its key ranges; Spark skips
# files whose name starts with an underscore.
LOADED, MERGED = "_LOADED", "_MERGED"
RANGE = "key_range"
MOST_LOADS = 16  # of one key range, before an upsert compacts it
_DECIMAL = re.compile(r"^decimal\(\d+,\d+\)$")


def check_types(spec: TableSpec) -> None:
    """Fail before any work when a declared type is outside the allowed set."""
    for col in spec.columns:
        if col.type not in ALLOWED_TYPES and not _DECIMAL.match(col.type):
            raise ValueError(f"{spec.name}.{col.name}: type {col.type!r} is not allowed")


def conform(df: DataFrame, spec: TableSpec, keep: tuple = ()) -> DataFrame:
    """Project ``df`` onto the declared columns.

    Missing columns become NULL and extra ones are dropped (both logged);
    values are cast with ANSI casts, so an overflow fails the job, and text
    longer than a declared varchar length fails it too.
    """
    check_types(spec)
    present = set(df.columns)
    missing = [c.name for c in spec.columns if c.name not in present]
    extra = sorted(present - set(spec.names) - set(keep))
    if missing:
        log.warning("%s: columns missing from the load, stored as NULL: %s", spec.name, missing)
    if extra:
        log.warning("%s: columns not in the table, ignored: %s", spec.name, extra)
    out = []
    for col in spec.columns:
        value = F.col(col.name).cast(col.type) if col.name in present else F.lit(None).cast(col.type)
        if col.max_len is not None:
            value = F.when(F.length(value) > col.max_len, F.raise_error(F.concat(
                F.lit(f"{spec.name}.{col.name} longer than {col.max_len}: "), value))
            ).otherwise(value)
        out.append(value.alias(col.name))
    return df.select(*out, *[F.col(k) for k in keep])


class TableStore:
    """Parquet tables made of loads, under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def create_folder(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def _generations(self, name: str, below: str = "") -> list[tuple[int, str]]:
        """(generation, path) of everything that matches ``below`` in the table's generations."""
        pattern, fs = self._fs(f"{self.root}/{name}/v*{below}")
        paths = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
        return [(int(re.search(rf"/{re.escape(name)}/v(\d+)", path)[1]), path) for path in paths]

    def _finished(self, name: str) -> dict[str, str]:
        """Folder and marker of the finished loads of the newest generation, oldest first."""
        marked = self._generations(name, f"/*/{{{LOADED},{MERGED}}}")
        newest = max((number for number, _ in marked), default=None)
        return dict(sorted(path.rsplit("/", 1) for number, path in marked if number == newest))

    def loads(self, name: str) -> list[str]:
        """Folders of the finished loads of the newest generation."""
        return list(self._finished(name))

    def ranges(self, name: str) -> dict[str, list[str]]:
        """The folders that make up the table now, by key range; a table without ranges is one."""
        finished, found = self._finished(name), {}
        stored = sorted(path.rsplit("/", 1) for _, path in self._generations(name, f"/*/{RANGE}=*"))
        split = {load for load, _ in stored}
        for load, part in stored + [[load, ""] for load in finished if load not in split]:
            if load in finished:
                earlier = [] if finished[load] == MERGED else found.get(part, [])
                found[part] = [*earlier, f"{load}/{part}".rstrip("/")]
        return found

    def read(self, name: str) -> DataFrame | None:
        """The rows of all finished loads; None before the first one."""
        found = [path for paths in self.ranges(name).values() for path in paths]
        return self.spark.read.parquet(*found) if found else None

    def _write(self, name: str, generation: int, df: DataFrame, check: Callable[[DataFrame], None] | None = None,
               key_range: Column | None = None, marker: str = LOADED) -> DataFrame:
        """Load folders are numbered, so that their names sort by age."""
        taken = [int(path.rpartition("/")[2].partition("-")[0]) for _, path in self._generations(name, "/*-*")]
        load = f"{max(taken, default=0) + 1:09d}-{uuid.uuid4().hex}"
        target = f"{self.root}/{name}/v{generation:06d}/{load}"
        if key_range is None:
            df.write.parquet(target)
        else:
            df.withColumn(RANGE, key_range).hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(target)
            if not self._generations(name, f"/{load}/{RANGE}=*"):  # no rows: the columns must still be readable
                self.spark.createDataFrame([], df.schema).write.mode("append").parquet(target)
        written = self.spark.read.parquet(target).drop(RANGE)
        if check:
            check(written)
        path, fs = self._fs(f"{target}/{marker}")
        fs.create(path).close()
        return written

    def add(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None,
            key_range: Column | None = None, marker: str = LOADED) -> DataFrame:
        """Add one load; ``check`` sees its written rows before they count."""
        marked = self._generations(name, f"/*/{{{LOADED},{MERGED}}}")
        return self._write(name, max((number for number, _ in marked), default=1), df, check, key_range, marker)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table: readers see ``df`` alone once it is written."""
        taken = max((number for number, _ in self._generations(name)), default=0)
        return self._write(name, taken + 1, df)


def _key_range(spec: TableSpec) -> Column | None:
    return F.floor(F.col(spec.keys[0]) / spec.span) if spec.span else None


def newest_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key, from its newest load; ``spec.ties`` settles rows of one load."""
    if spec.ties == "first":
        return keyed.first_per_key(rows, spec.keys, spec.version, ("account", *spec.order))
    if spec.ties == "greatest":
        return keyed.greatest_per_key(rows, spec.keys, spec.version)
    return keyed.latest_unique_per_key(rows, spec.keys, spec.version, f"{spec.name} key")


def upsert(store: TableStore, spec: TableSpec, rows: DataFrame) -> None:
    """Insert new keys and overwrite matched ones, NULLs included; never delete.

    ``rows`` holds the declared columns, ``spec.version`` and ``spec.order``, any
    number of rows per key. All of them are checked, not only those that win.
    Where ties fail, a row that differs from a stored one of its key and version
    fails the load and leaves the table as it was.
    """
    stored = store.read(spec.name)

    def no_clash(new: DataFrame) -> None:
        at = (*spec.keys, spec.version)
        same = stored.join(new, keyed.null_safe_equal(stored, new, at), "left_semi")
        newest_rows(same.unionByName(new), spec).write.format("noop").mode("overwrite").save()

    new = newest_rows(conform(rows, spec, keep=(spec.version, *spec.order)), spec)
    store.add(spec.name, new, no_clash if stored is not None and spec.ties == "fail" else None, _key_range(spec))
    if spec.span:
        compact(store, spec, MOST_LOADS)


def compact(store: TableStore, spec: TableSpec, most: int = 1) -> None:
    """Rewrite what more than ``most`` loads hold with one row per key, so that reads stop merging it.

    This is the whole table, or only the key ranges concerned where the table has some.
    """
    crowded = [path for paths in store.ranges(spec.name).values() if len(paths) > most for path in paths]
    if not crowded:
        return
    rows = newest_rows(store.spark.read.parquet(*crowded), spec)
    if spec.span:
        store.add(spec.name, rows, key_range=_key_range(spec), marker=MERGED)
    else:
        store.write(spec.name, rows)


def append(store: TableStore, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Plain insert for keyless tables: the new rows are one load, read once it is finished."""
    store.add(spec.name, conform(rows, spec))
    return store.read(spec.name)


def refresh(store: TableStore, name: str, query: DataFrame) -> DataFrame:
    """Recompute a derived table from a query over freshly loaded tables."""
    return store.write(name, query)


def current(store: TableStore, spec: TableSpec) -> DataFrame:
    """The newest row of every key with the declared columns only."""
    ranges = store.ranges(spec.name).values()
    if not ranges:
        raise FileNotFoundError(f"table {spec.name} has no finished load under {store.root}")
    single, several = ([path for paths in ranges if (len(paths) > 1) == more for path in paths] for more in (False, True))
    parts = [store.spark.read.parquet(*single)] if single else []
    if several:
        parts.append(newest_rows(store.spark.read.parquet(*several), spec))
    return reduce(DataFrame.unionByName, parts).select(*spec.names)
