import base64
from collections import Counter
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import keyed
from shelfwise.plans import supplies as supply_plans
from shelfwise.plans import tasks as task_plans
from shelfwise.schemas import Column, TableSpec
from shelfwise.session import run_folder
from shelfwise.sinks.keyed import TableStore, check_types, compact, current, upsert
from shelfwise.sources import documents

SPEC = TableSpec("t", (Column("k", "string"), Column("v", "string", 5)), keys=("k",),
                 version="load_batch")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, load_batch bigint")


def test_upsert_overwrites_with_nulls_matches_null_keys_and_ignores_older(spark):
    store = TableStore(spark, run_folder(spark, "keyed-test"))
    upsert(store, SPEC, _rows(spark, [("a", "x", 1), (None, "n", 1), ("b", "y", 2)]))
    upsert(store, SPEC, _rows(spark, [("a", None, 2), (None, "m", 2), ("b", "old", 1)]))
    got = {r["k"]: r["v"] for r in current(store, SPEC).collect()}
    assert got == {"a": None, None: "m", "b": "y"}


def test_reload_leaves_table_unchanged(spark):
    store = TableStore(spark, run_folder(spark, "keyed-reload"))
    rows = _rows(spark, [("a", "x", 1), ("b", "y", 2)])
    upsert(store, SPEC, rows)
    first = sorted(map(tuple, current(store, SPEC).collect()))
    upsert(store, SPEC, rows)
    assert sorted(map(tuple, current(store, SPEC).collect())) == first


def test_interrupted_load_is_ignored_and_blocks_nothing(spark):
    store = TableStore(spark, run_folder(spark, "keyed-interrupted"))
    upsert(store, SPEC, _rows(spark, [("a", "x", 1)]))

    def stop(written):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.add(SPEC.name, _rows(spark, [("a", "lost", 9)]), stop)
    upsert(store, SPEC, _rows(spark, [("b", "y", 2)]))
    assert sorted(map(tuple, current(store, SPEC).collect())) == [("a", "x"), ("b", "y")]


def test_load_writes_only_its_rows_and_compaction_keeps_the_newest(spark):
    store = TableStore(spark, run_folder(spark, "keyed-loads"))
    upsert(store, SPEC, _rows(spark, [(str(i), "x", 1) for i in range(100)]))
    upsert(store, SPEC, _rows(spark, [("5", "y", 2)]))
    assert sorted(spark.read.parquet(path).count() for path in store.loads(SPEC.name)) == [1, 100]
    before = sorted(map(tuple, current(store, SPEC).collect()))
    compact(store, SPEC)
    assert len(store.loads(SPEC.name)) == 1
    assert sorted(map(tuple, current(store, SPEC).collect())) == before
    upsert(store, SPEC, _rows(spark, [("5", "old", 1 - 1)]))
    assert sorted(map(tuple, current(store, SPEC).collect())) == before


def test_compaction_reads_and_writes_only_key_ranges_that_loads_share(spark):
    spec = TableSpec("t", (Column("k", "bigint"), Column("v", "string")), keys=("k",),
                     version="load_batch", ties="greatest", span=10)
    rows = lambda *found: spark.createDataFrame(found, "k bigint, v string, load_batch bigint")
    store = TableStore(spark, run_folder(spark, "keyed-ranges"))
    upsert(store, spec, rows())
    assert current(store, spec).collect() == []
    upsert(store, spec, rows((None, "n", 1), *((i, "x", 1) for i in range(100))))
    before = store.ranges("t")
    upsert(store, spec, rows((95, "y", 2), (None, "m", 2), (94, "old", 0)))
    want = {(None, "m"), (95, "y")} | {(i, "x") for i in range(100) if i != 95}
    assert set(map(tuple, current(store, spec).collect())) == want
    compact(store, spec)
    after = store.ranges("t")
    assert {part for part in after if after[part] != before[part]} == {
        "key_range=9", "key_range=__HIVE_DEFAULT_PARTITION__"}
    assert all(len(paths) == 1 for paths in after.values())
    assert spark.read.parquet(store.loads("t")[-1]).count() == 11
    assert sorted(map(tuple, current(store, spec).collect()), key=str) == sorted(want, key=str)


def test_crowded_key_range_is_compacted_by_the_next_load(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.sinks.keyed.MOST_LOADS", 2)
    spec = TableSpec("t", (Column("k", "bigint"), Column("v", "string")), keys=("k",),
                     version="load_batch", ties="greatest", span=10)
    store = TableStore(spark, run_folder(spark, "keyed-crowded"))
    for batch in range(5):
        upsert(store, spec, spark.createDataFrame([(3, str(batch), batch)], "k bigint, v string, load_batch bigint"))
        assert len(store.ranges("t")["key_range=0"]) <= 2
        assert [tuple(r) for r in current(store, spec).collect()] == [(3, str(batch))]


def test_row_differing_from_a_stored_one_of_its_batch_fails_and_changes_nothing(spark):
    store = TableStore(spark, run_folder(spark, "keyed-clash"))
    upsert(store, SPEC, _rows(spark, [("a", "x", 1), (None, "n", 1)]))
    for row in (("a", "z", 1), (None, "z", 1)):
        with pytest.raises(Exception, match="differing rows share a t key"):
            upsert(store, SPEC, _rows(spark, [row]))
    assert {r["v"] for r in current(store, SPEC).collect()} == {"x", "n"}


def test_too_long_text_of_a_replaced_row_fails(spark):
    store = TableStore(spark, run_folder(spark, "keyed-long-old"))
    with pytest.raises(Exception, match="longer than 5"):
        upsert(store, SPEC, _rows(spark, [("a", "toolong", 1), ("a", "x", 2)]))


def test_status_model_reload_of_one_batch_changes_nothing(spark, sf_small):
    store = TableStore(spark, run_folder(spark, "model-reload"))
    before = task_plans.load_status_model(spark, sf_small, store)
    snapshot = Counter(map(tuple, before.collect()))
    tasks = spark.read.parquet(f"{sf_small}/assembly_tasks.parquet").where(F.col("batch") == 50)
    statuses = spark.read.parquet(f"{sf_small}/task_statuses.parquet").where(F.col("batch") == 50)
    from shelfwise.operators import tasks as ops
    joined = ops.drop_cancelled_waiting(ops.drop_missing_status(ops.tasks_with_status(tasks, statuses)))
    upsert(store, task_plans.STATUS_MODEL, ops.status_model_rows(joined))
    after = Counter(map(tuple, current(store, task_plans.STATUS_MODEL).collect()))
    assert after == snapshot


def test_type_outside_allowed_set_fails():
    with pytest.raises(ValueError):
        check_types(TableSpec("bad", (Column("x", "float"),)))


def test_too_long_text_fails(spark):
    store = TableStore(spark, run_folder(spark, "keyed-long"))
    with pytest.raises(Exception):
        upsert(store, SPEC, _rows(spark, [("a", "toolong", 1)]))


def test_price_overflow_fails(spark):
    from shelfwise.functions.numbers import kopecks_to_rubles
    df = spark.createDataFrame([(10**12,)], "p bigint")
    with pytest.raises(Exception):
        df.select(kopecks_to_rubles(F.col("p"))).collect()


def test_conflicting_rows_in_one_load_fail(spark):
    df = spark.createDataFrame([("s1", "a", 1), ("s1", "b", 1), ("s2", "c", 1), ("s2", "c", 1)],
                               "id string, name string, batch bigint")
    with pytest.raises(Exception):
        keyed.latest_unique_per_key(df, ["id"], "batch").collect()
    ok = keyed.latest_unique_per_key(df.where("id = 's2'"), ["id"], "batch").collect()
    assert [tuple(r) for r in ok] == [("s2", "c", 1)]


def test_registry_takes_latest_batch(spark, odd_dir):
    reg = {r["id"]: r for r in supply_plans.registry_view(spark, odd_dir).collect()}
    raw = spark.read.parquet(f"{odd_dir}/supplies.parquet")
    last = {r["id"]: r["b"] for r in raw.groupBy("id").agg(F.max("batch").alias("b")).collect()}
    assert set(reg) == set(last)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


# A made-up workbook with inline strings (no shared-string table), for the test only.
_SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
          '<row r="1"><c r="A1" t="inlineStr"><is><r><t>a</t></r><rPh><t>made-up hint</t></rPh></is></c><c r="C1" t="inlineStr"><is><t></t></is></c></row>'
          '<row r="3"><c r="B3"><v>4600000000001</v></c></row></sheetData></worksheet>')
_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
       '<sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def test_archives_skip_signatures_and_route_bad_members_to_errors(spark):
    book = _zip({"xl/workbook.xml": _WB, "xl/_rels/workbook.xml.rels": _RELS,
                 "xl/worksheets/sheet1.xml": _SHEET})
    good = _zip({"d1.xlsx": book, "d1.sig": b"made-up", "d1.XLSX": book})
    bad = _zip({"d2.xlsx": b"not a workbook"})
    bundle = _zip({"act-income-1.zip": good, "act-income-2.zip": bad, "act-income-3.zip": b"junk"})
    df = spark.createDataFrame([("a", "act-income", None, bundle)],
                               "account string, category string, landed_on date, archive binary")
    members = documents.expand_archives(df, max_member_bytes=len(book))
    names = sorted((r["document"], r["member"], r["error"] is None) for r in members.collect())
    assert names == [("act-income-1.zip", "d1.xlsx", True), ("act-income-2.zip", "d2.xlsx", True),
                     ("act-income-3.zip", None, False)]
    assert documents.expand_archives(df, max_member_bytes=100).where("error LIKE 'oversized%'").count() == 1
    rows, errors = documents.split_errors(documents.extract_workbook_rows(df))
    got = sorted((r["row_no"], list(r["cells"])) for r in rows.collect())
    assert got == [(1, ["a", None, ""]), (2, []), (3, [None, "4600000000001"])]
    assert {r["document"] for r in errors.collect()} == {"act-income-2.zip", "act-income-3.zip"}


def test_bundle_decoding(spark, tmp_path):
    payload = base64.b64encode(_zip({"x.zip": b"1"})).decode()
    folder = tmp_path / "account=007" / "category=act-income" / "landed_on=2025-08-01"
    folder.mkdir(parents=True)
    (folder / "answer.json").write_text('{"data": {"document": "%s"}}' % payload)
    got = documents.scan_document_bundles(spark, str(tmp_path)).collect()
    assert got[0]["account"] == "007" and got[0]["archive"][:2] == b"PK"
