"""Renamed act headers, undeclared JSON fields and order queues against plain Python versions."""

import datetime as dt
import json
import random
from collections import defaultdict

from shelfwise.operators import acts as ops
from shelfwise.operators.landings import open_field_types
from shelfwise.operators.stock import cover_orders
from shelfwise.plans import acts, tasks


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def plain_changes(category, headers):
    expected = list((ops.FBS_COLUMNS if category == ops.FBS_CATEGORY else ops.FBO_COLUMNS).values())
    near = sorted((edits(e, h), i, k) for i, e in enumerate(expected) for k, h in enumerate(headers)
                  if h and 3 * edits(e, h) <= len(e))
    rows, wanted, found = [], set(), set()
    for distance, i, k in near:
        if i not in wanted and k not in found:
            wanted.add(i)
            found.add(k)
            rows.append((expected[i], k + 1, headers[k], distance))
    rows += [(e, None, None, None) for i, e in enumerate(expected) if i not in wanted]
    return rows + [(None, k + 1, h, None) for k, h in enumerate(headers) if h and k not in found]


def test_header_changes_match_brute_force(spark, sf_small):
    rnd = random.Random(4)
    info = []
    for n in range(60):  # sheets whose headers were altered for the test
        category = rnd.choice([ops.FBS_CATEGORY, ops.FBO_CATEGORY])
        headers = list(rnd.choice([ops.FBS_COLUMNS, ops.FBO_COLUMNS]).values()) + ["", "Новая", " - Кол-во"]
        rnd.shuffle(headers)
        headers = [h[:k] + rnd.choice(["", "я", h[k:k + 1] * 2]) + h[k + 1:] if h and rnd.random() < 0.5 else h
                   for h in headers for k in [rnd.randrange(len(h) or 1)]][:rnd.randint(0, 12)]
        info.append((category, f"d{n}", dt.date(2025, 8, 1), headers))
    df = spark.createDataFrame(info, "category string, document string, landed_on date, headers array<string>")
    got = defaultdict(list)
    for r in ops.header_changes(df).collect():
        got[r.document].append((r.expected, r.col_no, r.header, r.distance))
    key = lambda row: tuple((v is None, v) for v in row)
    for category, document, _, headers in info:
        assert sorted(got[document], key=key) == sorted(plain_changes(category, headers), key=key)
    landed = acts.act_header_changes(spark, sf_small)
    assert landed.where("distance = 0").count() > 0


def test_header_changes_match_each_form_once(spark, sf_small):
    plan = acts.act_header_changes(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    matching = [line for line in plan.splitlines() if "levenshtein" in line]
    assert len(matching) == 1 and "Filter" not in matching[0]


def test_sheets_of_unknown_categories_have_no_header_changes(spark):
    df = spark.createDataFrame([("other", "d", dt.date(2025, 8, 1), ["x"])],
                               "category string, document string, landed_on date, headers array<string>")
    assert ops.header_changes(df).count() == 0


def plain_fields(text):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    try:
        value = json.loads(text)
    except ValueError:
        return {("", "invalid")}

    def walk(members, above):
        for name, v in members.items():
            yield above + name, kind.get(type(v), "number")
            if isinstance(v, dict):
                yield from walk(v, f"{above}{name}.")
    return set(walk(value, "")) if isinstance(value, dict) else {("", kind.get(type(value), "number"))}


def test_open_fields_match_brute_force(spark, sf_small):
    texts = ['{"a":1,"b":{"c":{"d":null," e.f":[{"x":1}]},"g":{}}}', '{"a":"1","isB2b":false}', "{}", "[1]", '"x"',
             "null", "", " ", "tru", '{"a":1} x', "1,2", '1,"b":2', '1] [2', '{"a":1.5e3,"Ф Ы":"false"}', None, "7"]
    rows = [(b, i % 9, t, {"k": "v", "n": None} if i % 4 == 0 else None if i % 4 == 1 else {})
            for b in (3, 1, 2) for i, t in enumerate(texts[b:] + texts[:4] * (b == 3))]
    df = spark.createDataFrame(rows, "batch long, id long, address string, options map<string,string>")
    ids = defaultdict(set)
    for batch, task, text, options in rows:
        for found in plain_fields(text) if text is not None else ():
            ids[batch, "address", *found].add(task)
        for name, value in (options or {}).items():
            ids[batch, "options", name, "null" if value is None else "string"].add(task)
    want = {(*k, len(v), not any((b, *k[1:]) in ids for b in range(k[0]))) for k, v in ids.items()}
    got = [tuple(r) for r in open_field_types(df).collect()]
    assert len(got) == len(want) and set(got) == want
    assert tasks.open_field_types(spark, sf_small).where("is_new").count() > 0


def test_half_of_all_orders_wait_for_one_product(spark):
    rnd = random.Random(7)
    start = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    waiting = [(i, start + dt.timedelta(minutes=rnd.randrange(9000)),
                rnd.choice(["wild1", "wild1", "wild2", None])) for i in range(3000)]
    stock = {"wild1": 700, "wild2": -3}
    orders = spark.createDataFrame(waiting, "order_id long, since timestamp, local_vendor_code string")
    available = spark.createDataFrame(list(stock.items()), "product_id string, available long")
    want, queue = {}, defaultdict(int)
    for order, since, code in sorted(waiting, key=lambda w: (w[1], w[0])):
        queue[code] += 1
        want[order] = (queue[code], queue[code] <= stock.get(code, 0))
    got = cover_orders(orders, available).collect()
    assert len(got) == len(want) and {r.order_id: (r.place, r.covered) for r in got} == want
