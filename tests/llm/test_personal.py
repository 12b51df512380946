import random
import re

from shelfwise.llm.personal import FIELD_NAMES, field_names, personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def expected(text):
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+",
              lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, rule, valid in rules
            for m in re.finditer(rule, text or "") if valid(m.group())]


def test_patterns_match_brute_force(spark):
    rnd = random.Random(7)
    # Made up: addresses, numbers and keys, and random strings of their characters.
    parts = ["a.b@c-d.org", "x@y", "@", "10.0.255.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467",
             "4539148803436467", "+1 (212) 555-0123", "+49 30 12", "é", " ", ".", "-", "_", "0012", "+"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(500)]
    texts += ["".join(rnd.choices("1234 -.+@ab", k=60)) for _ in range(300)]
    texts += [None, "", "1" * 30000, "a" * 30000 + "@", "5" * 16, "ab@cd.ef_gh@ij.kl"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    for r in personal_data(df).collect():
        assert [tuple(s) for s in r.base] == expected(texts[r.doc_id]), texts[r.doc_id]


def test_voters_agree_on_keys(spark):
    rnd = random.Random(3)
    # Made-up access keys among product names that hold digits.
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    rows = [(i, f'the ü token = "{key()}" is here' if i % 4 == 0 else f"a Model{i}000Xyz in words") for i in range(200)]
    got = {r.doc_id: [tuple(s) for s in r.learned]
           for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [("private", 15, 55)] if i % 4 == 0 else [] for i, _ in rows}
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_and_grouped_values_after_their_names(spark):
    rnd = random.Random(5)
    digits = lambda n: "".join(rnd.choices("0123456789", k=n))
    # Made-up private values after their names, and ordinary numbers.
    private = [lambda: ("my SSN is ", f"{digits(3)}-{digits(2)}-{digits(4)}"),
               lambda: ("IBAN: ", f"DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} {digits(2)}"),
               lambda: ("passport number ", f"C{digits(7)}"),
               lambda: ("badge = ", digits(12)), lambda: ("a new badge ", digits(12))]
    ordinary = [lambda: f"in room {digits(4)} of", lambda: f"on 2024-05-{digits(2)} at", lambda: f"a Model{digits(4)}Xyz for",
                lambda: f"total: {digits(5)} units"]
    rows, want = [], {}
    for i in range(400):
        text = f"é {rnd.choice(ordinary)()} "
        want[i] = []
        if i % 2:
            before, value = rnd.choice(private)()
            start = len(text + before)
            text, want[i] = f"{text}{before}{value} then", [("private", start, start + len(value))]
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(field_names(docs)) == {*FIELD_NAMES, "badge"}
    got = {r.doc_id: [tuple(s) for s in r.learned] for r in personal_data(docs).collect()}
    wrong = [(text, got[i], want[i]) for i, text in rows if got[i] != want[i]]
    assert not wrong, wrong[:5]
