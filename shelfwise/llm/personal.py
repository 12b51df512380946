"""Personal data in documents: exact patterns, and spans learned from weak labels.

E-mail and IP addresses, payment cards and phone numbers follow fixed patterns.
Long words with digits may be private too, such as access keys, and so may shorter
ones and groups of digits after a name such as "passport". Patterns, a gazetteer of
field names and the characters before the value each vote on them. The gazetteer
holds common names and those that the documents themselves assign private values to.
The votes' counts over all documents give each voter's reliability by
expectation-maximisation, and the agreed labels train the classifier that decides.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import let, saved, text_or_empty

#: Patterns that start where a run of their characters starts, so each run is tried once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Words of nine letters and digits or more, a digit among them.
LONG = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{9,}+"
#: What may be private only after a field name: spaced account numbers, groups of digits,
#: groups joined by hyphens, and words of four letters and digits or more.
NAMED = (r"(?=[A-Za-z]{0,7}[0-9])(?:[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])"
         r"|[0-9]{2,6}(?: [0-9]{2,6}){2,5}(?![A-Za-z0-9])"
         r"|[A-Za-z0-9]{2,}+(?:-[A-Za-z0-9]{2,}+)++|[A-Za-z0-9]{4,}+)")
#: Forms that hardly anything but private values has.
PRIVATE_FORMS = (r"^([0-9]{9,19}|[0-9a-f]{24,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}"
                 r"|[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?)$")
#: Common names of private values.
FIELD_NAMES = ("account", "apikey", "auth", "iban", "id", "key", "passport", "password", "pin", "secret",
               "ssn", "tax", "token", "user")
#: A name and the value that a document assigns to it.
ASSIGNED = r"""(?<![A-Za-z])[A-Za-z]{2,20}+["']?[ \t]?[:=][ \t]?["']?[A-Za-z0-9]{4,}+"""
VOTERS = ("pattern", "name", "context")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _ip_parts(match: Column) -> Column:
    short = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(match, r"\."), lambda p: (F.length(short(p)) <= 3)
                    & (F.coalesce(F.substring(short(p), 1, 3).try_cast("int"), F.lit(0)) <= 255))


#: Pattern, a text it needs, and the check of a match, in the order of the result.
KINDS = {
    "email": (EMAIL, "@", lambda m: F.lit(True)),
    "ip": (IP, ".", _ip_parts),
    "card": (CARD, "", _luhn),
    "phone": (PHONE, "+", lambda m: F.length(_digits(m)).between(8, 15)),
}


def matches(text: Column, pattern: str) -> Column:
    """Start, end (code points, exclusive) and text of the leftmost matches."""
    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        start = F.aggregate(
            F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match")),
            F.struct(F.lit(0).alias("at"), F.expr("array()").cast(
                "array<struct<start:int,end:int,match:string>>").alias("spans")),
            lambda a, x: let(a["at"] + x["gap"], lambda s: F.struct(
                (s + F.length(x["match"])).alias("at"),
                F.array_append(a["spans"], F.struct(
                    s.alias("start"), (s + F.length(x["match"])).alias("end"),
                    x["match"].alias("match"))).alias("spans"))))
        return start["spans"]
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(found)).otherwise(F.expr("array()")))


def base_spans(text: Column) -> Column:
    """Valid matches of all kinds, by kind and start."""
    def of(kind: str) -> Column:
        pattern, needs, valid = KINDS[kind]
        spans = F.transform(F.filter(matches(text, pattern), lambda m: valid(m["match"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.contains(needs), spans).otherwise(F.expr("array()"))
    return F.concat(*map(of, KINDS))


def field_names(texts: DataFrame, least: int = 5, most: int = 200) -> list[str]:
    """The gazetteer: common names of private values, and those that the corpus shows.

    These are the words to which the documents' column ``text`` assigns ``least`` or more
    different values of a private form, and no more values of other forms. Only the
    ``most`` frequent ones count, as every task gets the list.
    """
    pairs = texts.where(F.col("text").rlike("[:=]")).select(
        F.explode(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0))).alias("pair"))
    values = pairs.select(F.lower(F.regexp_extract("pair", "^[A-Za-z]+", 0)).alias("name"),
                          F.regexp_extract("pair", "[A-Za-z0-9]+$", 0).alias("value")).distinct()
    private = F.count_if(F.col("value").rlike(PRIVATE_FORMS))
    found = (values.groupBy("name").agg(private.alias("private"), F.count(F.lit(1)).alias("all"))
             .where((F.col("private") >= least) & (2 * F.col("private") >= F.col("all")))
             .orderBy(F.desc("private"), "name").limit(most))
    return sorted({*FIELD_NAMES, *(r["name"] for r in found.collect())})


def candidates(text: Column, names: list[str]) -> Column:
    """Values that may be private, with the votes on them and the shape of their characters."""
    announced = rf"(?i:(?<![a-z])(?:{'|'.join(names)})[^a-z0-9]{{1,5}}(?:(?:number|no|is)[^a-z0-9]{{1,3}})?)"

    def judged(m: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), m["start"] - 39), F.least(F.lit(40), m["start"]))
        value = m["match"]
        shape = (F.when(value.rlike("[ -]"), "groups").when(value.rlike("^[0-9]+$"), "digits")
                 .when(value.rlike("^[0-9a-f]+$"), "hex").otherwise("mixed"))
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"),
            value.rlike(PRIVATE_FORMS).alias("pattern"),
            before.rlike(announced + "$").alias("name"),
            before.rlike(r"""[=:] ?["']?$""").alias("context"),
            F.concat_ws("-", shape, F.least(F.lit(5), F.floor(F.length(value) / 8)).cast("string")).alias("shape"))
    return F.transform(matches(text, rf"(?<![A-Za-z0-9])(?:(?=[A-Za-z]{{0,7}}[0-9])(?<={announced}){NAMED}|{LONG})"), judged)


def reliabilities(votes: dict[tuple[bool, ...], int], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """The share of private words, and each voter's rate of yes on private and on other words."""
    share, rates = 0.3, [(0.8, 0.2)] * len(VOTERS)
    total = sum(votes.values())
    for _ in range(rounds if total else 0):
        belief = {v: private_given(v, share, rates) for v in votes}
        yes = sum(n * belief[v] for v, n in votes.items())
        share = (yes + 1) / (total + 2)
        rates = [tuple((sum(n * b(v) for v, n in votes.items() if v[k]) + 1) / (whole + 2)
                       for b, whole in ((belief.get, yes), (lambda v: 1 - belief[v], total - yes)))
                 for k in range(len(VOTERS))]
    return share, rates


def private_given(vote: tuple[bool, ...], share: float, rates: list[tuple[float, float]]) -> float:
    yes, no = share, 1 - share
    for said, (if_private, if_not) in zip(vote, rates):
        yes *= if_private if said else 1 - if_private
        no *= if_not if said else 1 - if_not
    return yes / (yes + no)


def _classifier(found: DataFrame):
    """Naive Bayes over votes and shape, from the labels that the voters agree on.

    Only counts of vote patterns and shapes reach the driver: 8 x 24 rows at most.
    """
    rows = (found.select(F.explode("candidates").alias("c")).select("c.*")
            .groupBy(*VOTERS, "shape").count().collect())
    votes: dict[tuple[bool, ...], int] = {}
    for r in rows:
        vote = tuple(r[v] for v in VOTERS)
        votes[vote] = votes.get(vote, 0) + r["count"]
    share, rates = reliabilities(votes)
    seen: dict[tuple[str, str], list[float]] = {}
    total = [1.0, 1.0]
    for r in rows:
        private = private_given(tuple(r[v] for v in VOTERS), share, rates)
        for side, part in enumerate((private, 1 - private)):
            total[side] += part * r["count"]
            for name in (*VOTERS, "shape"):
                seen.setdefault((name, str(r[name]).lower()), [0.5, 0.5])[side] += part * r["count"]

    def private(c: Column) -> Column:
        odds = F.lit(log(total[0] / total[1]))
        for name in (*VOTERS, "shape"):
            for (of, value), (yes, no) in seen.items():
                if of == name:
                    weight = log(yes / total[0]) - log(no / total[1])
                    odds = odds + F.when(c[name].cast("string") == value, weight).otherwise(0.0)
        return odds > 0
    return private


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``base`` and ``learned`` spans (kind, start, end).

    Positions are code points, the end exclusive. Learned spans have kind ``private``
    and never touch a base span. Null text is empty; repeated rows get the same
    result each; other columns are not read.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    found = saved(texts.select("doc_id", base_spans(F.col("text")).alias("base"), candidates(
        F.col("text"), field_names(texts)).alias("candidates")), "personal")
    private = _classifier(found)
    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    return found.select("doc_id", "base", F.transform(
        F.filter("candidates", lambda c: private(c) & apart(c)), lambda c: F.struct(
            F.lit("private").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("learned"))
