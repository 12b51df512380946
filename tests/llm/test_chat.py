import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import chat
from shelfwise.llm.common import saved

MESSAGES = "tree long, message long, parent long, role string, text string, score double"


def test_conversations_read_back(spark):
    rnd = random.Random(5)
    # Made up: texts full of template marks, backslashes and nulls.
    parts = ["<|", "|>", "<|end|>\n", "\\", "<\\|", "<", "|", "é", "\n", "### x", "<|user|>\n"]
    turns = [(c, t, rnd.choice(["user", "assistant", "a b|>\n", None]),
              rnd.choice([None, "".join(rnd.choices(parts, k=rnd.randint(0, 9)))]))
             for c in range(40) for t in range(rnd.randint(1, 9))]
    turns += [(99, t, "assistant", "again") for t in (1, 1, 2)] + [(98, None, "user", "a" * 200000)]
    turns += [(None, t, "user", f"no name {t}") for t in range(5)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    messages = chat.linear_messages(df).withColumns({"leaf": F.lit(1), "back": F.lit("x")})
    out = chat.format_branches(saved(messages, "t"))
    got = {r.tree: (r.turns, r.loss) for r in out.select(
        "tree", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    want = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] or 0)):
        want[c].append((role or "", text or ""))
    assert {c: [tuple(t) for t in x[0]] for c, x in got.items()} == want
    assert {c: x[1] for c, x in got.items()} == {
        c: "".join(t for r, t in x if r == "assistant") for c, x in want.items()}


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "poor", 0.1),
            (1, 3, 1, "assistant", "good", 0.5), (1, 4, 3, "user", "more", None),
            (1, 5, 2, "user", "dull", 0.2),
            (2, 1, 9, "user", "parent missing", 1.0),
            (3, 1, 2, "user", "in a circle", 1.0), (3, 2, 1, "user", "in a circle", 1.0)]
    df = spark.createDataFrame(rows, MESSAGES)
    one = {(r.tree, r.leaf) for r in chat.format_branches(df).collect()}
    assert one == {(1, 4), (2, 1)}
    two = chat.format_branches(df, per_tree=2).where("tree = 1").orderBy("leaf").collect()
    assert [r.leaf for r in two] == [4, 5]
    assert "root" in two[1].formatted and "poor" in two[1].formatted
    assert "good" not in two[1].formatted


def test_a_long_thread(spark):
    rows = [(1, n, n - 1 or None, "user", str(n), 0.0) for n in range(1, 301)]
    out = chat.format_branches(spark.createDataFrame(rows, MESSAGES))
    texts = out.select(chat.read_turns(F.col("formatted"))["text"]).first()[0]
    assert texts == [str(n) for n in range(1, 301)]


def test_empty_table(spark):
    assert chat.format_branches(spark.createDataFrame([], MESSAGES)).count() == 0
