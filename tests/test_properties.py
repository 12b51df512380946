from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import keyed
from shelfwise.plans import orders, stock
from tests.compare import canon

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 3),
                          st.sampled_from(["x", "y"]), st.integers(0, 3), st.sampled_from(["p", "q", None])),
                min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, batch int, account string, pos int, v string")
    got = Counter(tuple(r) for r in keyed.first_per_key(df, ["k"], "batch", ["account", "pos"]).collect())
    best = {}
    for r in rows:
        rank = (-r[1], r[2], r[3], r[4] is not None, r[4] or "")
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    assert got == Counter(r for _, r in best.values())


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([Counter(tuple(canon(v) for v in r) for r in job(spark, sf_mid).collect())
                            for job in (orders.new_orders_by_vendor, orders.status_transition_counts,
                                        stock.stock_position)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
