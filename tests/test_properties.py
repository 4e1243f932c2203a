"""Property checks of the distributed building blocks against plain Python."""

import random
from hypothesis import strategies as st
from pyspark.sql import functions as F
from gtrack.plans.prefix import blocked_scan
from gtrack.plans.ranking import global_rank

intervals = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", None]), st.integers(-50, 300), st.integers(0, 120)),
    min_size=0, max_size=40,
)


def test_global_rank_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice("abc")) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, t string").repartition(13)
    ranked = global_rank(df, [F.col("k"), F.col("t")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
    by_rank = [(r.k, r.t) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(rows)


def test_blocked_scan_equals_running_totals(spark):
    rnd = random.Random(3)
    rows = []
    for f in ("a", "b"):
        for n in range(1, 60):
            rows.append((f, n, rnd.randint(0, 9), n if rnd.random() < 0.2 else None))
    df = spark.createDataFrame(rows, "f string, n long, v long, h long")
    out = blocked_scan(df, "f", "n", sums={"v": F.col("v")}, maxes={"h": F.col("h")}, block_size=7).collect()
    got = {(r.f, r.n): (r.v_before, r.h_upto) for r in out}
    for f in ("a", "b"):
        total, best = 0, None
        for _, n, v, h in [r for r in rows if r[0] == f]:
            if h is not None:
                best = h if best is None else max(best, h)
            assert got[(f, n)] == (total, best)
            total += v
