"""Exact search against brute force, ties and unusable vectors included."""

import math
import random

from pyspark.sql import functions as F

from gtrack.llm import vector_search
from gtrack.llm.vector_search import exact_top_k

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k, every):
    whole = {
        i: [math.floor(256 * x) for x in v] for i, v, _ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_equals_brute_force_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 0.5]) for _ in range(6)], i % 3) for i in range(400)]
    rows += [(1000, [0.0] * 6, 0), (1001, None, 0), (1002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (1010, [math.nan] * 6, 0),
             (1020, [math.inf] * 6, 0), (None, [9.0] * 6, 0), (1030, [0.5] * 3, 0), (1040, [], 0)]
    rows += [(2000 + i, [0.5] * 6, 1) for i in range(60)]
    got = exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 10)


def test_fewer_rows_than_asked_and_large_components(spark):
    rows = [(0, [3e6, -2.0], 0), (1, [4e6, 1.0], 0), (2, [-1.0, 5e6], 0)]
    got = exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 2)
    assert exact_top_k(spark.createDataFrame([(0, [1.0], 0)], VECTORS), F.lit(True)).count() == 0
    assert exact_top_k(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_a_repeated_id_counts_once(spark):
    rows = [(0, [1.0, 1.0], 0), *[(1, [2.0, 2.0], 0)] * 40, (2, [1.5, 1.0], 0), (3, [0.5, 0.5], 0)]
    got = exact_top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0, k=3)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [1, 2, 3]
