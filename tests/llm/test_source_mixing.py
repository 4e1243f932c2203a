"""Budgets against plain resharing, and the subset sum against every subset."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from gtrack.llm.source_mixing import fit_budget, mix_sources, mixed_documents


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        for s in above:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= above
    return target


def test_targets_and_taken_words(documents, prose):
    rng = random.Random(3)
    names = [None, "", "b", "B", "é", "\U0001f600", "￮", "a"]
    rows = [(i, prose(i, rng.randint(1, 80)), "en", names[min(7, rng.randrange(12))]) for i in range(600)]
    rows += [(700, None, "en", "a"), (701, "", "en", "only empty"), (702, " x y\x1cz ", "en", "b")]
    docs = documents(rows)
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows) and got[700].size == 0 and got[701].taken == 0 and got[702].size == 1
    sizes, taken = {}, {}
    for i, _, _, source in rows:
        sizes[source] = sizes.get(source, 0) + got[i].size
        taken[source] = taken.get(source, 0) + got[i].taken
        assert got[i].taken in (0, got[i].size, 2 * got[i].size)
    for i, _, _, source in rows:
        want = plain_targets(sizes)[source]
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(want)
        assert abs(taken[source] - want) <= 1
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {i: r.taken for i, r in got.items()}
    assert mixed_documents(docs).count() == sum(r.copies for r in got.values())


def test_one_length_in_one_source_is_divided(documents):
    docs = documents([(i, "five words are in here", "en", "a" if i % 4 else "b") for i in range(4000)])
    got = mix_sources(docs.withColumn("target", F.lit("x"))).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t"))
    assert all(abs(r.n - r.t) <= 5 for r in got.collect())


def test_subset_sum_comes_as_near_as_any_subset():
    rng = random.Random(9)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        total = sum(s * n for s, n in counts.items())
        budget = rng.randint(0, total)
        taken = fit_budget(counts, budget)
        assert all(0 <= n <= counts[s] for s, n in taken.items())
        got = abs(budget - sum(s * n for s, n in taken.items()))
        best = min(abs(budget - sum(s * n for s, n in zip(counts, ns))) for ns in product(*[range(n + 1) for n in counts.values()]))
        assert got == best


def test_small_program_still_fills_a_large_budget():
    counts = {s: 3 for s in range(1, 500)}
    for budget in (1, 77_777, 300_001):
        assert sum(s * n for s, n in fit_budget(counts, budget, program_words=600).items()) == budget


def test_short_and_long_documents_are_taken_alike():
    rng = random.Random(5)
    counts = {size: 1 for size in rng.sample(range(20, 900), 500)}
    budget = sum(counts) * 4 // 5
    taken = fit_budget(counts, budget)
    assert sum(s * n for s, n in taken.items()) == budget
    order = sorted(counts)
    for at in range(0, 500, 100):
        assert 70 <= sum(taken.get(s, 0) for s in order[at:at + 100]) <= 90


def test_few_long_documents_are_combined_freely():
    assert fit_budget({60_000: 1, 50_000: 1, 49_999: 1}, 100_000) == {50_000: 1, 49_999: 1}
    assert fit_budget({1_000_000: 1} | {s: 1 for s in range(100, 500)}, 1_000_100) == {1_000_000: 1, 100: 1}
    assert sum(s * n for s, n in fit_budget({10_000: 1, 30: 100}, 12_010).items()) == 12_010


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0
