"""Approximate aggregates stay within their promised error; exact ones agree with Python."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from gtrack.plans import jobs


def test_approx_distinct_reads_per_contig(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(os.path.join(root, "aligned_reads.parquet"), columns=["contigName", "readName"]).to_pylist()
    names, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        if r["contigName"] is not None:
            counts[r["contigName"]] += 1
            if r["readName"] is not None:
                names[r["contigName"]].add(r["readName"])
    got = {r.contig: r for r in jobs.approx_distinct_reads_per_contig(spark, root).collect()}
    assert set(got) == set(counts)
    for contig, r in got.items():
        exact = len(names[contig])
        assert r.exact_rows == counts[contig]
        if exact < 100:
            assert r.approx_reads == exact
        else:
            assert abs(r.approx_reads - exact) <= 0.05 * exact


def test_approx_insert_size_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = defaultdict(list)
    for r in jobs.normalize_alignments(spark, root).collect():
        f = r.flag
        if f & 67 == 67 and f & 2308 == 0 and r.insert_size not in (None, 0):
            values[r.read_group or None].append(abs(r.insert_size))
    got = {r.read_group: r for r in jobs.approx_insert_size_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group].n == n
        for q, name in ((0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            v = getattr(got[group], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
