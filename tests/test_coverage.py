"""Coverage islands and bins against plain Python, with reads spread over many tasks."""

import random

from gtrack import schemas as S
from gtrack.operators import coverage as CO
from gtrack.operators.dictionaries import sequence_dictionary


def _reads(spark, rows):
    names = S.column_names(S.ALIGNMENTS)
    out = []
    for i, (contig, start, end, flag) in enumerate(rows):
        d = dict.fromkeys(names)
        d.update(read_name=f"r{i}", contig=contig, start=start, end=end, flag=flag, contig_length=5000, cigar="1M")
        out.append(tuple(d[n] for n in names))
    return spark.createDataFrame(out, S.ALIGNMENTS)


def _islands(rows):
    out = []
    for contig in sorted({r[0] for r in rows if r[0]}):
        spans = sorted((s, e) for c, s, e, f in rows if c == contig and s is not None and e > s and f & 3332 == 0)
        cur = None
        for s, e in spans:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((contig, *cur))
                cur = [s, e, 1]
        if cur:
            out.append((contig, *cur))
    return sorted(tuple(x) for x in out)


def test_islands_match_a_sequential_merge(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        s = rnd.randint(0, 4000)
        rows.append((rnd.choice(["c1", "c2", "c3"]), s, s + rnd.randint(1, 60), rnd.choice([0, 0, 0, 16, 4, 1024])))
    rows += [("c1", 10, 3900, 0), ("c2", 2000, 2000, 0), ("c2", 100, 101, 0), ("c2", 101, 150, 0), (None, None, None, 4)]
    reads = _reads(spark, rows)
    for parts in (1, 7, 32):
        got = sorted(tuple(r) for r in CO.coverage_islands(reads, partitions=parts).collect())
        assert got == _islands(rows), parts


def test_coverage_bins_clip_to_contig(spark):
    rows = [("c1", 0, 1500, 0), ("c1", 4900, 5200, 0), ("c1", 10, 20, 256)]
    reads = _reads(spark, rows)
    bins = {(r.bin): (r.covered_bases, r.bin_end) for r in CO.coverage_bins(reads, sequence_dictionary(reads)).collect()}
    assert bins[0] == (1000, 1000) and bins[1] == (500, 2000) and bins[2] == (0, 3000)
    assert bins[4] == (100, 5000) and len(bins) == 5


def test_one_island_chained_across_every_task(spark):
    # Each read overlaps the next: one island whatever the partitioning.
    rows = [("c1", 10 * i, 10 * i + 15, 0) for i in range(400)] + [("c1", 10 * i, 10 * i + 15, 0) for i in range(0, 400, 7)]
    rows += [("c1", 5000, 5001, 0), ("c1", 5001, 5002, 0)]  # touching reads merge too
    reads = _reads(spark, rows)
    for parts in (3, 16, 64):
        got = sorted(tuple(r) for r in CO.coverage_islands(reads, partitions=parts).collect())
        assert got == [("c1", 0, 4005, 458), ("c1", 5000, 5002, 2)], parts
