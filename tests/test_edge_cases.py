"""Hand-written rows for the overlap rule, ordering, fragments and read fields."""

import pytest

from gtrack import schemas as S


def _alignments(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(S.column_names(S.ALIGNMENTS))
        base.update(r)
        full.append(tuple(base[c] for c in S.column_names(S.ALIGNMENTS)))
    return spark.createDataFrame(full, S.ALIGNMENTS)


@pytest.fixture()
def overlap_rows(spark):
    rows = [
        ("touches_left", "chr1", 50, 100),
        ("crosses_left", "chr1", 95, 101),
        ("equal", "chr1", 100, 200),
        ("contains", "chr1", 9, 500),
        ("last_base", "chr1", 199, 200),
        ("touches_right", "chr1", 200, 250),
        ("other_contig", "chr2", 120, 130),
        ("unmapped", "chr1", None, None),
    ]
    return _alignments(spark, [
        {"read_name": n, "contig": c, "start": s, "end": e, "flag": 0 if s is not None else 4, "cigar": "1M"}
        for n, c, s, e in rows
    ])


def _fragments(spark):
    rows = []
    for contig, length in (("chrA", 27), ("chrB", 14)):
        count = -(-length // 10)
        for i in range(count):
            seq = "A" * min(10, length - 10 * i)
            rows.append((contig, 10 * i, 10 * i + len(seq), i, count, length, seq))
    return spark.createDataFrame(rows, S.FRAGMENTS)


def test_pack_flags_and_strand(spark):
    from gtrack.operators.reads import pack_flags, read_strand

    fields = {c.name: False for c in S.STORED_ALIGNMENTS.fields if c.dataType.typeName() == "boolean"}
    first = dict(fields, readPaired=True, properPair=True, readMapped=True, mateMapped=True,
                 mateNegativeStrand=True, firstOfPair=True)
    second = dict(fields, readPaired=True, properPair=True, readMapped=True, mateMapped=True,
                  readNegativeStrand=True, secondOfPair=True)
    names = S.column_names(S.STORED_ALIGNMENTS)
    rows = [tuple(d.get(n) if n in d else ("r" if n == "readName" else None) for n in names) for d in (first, second)]
    stored = spark.createDataFrame(rows, S.STORED_ALIGNMENTS)
    assert [r.flag for r in pack_flags(stored).collect()] == [99, 147]
    strands = [(r.strand, r.compat_strand) for r in read_strand(stored).collect()]
    assert strands == [(1, -1), (-1, 1)]
