"""Recalibration counts every aligned base once, skipping masked sites and N bases."""

from gtrack import schemas as S
from gtrack.operators.recalibration import base_quality_table, masked_fragments


def test_counts_on_hand_rows(spark):
    names = S.column_names(S.ALIGNMENTS)

    def read(name, start, cigar, seq, qual):
        d = dict.fromkeys(names)
        d.update(read_name=name, contig="c1", start=start, end=start + 8, flag=0, mapq=60, cigar=cigar,
                 sequence=seq, qual=qual, read_group="g")
        return tuple(d[n] for n in names)

    # Reference c1: ACGTACGTAC|GTACGTACGT in two fragments of 10.
    frags = spark.createDataFrame(
        [("c1", 0, 10, 0, 2, 20, "ACGTACGTAC"), ("c1", 10, 20, 1, 2, 20, "GTACGTACGT")], S.FRAGMENTS
    )
    # r1 crosses the fragment boundary: 8 aligned bases at 6..13, C read for T at 11, N at 13.
    reads = spark.createDataFrame(
        [read("r1", 6, "2S8M", "TTGTACGCAN", "!!IIIIIIII"), read("r2", 0, "4M", "ACGA", "5555")], S.ALIGNMENTS
    )
    variants = spark.createDataFrame([("c1", 3, 4, "T", "A")], S.VARIANT_ROWS)
    rows = {r.reported_quality: (r.observations, r.mismatches) for r in base_quality_table(reads, frags, variants).collect()}
    # r1: positions 6..12 counted at quality 40 (13 is N), one mismatch.
    # r2: positions 0..2 counted at quality 20, position 3 is a known site and masked.
    assert rows == {40: (7, 1), 20: (3, 0)}


def test_known_sites_are_masked_once_in_their_fragment(spark):
    frags = spark.createDataFrame(
        [("c1", 0, 4, 0, 2, 8, "ACGT"), ("c1", 4, 8, 1, 2, 8, "ACGT"), ("c2", 0, 4, 0, 1, 4, "ACGT")], S.FRAGMENTS
    )
    variants = spark.createDataFrame([("c1", 3, 5, "TA", "T"), ("c1", 3, 4, "T", "A")], S.VARIANT_ROWS)
    assert sorted(r.f_seq for r in masked_fragments(frags, variants).collect()) == ["ACGN", "ACGT", "NCGT"]
