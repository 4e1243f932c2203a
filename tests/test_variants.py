"""Allele support walks the CIGAR; reference checks compare with the reference text."""

from gtrack import schemas as S
from gtrack.operators import variants as VA


def _reads(spark, rows):
    names = S.column_names(S.ALIGNMENTS)
    out = []
    for i, (start, cigar, seq) in enumerate(rows):
        span = sum(int(n) for n, op in __import__("re").findall(r"(\d+)([MIDNSHP=X])", cigar) if op in "MDN=X")
        d = dict.fromkeys(names)
        d.update(read_name=f"r{i}", contig="c1", start=start, end=start + span, flag=0, cigar=cigar, sequence=seq)
        out.append(tuple(d[n] for n in names))
    return spark.createDataFrame(out, S.ALIGNMENTS)


def test_allele_support_walks_cigar(spark):
    reads = _reads(spark, [
        (100, "10M", "AAAAAGAAAA"),      # position 105 reads G
        (100, "2S10M", "TTAAAAATAAAA"),  # soft clip: position 105 reads T
        (100, "5M2D5M", "AAAAACCCCC"),   # 105 is inside the deletion: no base
        (100, "3M4I7M", "AAAGGGGAAcAAA"),  # insertion after 103: position 105 reads lower-case c
        (106, "5M", "AAAAA"),            # starts after the site: not counted
    ])
    variants = spark.createDataFrame(
        [("c1", 105, 106, "A", "G"), ("c1", 105, 106, "A", "T"), ("c1", 105, 106, "A", "G")], S.VARIANT_ROWS
    )
    got = {(r.alt_allele): (r.ref_reads, r.alt_reads, r.other_reads) for r in VA.variant_allele_support(variants, reads).collect()}
    assert got == {"G": (0, 1, 3), "T": (0, 1, 3)}


def test_reference_check_statuses(spark):
    frags = spark.createDataFrame(
        [("c1", 0, 10, 0, 2, 15, "ACGTACGTAC"), ("c1", 10, 15, 1, 2, 15, "gtacg"), ("c1", 10, 15, 1, 2, 15, "gtacg")],
        S.FRAGMENTS,
    )
    variants = spark.createDataFrame(
        [("c1", 8, 11, "ACG", "A"), ("c1", 8, 11, "ACT", "A"), ("c1", 14, 16, "GA", "G"), ("1", 0, 1, "A", "C"),
         ("c1", 2, 3, "G", "<DEL>")],
        S.VARIANT_ROWS,
    )
    got = sorted((r.ref_allele, r.reference, r.status) for r in VA.variant_reference_check(variants, frags).collect())
    assert got == [("A", None, "unknown_contig"), ("ACG", "ACG", "match"), ("ACT", "ACG", "mismatch"),
                   ("GA", None, "out_of_range")]


def test_reads_meet_only_sites_close_to_their_bases(spark):
    names = S.column_names(S.ALIGNMENTS)
    # A made-up read of 300 bases with a deletion, whose recorded end cuts off its last 10.
    read = dict.fromkeys(names) | dict(read_name="r", contig="c1", start=100, end=395, flag=0, cigar="100M5D200M", sequence="ac" * 150)
    reads = spark.createDataFrame([tuple(read[n] for n in names)], S.ALIGNMENTS)
    pieces = sorted((p.low, p.high, p.bases) for p in VA._aligned_pieces(reads).collect())
    assert [(low, high) for low, high, _ in pieces] == [(100, 128), (128, 200), (205, 256), (256, 384), (384, 395)]
    assert "".join(bases for *_, bases in pieces) == ("AC" * 150)[:290]
