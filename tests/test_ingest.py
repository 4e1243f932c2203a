"""Text ingest: hand-written SAM, VCF and FASTA lines, file reading and track writing."""

import os

import pytest
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.sources import convert as CV
from gtrack.sources.fasta import fasta_fragments
from gtrack.sources.lines import read_lines
from gtrack.sources.sam import parse_sam
from gtrack.sources.tracks import read_track
from gtrack.sources.vcf import parse_vcf


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, ln) for i, ln in enumerate(lines)], S.LINES)


def test_sam_records_and_placeholders(spark):
    lines = _lines(spark, "x.sam", [
        "@HD\tVN:1.6\tSO:unsorted",
        "@SQ\tSN:chr1\tLN:5000\r",
        "r1\t99\tchr1\t101\t60\t5S10M2I3D20N5M\t=\t301\t250\tACGT\tIIII\tNM:i:0\tRG:Z:g1",
        "r2\t4\t*\t0\t255\t*\t*\t0\t0\t*\t*",
        "r3 99 chr1 5 60 4M = 9 10 ACGT IIII",
        "r4\t0\tchr1\tx\t60\t4M\t*\t0\t0\tACGT\tIIII",
        "",
        "r5\t99999999999\tchr1\t5\t60\t4M\t*\t0\t0\tACGT\tIIII",
    ])
    rows, quarantine = parse_sam(lines)
    got = {r.read_name: r for r in rows.collect()}
    r1, r2 = got["r1"], got["r2"]
    assert (r1.start, r1.end, r1.mate_contig, r1.mate_start, r1.read_group, r1.contig_length) == (100, 138, "chr1", 300, "g1", 5000)
    assert (r2.contig, r2.start, r2.end, r2.cigar, r2.qual, r2.mapq, r2.sequence) == (None,) * 7
    assert sorted(r.line_no for r in quarantine.collect()) == [5, 6, 8]


def test_vcf_alleles(spark):
    lines = _lines(spark, "x.VCF", [
        "##fileformat=VCFv4.2",
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
        "chr1\t100\t.\tACG\tA,T\t.\t.\tDP=3",
        "chr1\t200\t.\tC\t.\t.\t.\t.",
        "chr1\t300\t.\tN\t<DEL>\t.\t.\tSVTYPE=DEL;END=450\r",
        "chr1\t0\t.\tA\tC\t.\t.\t.",
        "chr1\t5\t.\tA",
    ])
    rows, quarantine = parse_vcf(lines)
    got = sorted((r.start, r.end, r.alt_allele or "") for r in rows.collect())
    assert got == [(99, 102, "A"), (99, 102, "T"), (199, 200, ""), (299, 450, "<DEL>")]
    assert sorted(r.line_no for r in quarantine.collect()) == [6, 7]


def test_fasta_fragments_cut_across_lines(spark):
    lines = _lines(spark, "x.fasta", [">chrA a>b", "AAAAaaaa", "", "CCCCcccc\r", "GGGGgggg", "TTT", ">empty", ">chrB", "AC"])
    got = sorted((r.contig, r.fragment_number, r.sequence, r.fragment_count, r.contig_length)
                 for r in fasta_fragments(lines, fragment_length=10).collect())
    assert got == [
        ("chrA", 0, "AAAAaaaaCC", 3, 27), ("chrA", 1, "CCccccGGGG", 3, 27), ("chrA", 2, "ggggTTT", 3, 27),
        ("chrB", 0, "AC", 1, 2),
    ]


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    with open(path, "w") as fh:
        for i in range(5000):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in rows) == [(i + 1, f"line {i}") for i in range(5000)]


def test_convert_picks_reader_by_extension(spark, scratch):
    src = os.path.join(scratch, "calls.VCF")
    with open(src, "w") as fh:
        fh.write("##fileformat=VCFv4.2\nchr1\t10\t.\tA\tG\t.\t.\t.\n")
    target = os.path.join(scratch, "variants")
    CV.convert(spark, src, target)
    assert [(r.contig, r.start, r.alt_allele) for r in read_track(spark, target, S.VARIANTS).collect()] == [("chr1", 9, "G")]
    with pytest.raises(FileExistsError):
        CV.convert(spark, src, target)
    other = os.path.join(scratch, "notes.txt")
    open(other, "w").close()
    with pytest.raises(ValueError):
        CV.convert(spark, other, os.path.join(scratch, "x"))


def test_batch_without_some_kinds_and_without_good_records(spark, scratch):
    lines = _lines(spark, "a/x.sam", ["@SQ\tSN:c\tLN:9", "r\t0\tc\t1\t1\t1M\t*\t0\t0\tA\tI"]).unionByName(
        _lines(spark, "b/y.fa", [">c", "ACGT"])).unionByName(_lines(spark, "noext", ["x"])).unionByName(
        _lines(spark, "c/z.VCF", ["##fileformat=VCFv4.2", "cut off"]))
    targets = {kind: f"{scratch}/{kind}" for kind in S.KINDS}
    got = CV.convert_batch(lines, targets, f"{scratch}/rejected")
    assert {r.file_path: (r.ext, r.kind, r.accepted, r.rows_written) for r in got.collect()} == {
        "a/x.sam": ("sam", "Alignment", True, 1), "b/y.fa": ("fa", None, False, None), "noext": (None, None, False, None),
        "c/z.VCF": ("vcf", "Variants", True, 0),
    }
    assert [read_track(spark, targets[kind], kind).count() for kind in S.KINDS] == [1, 0, 0]
    assert [r.line for r in spark.read.parquet(CV.quarantine_path(targets[S.VARIANTS])).collect()] == ["cut off"]


def test_file_readers(spark, scratch):
    from gtrack.sources.convert import read_fasta, read_sam, read_vcf

    # Made-up files in the three text formats.
    paths = {}
    for name, text in {
        "a.sam": "@SQ\tSN:c1\tLN:50\nr1\t0\tc1\t5\t60\t4M\t*\t0\t0\tACGT\tIIII\n",
        "b.vcf": "##fileformat=VCFv4.2\nc1\t7\t.\tG\tC,T\t.\t.\t.\n",
        "c.fasta": ">c1 test\nACGTA\nCGT\n",
    }.items():
        paths[name] = os.path.join(scratch, name)
        with open(paths[name], "w") as fh:
            fh.write(text)
    assert [(r.read_name, r.start, r.end, r.contig_length) for r in read_sam(spark, paths["a.sam"]).collect()] == [("r1", 4, 8, 50)]
    assert sorted(r.alt_allele for r in read_vcf(spark, paths["b.vcf"]).collect()) == ["C", "T"]
    assert [(r.fragment_number, r.sequence) for r in read_fasta(spark, paths["c.fasta"], 5).orderBy("fragment_number").collect()] == [(0, "ACGTA"), (1, "CGT")]


def test_reader_fails_on_a_missing_required_column(spark, scratch):
    from gtrack.sources.tracks import MissingColumnsError, read_stored

    path = os.path.join(scratch, "partial")
    spark.createDataFrame([("c1", 0, 5, "A")], "contigName string, start long, end long, referenceAllele string") \
        .write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_stored(spark, path, S.VARIANTS)


def test_sam_records_read_back_as_the_same_rows(spark, data_dir):
    from gtrack.functions.cigar import reference_span
    from gtrack.operators.dictionaries import sequence_dictionary
    from gtrack.operators.reads import sam_records
    from gtrack.plans import jobs

    rows = jobs.normalize_alignments(spark, os.path.join(data_dir, "sf0.001"))
    dictionary = sequence_dictionary(rows)
    # SAM carries no end and one length per contig: keep rows whose end follows from the CIGAR and whose
    # length is the dictionary's.
    lengths = dictionary.select(F.col("contig").alias("d_contig"), F.col("contig_length").alias("d_len"))
    kept = rows.join(lengths, rows["contig"].eqNullSafe(lengths["d_contig"]), "left").where(
        F.col("contig_length").eqNullSafe(F.col("d_len"))
        & (F.col("end").isNull() | (F.col("end") == F.col("start") + reference_span("cigar")))
    ).select(*rows.columns)
    header = dictionary.select(F.lit("x.sam").alias("file_path"), F.col("ref_index").cast("long").alias("line_no"),
                               F.concat(F.lit("@SQ\tSN:"), "contig", F.lit("\tLN:"), F.col("contig_length").cast("string")).alias("line"))
    body = sam_records(kept).select(F.lit("x.sam").alias("file_path"),
                                    (F.monotonically_increasing_id() + 1_000_000).alias("line_no"), "line")
    back, quarantine = parse_sam(header.unionByName(body))
    expected = kept.withColumn("insert_size", F.coalesce("insert_size", F.lit(0)).cast("long"))
    assert quarantine.count() == 0
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_a_read_without_a_name_keeps_its_fields_in_place(spark):
    from gtrack.operators.reads import sam_records

    names = S.column_names(S.ALIGNMENTS)
    row = {"flag": 4, "sequence": "ACGT", "qual": "IIII"}
    line = sam_records(spark.createDataFrame([tuple(row.get(c) for c in names)], S.ALIGNMENTS)).first().line
    assert line == "*\t4\t*\t0\t255\t*\t*\t0\t0\tACGT\tIIII"


def test_track_with_only_the_required_columns_opens(spark, data_dir, scratch):
    from gtrack.schemas import ALIGNMENT, REQUIRED_COLUMNS
    from gtrack.sources.tracks import normalize_alignments, read_stored

    stored = read_stored(spark, f"{data_dir}/sf0.001/aligned_reads.parquet", ALIGNMENT)
    stored.select(*REQUIRED_COLUMNS[ALIGNMENT]).write.parquet(f"{scratch}/narrow")
    rows = normalize_alignments(read_stored(spark, f"{scratch}/narrow", ALIGNMENT))
    assert rows.count() == stored.count()
    assert {(r.flag, r.mate_contig) for r in rows.select("flag", "mate_contig").distinct().collect()} == {(0, None)}
