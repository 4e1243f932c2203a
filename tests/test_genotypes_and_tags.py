"""Allele frequencies and optional SAM tags on rows with known answers."""

from gtrack.sources.sam import optional_tags
from gtrack.sources.vcf import allele_frequencies


def _lines(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_allele_frequencies(spark):
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"
    site = "c1\t11\t.\tA\t{}\t.\t.\t.\t{}"
    multi = site.format("C,G", "DP:GT\t3:0/1\t4:1|2\t5:./2")
    got = allele_frequencies(_lines(spark, {
        "a.vcf": [head + "s1\ts2\ts3", multi, multi + "\r", site.format(".", "GT\t0/0\t0/0\t0/0"), "c1\t9\tshort"],
        "b.vcf": [head + "s1\ts4", site.format("C", "GT\t1/1"), site.format("T", "GT\t./.\t."), site.format("<DEL>", "DP\t1\t1")],
        "c.vcf": ["c2\t5\t.\tAC\tA\t.\t.\tEND=9"],
    }))
    rows = {(r.contig, r.start, r.end, r.ref_allele, r.alt_allele): tuple(r)[5:] for r in got.collect()}
    assert rows == {
        ("c1", 10, 11, "A", "C"): (7, 4, 4 / 7, 2),
        ("c1", 10, 11, "A", "G"): (5, 2, 2 / 5, 2),
        ("c1", 10, 11, "A", "T"): (0, 0, None, 0),
        ("c1", 10, 11, "A", "<DEL>"): (0, 0, None, 0),
        ("c2", 4, 9, "AC", "A"): (0, 0, None, 0),
    }


def test_optional_tags(spark):
    record = "r1\t0\tc1\t5\t60\t4M\t*\t0\t0\tACGT\tIIII"
    tags, malformed = optional_tags(_lines(spark, {"a.sam": [
        "@CO\tXX:Z:header", record, record + "\tNM:i:3\tbad\tCO:Z: a:b \tNM:i:3\tXE:Z:\r", "r2\tx\tNM:i:1", record + "\tnm:I:3\t",
    ]}))
    assert sorted(map(tuple, tags.collect())) == [
        ("a.sam", 3, 1, "r1", "NM", "i", "3"), ("a.sam", 3, 3, "r1", "CO", "Z", " a:b "),
        ("a.sam", 3, 4, "r1", "NM", "i", "3"), ("a.sam", 3, 5, "r1", "XE", "Z", ""),
    ]
    assert sorted(map(tuple, malformed.collect())) == [("a.sam", 3, 2, "bad"), ("a.sam", 5, 1, "nm:I:3"), ("a.sam", 5, 2, "")]
