"""VCF text to canonical variant rows, one per alternate allele.

Records are independent lines, so parsing is a narrow projection followed by
an ``explode`` of the comma-separated ALT field. Tracks don't keep genotypes;
they are summed up over all samples as allele frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.sources.sam import once


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def _clean(lines: DataFrame) -> DataFrame:
    """Lines without a carriage return at their end."""
    line = F.col("line")
    trimmed = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return lines.select("file_path", "line_no", once(trimmed).alias("line"))


def _split_records(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Lines after the header with their tab-separated fields ``f``, and whether they are well-formed records."""
    body = _clean(lines).where((F.col("line") != "") & ~F.col("line").startswith("#"))
    pos = _field(1).try_cast("long")
    well_formed = F.coalesce((F.size("f") >= 8) & _field(1).rlike(r"^[0-9]+$") & (pos >= 1), F.lit(False))
    return body.select("*", once(F.split(F.col("line"), "\t")).alias("f")), well_formed


def _site() -> list[Column]:
    """``contig, start, end, ref_allele`` of a record."""
    info_end = F.get(F.filter(F.split(_field(7), ";"), lambda x: x.startswith("END=")), 0)
    declared_end = F.substr(info_end, F.lit(5)).try_cast("long")
    start = _field(1).try_cast("long") - 1
    return [
        _field(0).alias("contig"), start.alias("start"),
        F.coalesce(declared_end, start + F.length(_field(3))).alias("end"), _field(3).alias("ref_allele"),
    ]


def parse_vcf(lines: DataFrame, keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(variants, quarantine)`` from numbered VCF lines.

    A record needs at least 8 tab-separated fields and an integer POS of at
    least 1. ``start`` is POS - 1; ``end`` is start plus the REF length, or
    the INFO ``END`` value when one is given. ALT ``.`` gives one row with a
    null allele.
    """
    tagged, well_formed = _split_records(lines)
    reason = F.when(F.size("f") < 8, F.lit("fewer_than_8_fields")).otherwise(F.lit("bad_position"))
    quarantine = tagged.where(~well_formed).select("file_path", "line_no", "line", reason.alias("reason"))
    alts = F.when(_field(4) == ".", F.array(F.lit(None).cast("string"))).otherwise(F.split(_field(4), ","))
    variants = tagged.where(well_formed).select("file_path", *_site(), F.explode(alts).alias("alt_allele"))
    out_cols = (["file_path"] if keep_file else []) + S.column_names(S.VARIANT_ROWS)
    return variants.select(*out_cols), quarantine


def allele_frequencies(lines: DataFrame) -> DataFrame:
    """How often the samples of all files carry each alternate allele.

    Returns ``contig, start, end, ref_allele, alt_allele, called_alleles,
    alt_alleles, alt_frequency, carriers``. A record written twice in one file
    counts once; a sample named in several files is one carrier. Missing
    genotypes aren't called, and an allele nobody was called for has a null
    frequency.
    """
    tagged, well_formed = _split_records(lines)
    columns = F.split("line", "\t")
    samples = _clean(lines).where(F.col("line").startswith("#CHROM")).groupBy("file_path").agg(
        F.min_by(F.slice(columns, 10, F.size(columns)), "line_no").alias("samples")
    )
    records = tagged.where(well_formed & (_field(4) != ".")).select("file_path", "f").distinct().join(samples, "file_path", "left")
    genotypes = records.select(
        *_site(), F.split(_field(4), ",").alias("alts"), F.array_position(F.split(_field(8), ":"), "GT").cast("int").alias("gt_at"),
        "f", F.posexplode_outer("samples").alias("i", "sample"),
    )
    # An allele number is a digit run; "." and absent genotypes leave none.
    genotype = F.get(F.split(F.get("f", F.col("i") + 9), ":"), F.col("gt_at") - 1)
    numbers = F.filter(F.split(F.coalesce(genotype, F.lit("")), r"[/|]"), lambda n: n.rlike("^[0-9]+$"))
    called = genotypes.select("contig", "start", "end", "ref_allele", "alts", "sample", once(numbers).alias("called"))
    per_allele = called.withColumn("alt_allele", F.explode(F.array_distinct("alts"))).withColumn(
        "named", F.size(F.filter("called", lambda n: F.get("alts", n.cast("int") - 1) == F.col("alt_allele")))
    )
    counts = per_allele.groupBy("contig", "start", "end", "ref_allele", "alt_allele").agg(
        F.sum(F.size("called")).alias("called_alleles"), F.sum("named").alias("alt_alleles"),
        F.count_distinct(F.when(F.col("named") > 0, F.col("sample"))).alias("carriers"),
    )
    frequency = F.when(F.col("called_alleles") > 0, F.col("alt_alleles") / F.col("called_alleles"))
    return counts.select(
        "contig", "start", "end", "ref_allele", "alt_allele", "called_alleles", "alt_alleles",
        frequency.alias("alt_frequency"), "carriers",
    )
