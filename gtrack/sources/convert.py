"""Batch ingest: FASTA, VCF and SAM text to Parquet tracks.

The lower-cased extension of each file picks its parser. Parsing works on
numbered lines, either read from text files (:func:`read_lines`) or taken
from a table of lines. Tracks and quarantines are written through a staging
folder and published in one rename (:mod:`gtrack.sources.writers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.sources.fasta import DEFAULT_FRAGMENT_LENGTH, fasta_fragments
from gtrack.sources.lines import file_extension, read_lines
from gtrack.sources.sam import parse_sam
from gtrack.sources.vcf import parse_vcf
from gtrack.sources.writers import QUARANTINE_SIDECAR, write_table, write_track

# Accepted extensions (lower case) and the track kind each produces.
EXTENSION_KINDS = {"fasta": S.REFERENCE, "sam": S.ALIGNMENT, "bam": S.ALIGNMENT, "vcf": S.VARIANTS}


def kind_of_extension(ext: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for ext_value, kind in EXTENSION_KINDS.items():
        expr = F.when(ext == F.lit(ext_value), F.lit(kind)).otherwise(expr)
    return expr


def parse_lines(lines: DataFrame, kind: str, fragment_length: int = DEFAULT_FRAGMENT_LENGTH,
                keep_file: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """``(track rows, quarantine)`` for numbered lines of files of one kind."""
    if kind == S.ALIGNMENT:
        return parse_sam(lines, keep_file=keep_file)
    if kind == S.VARIANTS:
        return parse_vcf(lines, keep_file=keep_file)
    if kind == S.REFERENCE:
        return fasta_fragments(lines, fragment_length, keep_file=keep_file), None
    raise ValueError(f"unknown track kind {kind!r}")


def read_sam(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Canonical alignment rows of the SAM files at ``path``; malformed records are left out."""
    return parse_sam(read_lines(spark, path))[0]


def read_vcf(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Canonical variant rows (one per alternate allele) of the VCF files at ``path``."""
    return parse_vcf(read_lines(spark, path))[0]


def read_fasta(spark: SparkSession, path: str | list[str],
               fragment_length: int = DEFAULT_FRAGMENT_LENGTH) -> DataFrame:
    """Canonical reference fragments of the FASTA files at ``path``."""
    return fasta_fragments(read_lines(spark, path), fragment_length)


def quarantine_path(target: str) -> str:
    """Where the track at ``target`` keeps the lines that gave no rows."""
    return f"{target.rstrip('/')}/{QUARANTINE_SIDECAR}"


SOURCE_COLUMN = "source_file"


def convert_lines(lines: DataFrame, kind: str, target: str, fragment_length: int = DEFAULT_FRAGMENT_LENGTH,
                  keep_source: bool = False) -> None:
    """Parse numbered lines of one kind and write the track (and its quarantine) at ``target``.

    ``keep_source=True`` stores each row's source file in a ``source_file``
    column beside the canonical ones, so per-file counts can be read back
    from one column instead of parsing again.
    """
    rows, quarantine = parse_lines(lines, kind, fragment_length, keep_file=keep_source)
    if keep_source:
        rows = rows.withColumnRenamed("file_path", SOURCE_COLUMN)
    write_track(rows, target, quarantine)


def convert(spark: SparkSession, source: str, target: str,
            fragment_length: int = DEFAULT_FRAGMENT_LENGTH) -> None:
    """Convert the file (or folder of same-kind files) at ``source`` into a track at ``target``.

    The lower-cased last extension picks the reader: ``fasta``, ``sam`` or
    ``vcf`` text (``bam`` goes through :func:`gtrack.sources.bam.read_bam`).
    Any other extension raises ``ValueError``.
    """
    name = source.rstrip("/").rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else None
    kind = EXTENSION_KINDS.get(ext or "")
    if kind is None:
        raise ValueError(f"cannot convert {source}: extension {ext!r} is not one of {sorted(EXTENSION_KINDS)}")
    if ext == "bam":
        from gtrack.sources.bam import read_bam

        write_track(read_bam(spark, source), target)
        return
    convert_lines(read_lines(spark, source), kind, target, fragment_length)


def _files(lines: DataFrame) -> DataFrame:
    return lines.select("file_path").distinct().select(
        "file_path", file_extension(F.col("file_path")).alias("ext")
    ).withColumn("kind", kind_of_extension(F.col("ext")))


def rejected_files(lines: DataFrame) -> DataFrame:
    """``file_path, ext, reason`` for files whose extension has no reader."""
    return _files(lines).where(F.col("kind").isNull()).select(
        "file_path", "ext",
        F.concat(F.lit("unsupported extension: "), F.coalesce(F.col("ext"), F.lit("(none)"))).alias("reason"),
    )


def convert_batch(lines: DataFrame, targets: dict[str, str], rejected_target: str,
                  fragment_length: int = DEFAULT_FRAGMENT_LENGTH) -> DataFrame:
    """Write each accepted file's rows into the track of its kind and record rejected files.

    ``targets`` maps a kind to its output folder; ``rejected_target`` receives
    the rejected files with their reason instead of failing the batch.
    Returns ``file_path, ext, kind, accepted, rows_written``, the per-file
    counts read back from the written tracks' source column.
    """
    spark = lines.sparkSession
    files = _files(lines)
    tagged = lines.join(files.select("file_path", "kind"), "file_path")
    counts = None
    for kind, target in targets.items():
        convert_lines(tagged.where(F.col("kind") == kind).drop("kind"), kind, target, fragment_length,
                      keep_source=True)
        per_file = spark.read.schema(f"{SOURCE_COLUMN} string").parquet(target).groupBy(F.col(SOURCE_COLUMN).alias("file_path")).agg(
            F.count(F.lit(1)).alias("rows_written")
        )
        counts = per_file if counts is None else counts.unionByName(per_file)
    write_table(rejected_files(lines), rejected_target)
    return files.join(counts, "file_path", "left").select(
        "file_path", "ext", "kind",
        F.col("kind").isNotNull().alias("accepted"),
        F.when(F.col("kind").isNotNull(), F.coalesce(F.col("rows_written"), F.lit(0))).cast("long").alias("rows_written"),
    )
