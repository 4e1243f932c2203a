"""Per-read transforms and checks of an alignment track.

Row-wise operators are narrow projections (no shuffle). Checks that compare
rows of one record, one read name or one pair group by that key, which holds
a handful of rows however large the track grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.functions import flags as FL
from gtrack.functions.cigar import query_length, reference_span
from gtrack.functions.quality import decode_qualities_expr


def decode_qualities(alignments: DataFrame) -> DataFrame:
    """``read_name, qual, scores, n_scores``: Phred+33 text to decimal scores."""
    return alignments.select(
        "read_name",
        "qual",
        decode_qualities_expr("qual").alias("scores"),
        F.length("qual").cast("int").alias("n_scores"),
    )


def pack_flags(stored: DataFrame) -> DataFrame:
    """``read_name, contig, start, flag`` from the stored property booleans."""
    return stored.select(
        F.col("readName").alias("read_name"),
        F.col("contigName").alias("contig"),
        "start",
        FL.pack_flags_expr().alias("flag"),
    )


def read_strand(stored: DataFrame) -> DataFrame:
    """``strand`` +1 forward / -1 reverse, and the reversed ``compat_strand``."""
    strand = F.when(F.coalesce(F.col("readNegativeStrand"), F.lit(False)), F.lit(-1)).otherwise(F.lit(1))
    return stored.select(
        F.col("readName").alias("read_name"),
        F.col("contigName").alias("contig"),
        "start",
        strand.cast("int").alias("strand"),
        (-strand).cast("int").alias("compat_strand"),
    )


def sam_records(alignments: DataFrame) -> DataFrame:
    """``read_name, line``: each canonical row as one SAM text record.

    Missing values use the SAM placeholders (``*``, ``0``, ``255``), a mate on
    the read's own contig is written ``=``, and the read group becomes an
    ``RG:Z`` tag.
    """
    def text(c, placeholder):
        return F.coalesce(F.col(c).cast("string"), F.lit(placeholder))

    mate = (
        F.when(F.col("mate_contig").isNull(), F.lit("*"))
        .when(F.col("mate_contig") == F.col("contig"), F.lit("="))
        .otherwise(F.col("mate_contig"))
    )
    fields = [
        text("read_name", "*"),
        text("flag", "0"),
        text("contig", "*"),
        F.coalesce((F.col("start") + 1).cast("string"), F.lit("0")),
        text("mapq", "255"),
        text("cigar", "*"),
        mate,
        F.coalesce((F.col("mate_start") + 1).cast("string"), F.lit("0")),
        text("insert_size", "0"),
        text("sequence", "*"),
        text("qual", "*"),
    ]
    line = F.concat_ws("\t", *fields)
    line = F.when(F.col("read_group").isNotNull(), F.concat(line, F.lit("\tRG:Z:"), F.col("read_group"))).otherwise(line)
    return alignments.select("read_name", line.alias("line"))


# Problems reported by validate_alignments, in the order they are checked.
PROBLEMS = ("end_mismatch", "cigar_length", "qual_length", "beyond_contig", "mapped_without_position", "empty_read_group")


def validate_alignments(stored: DataFrame) -> DataFrame:
    """``read_name, contig, start, problem``: one row per stored record and contradiction found."""
    start, end, cigar, seq, qual = (F.col(c) for c in ("start", "end", "cigar", "sequence", "qual"))
    checks = [
        ("end_mismatch", start.isNotNull() & end.isNotNull() & cigar.isNotNull() & (end != start + reference_span(cigar))),
        ("cigar_length", cigar.isNotNull() & seq.isNotNull() & (query_length(cigar) != F.length(seq))),
        ("qual_length", qual.isNotNull() & seq.isNotNull() & (F.length(qual) != F.length(seq))),
        ("beyond_contig", end > F.col("contigLength")),
        ("mapped_without_position", F.col("readMapped") & start.isNull()),
        ("empty_read_group", F.col("recordGroupName") == F.lit("")),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return stored.select(
        F.col("readName").alias("read_name"),
        F.col("contigName").alias("contig"),
        "start",
        F.explode(problems).alias("problem"),
    )


def dedupe_records(alignments: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal to nulls) with ``copies``: how often each occurred.

    Grouping on every column hashes the whole row; partial aggregation folds
    repeats inside each task before the shuffle.
    """
    cols = alignments.columns
    return alignments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def mate_pair_consistency(alignments: DataFrame) -> DataFrame:
    """``read_name, status, consistent`` for primary paired reads, grouped by name.

    A name with exactly one distinct first-mate row and one distinct
    second-mate row is a ``pair``; ``consistent`` checks that each mate
    points at the other and that the template lengths cancel.
    """
    f = F.col("flag")
    # De-duplicate on the whole row (hashed on every column, repeats folded per
    # task), then group by name with partial aggregation: a name shared by a
    # large share of the rows, or a null name, never lands whole on one task.
    rows = alignments.where(
        FL.lacks_bits(f, FL.SECONDARY | FL.SUPPLEMENTARY) & FL.has_bits(f, FL.PAIRED)
    ).distinct()
    mate = F.struct("contig", "start", "mate_contig", "mate_start", "insert_size")
    first = FL.has_bits(f, FL.FIRST_OF_PAIR)
    second = FL.has_bits(f, FL.SECOND_OF_PAIR)
    per_name = rows.groupBy("read_name").agg(
        F.count(F.when(first, F.lit(1))).alias("n1"),
        F.count(F.when(second, F.lit(1))).alias("n2"),
        F.max(F.when(first, mate)).alias("a"),
        F.max(F.when(second, mate)).alias("b"),
    )
    complete = (F.col("n1") == 1) & (F.col("n2") == 1)
    a, b = F.col("a"), F.col("b")
    consistent = (
        a["mate_contig"].eqNullSafe(b["contig"])
        & a["mate_start"].eqNullSafe(b["start"])
        & b["mate_contig"].eqNullSafe(a["contig"])
        & b["mate_start"].eqNullSafe(a["start"])
        & F.coalesce((a["insert_size"] + b["insert_size"]) == 0, F.lit(False))
    )
    return per_name.select(
        "read_name",
        F.when(complete, F.lit("pair")).otherwise(F.lit("incomplete")).alias("status"),
        F.when(complete, consistent).alias("consistent"),
    )
