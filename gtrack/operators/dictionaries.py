"""Sequence and read-group dictionaries of an alignment track, and the SAM header built from them.

A dictionary has one row per contig or read group, so its size is bounded by
the reference and the sequencing runs, not by the number of reads. Building
one still scans the name columns of the whole track; callers answering many
queries should build it once and pass it along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_dictionary(alignments: DataFrame) -> DataFrame:
    """``contig, contig_length, ref_index``: every contig named by a read or its mate.

    ``alignments`` needs ``contig``, ``contig_length`` and ``mate_contig``;
    an optional ``mate_contig_length`` column contributes mate lengths.
    ``ref_index`` numbers names from 0 in ascending byte order.
    """
    mate_length = (
        F.col("mate_contig_length") if "mate_contig_length" in alignments.columns else F.lit(None).cast("long")
    )
    names = alignments.select(
        F.explode(
            F.array(
                F.struct(F.col("contig").alias("name"), F.col("contig_length").cast("long").alias("length")),
                F.struct(F.col("mate_contig").alias("name"), mate_length.cast("long").alias("length")),
            )
        ).alias("e")
    ).select("e.name", "e.length")
    per_contig = (
        names.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("length").alias("contig_length"))
    )
    # One row per contig: the numbering window is bounded by the dictionary size.
    order = Window.orderBy("name")
    return per_contig.select(
        F.col("name").alias("contig"),
        "contig_length",
        (F.row_number().over(order) - 1).cast("int").alias("ref_index"),
    )


def stored_alignment_names(stored: DataFrame) -> DataFrame:
    """Name and length columns of a stored alignment track, in dictionary form."""
    return stored.select(
        F.col("contigName").alias("contig"),
        F.col("contigLength").alias("contig_length"),
        F.col("mateContigName").alias("mate_contig"),
        F.col("mateContigLength").alias("mate_contig_length"),
    )


def read_group_dictionary(read_groups: DataFrame) -> DataFrame:
    """``read_group, sample, reads`` over rows with ``read_group`` and ``sample`` columns.

    Empty and null group names are left out. ``sample`` is the group's sample
    when its rows name exactly one, else null.
    """
    rows = read_groups.where(F.col("read_group").isNotNull() & (F.col("read_group") != ""))
    return rows.groupBy("read_group").agg(
        F.when(F.min("sample") == F.max("sample"), F.max("sample")).alias("sample"),
        F.count(F.lit(1)).alias("reads"),
    )


def stored_read_groups(stored: DataFrame) -> DataFrame:
    return stored.select(F.col("recordGroupName").alias("read_group"), F.col("recordGroupSample").alias("sample"))


def alignment_header(dictionary: DataFrame, read_groups: DataFrame) -> DataFrame:
    """``line_no, line``: ``@SQ`` lines in index order, then ``@RG`` lines by group name."""
    sq = dictionary.select(
        F.lit(0).alias("section"),
        F.col("ref_index").cast("long").alias("idx"),
        F.lit("").alias("key"),
        F.concat(
            F.lit("@SQ\tSN:"), F.col("contig"), F.lit("\tLN:"), F.coalesce(F.col("contig_length").cast("string"), F.lit(""))
        ).alias("line"),
    )
    rg = read_groups.select(
        F.lit(1).alias("section"),
        F.lit(0).cast("long").alias("idx"),
        F.col("read_group").alias("key"),
        F.concat(
            F.lit("@RG\tID:"), F.col("read_group"),
            F.when(F.col("sample").isNotNull(), F.concat(F.lit("\tSM:"), F.col("sample"))).otherwise(F.lit("")),
        ).alias("line"),
    )
    # Header lines number one per contig or read group: a single small window.
    order = Window.orderBy("section", "idx", "key")
    return sq.unionByName(rg).select(
        F.row_number().over(order).cast("int").alias("line_no"), "line"
    )


def with_reference_indexes(alignments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``ref_index`` and ``mate_ref_index`` (-1 for a null or unknown name).

    The dictionary joins by name with no broadcast hint: adaptive execution
    measures it at run time and broadcasts it when it is under the broadcast
    threshold, and keeps a shuffle join (with skew splitting) otherwise.
    """
    own = dictionary.select(F.col("contig").alias("_d_contig"), F.col("ref_index").alias("_d_ref_index"))
    mate = dictionary.select(F.col("contig").alias("_m_contig"), F.col("ref_index").alias("_m_ref_index"))
    out = (
        alignments.join(own, alignments["contig"] == own["_d_contig"], "left")
        .join(mate, F.col("mate_contig") == mate["_m_contig"], "left")
        .withColumn("ref_index", F.coalesce(F.col("_d_ref_index"), F.lit(-1)).cast("int"))
        .withColumn("mate_ref_index", F.coalesce(F.col("_m_ref_index"), F.lit(-1)).cast("int"))
    )
    return out.drop("_d_contig", "_d_ref_index", "_m_contig", "_m_ref_index")
