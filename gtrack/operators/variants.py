"""Variant sites checked against reads and against the reference.

Allele support cuts the aligned bases of each read into short pieces and looks
the sites up in them, so its cost grows with the bases read, never with the
sites of a contig; read depth is counted without pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.functions.cigar import ALIGNED, operations
from gtrack.operators.coverage import counted_reads
from gtrack.operators.intervals import bins_of, overlap_counts, overlap_join


def variant_read_depth(variants: DataFrame, alignments: DataFrame) -> DataFrame:
    """``contig, start, end, alleles, reads`` per distinct site; sites without reads get 0."""
    sites = variants.groupBy("contig", "start", "end").agg(F.count_distinct("alt_allele").alias("alleles"))
    queries = sites.withColumnsRenamed({"start": "q_start", "end": "q_end"})
    depth = overlap_counts(queries, counted_reads(alignments), ["contig", "q_start", "q_end", "alleles"], ["contig"])
    return depth.select(
        "contig", F.col("q_start").alias("start"), F.col("q_end").alias("end"), "alleles", F.col("overlaps").alias("reads")
    )


_BASES = ["A", "C", "G", "T"]
#: Sites and aligned bases meet in bins this wide, so that a read is compared with few sites beyond its own.
_SITE_BIN = 128


def _aligned_pieces(reads: DataFrame) -> DataFrame:
    """``contig, bin, low, high, bases``: the aligned bases of every read, cut at the borders of the site bins."""
    blocks = reads.select("contig", "start", "end", "sequence", F.explode(operations("cigar")).alias("o")).where(
        F.lit(ALIGNED).contains(F.col("o.op"))
    ).select(
        "contig", "sequence", "o.read_off", (F.col("start") + F.col("o.ref_off")).alias("at"),
        F.least("end", F.col("start") + F.col("o.ref_off") + F.col("o.n")).alias("stop"),
    ).where(F.col("at") < F.col("stop"))
    low, high = F.greatest("at", F.col("bin") * _SITE_BIN), F.least("stop", (F.col("bin") + 1) * _SITE_BIN)
    return blocks.withColumn("bin", F.explode(bins_of(F.col("at"), F.col("stop"), _SITE_BIN))).select(
        "contig", "bin", low.alias("low"), high.alias("high"),
        F.upper(F.substring("sequence", (F.col("read_off") + low - F.col("at") + 1).cast("int"), (high - low).cast("int"))).alias("bases"),
    )


def variant_allele_support(variants: DataFrame, alignments: DataFrame) -> DataFrame:
    """Reads showing the reference, the alternate or another base at each single-base site.

    A read's base at a position is found by walking its CIGAR, once for each
    read; positions in a deletion or skipped region have no base and count as
    ``other_reads``.
    """
    snv = variants.where(F.col("ref_allele").isin(_BASES) & F.col("alt_allele").isin(_BASES)).select(
        "contig", "start", "ref_allele", "alt_allele"
    ).distinct()
    sites = snv.select("contig", "start").distinct()
    reads = counted_reads(alignments).where(F.col("cigar").isNotNull() & F.col("sequence").isNotNull())
    placed = sites.withColumn("bin", F.floor(F.col("start") / _SITE_BIN))
    base = F.substring("bases", (F.col("start") - F.col("low") + 1).cast("int"), F.lit(1))
    shown = _aligned_pieces(reads).join(placed, ["contig", "bin"]).where(
        (F.col("low") <= F.col("start")) & (F.col("start") < F.col("high"))
    ).select("contig", "start", base.alias("base")).groupBy("contig", "start").agg(
        *[F.count_if(F.col("base") == b).alias(b) for b in _BASES]
    )
    queries = sites.select("contig", F.col("start").alias("q_start"), (F.col("start") + 1).alias("q_end"))
    depth = overlap_counts(queries, reads.select("contig", "start", "end"), ["contig", "q_start", "q_end"], ["contig"]).select(
        "contig", F.col("q_start").alias("start"), "overlaps"
    )
    showing = lambda allele: F.coalesce(*[F.when(F.col(allele) == b, F.col(b)) for b in _BASES], F.lit(0))
    return snv.join(depth, ["contig", "start"], "left").join(shown, ["contig", "start"], "left").select(
        "contig", "start", "ref_allele", "alt_allele", showing("ref_allele").alias("ref_reads"), showing("alt_allele").alias("alt_reads"),
        F.coalesce("overlaps", F.lit(0)).alias("_all"),
    ).select(
        "contig", "start", "ref_allele", "alt_allele", "ref_reads", "alt_reads",
        (F.col("_all") - F.col("ref_reads") - F.col("alt_reads")).alias("other_reads"),
    )


def reference_text(keys: DataFrame, fragments: DataFrame) -> DataFrame:
    """Upper-cased reference bases of ``[start, start + n)`` for each ``contig, start, n`` key.

    Fragments are deduplicated by (contig, start); the pieces of every
    fragment overlapping an interval are joined in start order.
    """
    frags = fragments.dropDuplicates(["contig", "start"]).select(
        F.col("contig").alias("f_contig"), F.col("start").alias("f_start"), F.col("end").alias("f_end"),
        F.col("sequence").alias("f_seq"),
    )
    q = keys.select(
        F.col("contig").alias("q_contig"), F.col("start").alias("q_start"), F.col("n"),
        (F.col("start") + F.col("n")).alias("q_end"),
    )
    pairs = overlap_join(q, frags, feature_cols=("f_contig", "f_start", "f_end"))
    lo = F.greatest(F.col("q_start"), F.col("f_start"))
    hi = F.least(F.col("q_end"), F.col("f_end"))
    pieces = pairs.select(
        "q_contig", "q_start", "n", "f_start",
        F.substring("f_seq", (lo - F.col("f_start") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )
    return pieces.groupBy("q_contig", "q_start", "n").agg(
        F.sort_array(F.collect_list(F.struct("f_start", "piece"))).alias("_p")
    ).select(
        F.col("q_contig").alias("contig"), F.col("q_start").alias("start"), "n",
        F.upper(F.array_join(F.transform("_p", lambda p: p["piece"]), "")).alias("reference"),
    )


def variant_reference_check(variants: DataFrame, fragments: DataFrame) -> DataFrame:
    """``contig, start, ref_allele, alt_allele, reference, status`` for every non-symbolic allele row.

    ``status`` is unknown_contig, out_of_range (the allele passes the contig
    end), match or mismatch (upper-cased comparison with the reference).
    """
    rows = variants.where(F.col("alt_allele").isNull() | ~F.col("alt_allele").startswith("<")).withColumn(
        "n", F.length("ref_allele").cast("long")
    )
    lengths = fragments.groupBy("contig").agg(F.max("contig_length").alias("_len"))
    keys = rows.join(lengths, "contig").where(F.col("start") + F.col("n") <= F.col("_len")).select(
        "contig", "start", "n"
    ).distinct()
    text = reference_text(keys, fragments)
    checked = rows.join(lengths, "contig", "left").join(text, ["contig", "start", "n"], "left")
    status = (
        F.when(F.col("_len").isNull(), F.lit("unknown_contig"))
        .when(F.col("start") + F.col("n") > F.col("_len"), F.lit("out_of_range"))
        .when(F.upper("ref_allele") == F.coalesce(F.col("reference"), F.lit("")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return checked.select(
        "contig", "start", "ref_allele", "alt_allele",
        F.when(status.isin("match", "mismatch"), F.coalesce(F.col("reference"), F.lit(""))).alias("reference"),
        status.alias("status"),
    )
