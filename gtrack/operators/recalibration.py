"""Empirical base-quality recalibration tables.

For every aligned base of a counted read (mapped, primary, not a duplicate,
mapping quality above 0) the read base is compared with the reference base
at its position; bases at known variant sites and ``N`` bases are skipped.
Mismatch rates grouped by read group and reported quality give the
empirical quality, ``-10 log10((mismatches + 1) / (observations + 2))``.

Reads meet the reference at block level: each aligned CIGAR block is joined
to the fragments it overlaps (binned overlap join), in which ``N`` stands at
the masked positions. Bases are compared in batches inside the task; only
the small (read group, quality) table shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gtrack.functions.cigar import operations
from gtrack.operators.coverage import counted_reads
from gtrack.operators.intervals import overlap_join

#: Aligned segments compared at once.
_SEGMENTS = 2_000


def _mask(sequences: pd.Series, offsets: pd.Series) -> pd.Series:
    """Sequences with ``N`` at the given offsets."""
    masked = []
    for sequence, at in zip(sequences, offsets):
        if at is not None and len(at):
            bases = np.array(list(sequence))
            bases[np.asarray(at, np.int64)] = "N"
            sequence = "".join(bases.tolist())
        masked.append(sequence)
    return pd.Series(masked, dtype=object)


def masked_fragments(fragments: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct fragments as ``f_contig, f_start, f_end, f_seq``, with ``N`` at every position that a variant site covers."""
    frags = fragments.dropDuplicates(["contig", "start"]).select(
        F.col("contig").alias("f_contig"), F.col("start").alias("f_start"), F.col("end").alias("f_end"),
        F.col("sequence").alias("f_seq"),
    )
    sites = variants.where(F.col("end") > F.col("start")).select(
        F.col("contig").alias("v_contig"), F.col("start").alias("v_start"), F.col("end").alias("v_end")
    ).distinct()
    hits = overlap_join(
        sites, frags.select("f_contig", "f_start", "f_end"),
        query_cols=("v_contig", "v_start", "v_end"), feature_cols=("f_contig", "f_start", "f_end"),
    )
    offsets = hits.select(
        "f_contig", "f_start",
        F.explode(F.sequence(F.greatest("v_start", "f_start"), F.least("v_end", "f_end") - 1)).alias("p"),
    ).groupBy("f_contig", "f_start").agg(F.collect_set(F.col("p") - F.col("f_start")).alias("_masked"))
    return frags.join(offsets, ["f_contig", "f_start"], "left").select(
        "f_contig", "f_start", "f_end", pandas_udf(_mask, "string")("f_seq", "_masked").alias("f_seq")
    )


def _codes(texts: pa.Array) -> np.ndarray:
    """Code points of all texts in a row, with a-z in upper case."""
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 97) & (codes <= 122), codes - 32, codes)


def _count_bases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Observations and mismatches of each read group and quality in a batch of aligned segments."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SEGMENTS):
            part = batch.slice(start, _SEGMENTS)
            groups = part.column("read_group").dictionary_encode(null_encoding="encode")
            lengths = pc.utf8_length(part.column("rb")).to_numpy()
            read, reference = _codes(part.column("rb")), _codes(part.column("fb"))
            quality = np.frombuffer("".join(part.column("qb").to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            known = (read != ord("N")) & (reference != ord("N"))
            keys = (np.repeat(groups.indices.to_numpy().astype(np.int64), lengths) << 32 | quality)[known]
            found, key = np.unique(keys, return_inverse=True)
            wrong = np.bincount(key, (read != reference)[known], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                groups.dictionary.take(pa.array(found >> 32)), pa.array((found & 0xFFFFFFFF) - 33),
                pa.array(np.bincount(key, minlength=len(found)).astype(np.int64)), pa.array(wrong),
            ], ["read_group", "reported_quality", "observations", "mismatches"])


def base_quality_table(alignments: DataFrame, fragments: DataFrame, variants: DataFrame) -> DataFrame:
    """``read_group, reported_quality, observations, mismatches, empirical_quality, quality_shift``."""
    reads = counted_reads(alignments).where(
        F.col("cigar").isNotNull() & F.col("sequence").isNotNull() & F.col("qual").isNotNull()
        & (F.col("mapq") > 0) & (F.length("qual") == F.length("sequence"))
    )
    blocks = reads.select(
        "read_group", "contig", "start", "sequence", "qual", F.explode(operations("cigar")).alias("o")
    ).where(F.col("o")["op"].isin("M", "=", "X")).select(
        "read_group", F.col("contig").alias("b_contig"),
        (F.col("start") + F.col("o")["ref_off"]).alias("b_start"),
        (F.col("start") + F.col("o")["ref_off"] + F.col("o")["n"]).alias("b_end"),
        # Each block keeps its own bases only.
        F.substring("sequence", (F.col("o")["read_off"] + 1).cast("int"), F.col("o")["n"].cast("int")).alias("sequence"),
        F.substring("qual", (F.col("o")["read_off"] + 1).cast("int"), F.col("o")["n"].cast("int")).alias("qual"),
    )
    pairs = overlap_join(
        blocks, masked_fragments(fragments, variants),
        query_cols=("b_contig", "b_start", "b_end"), feature_cols=("f_contig", "f_start", "f_end"),
    )
    lo = F.greatest("b_start", "f_start")
    read_at = (lo - F.col("b_start") + 1).cast("int")
    # A CIGAR may name more bases than the read or the fragment holds; only those in both count.
    n = F.least(
        F.least("b_end", "f_end") - lo, F.length("sequence") - read_at + 1, F.length("f_seq") - (lo - F.col("f_start"))
    ).cast("int")
    segments = pairs.where(n > 0).select(
        "read_group", F.substring("sequence", read_at, n).alias("rb"), F.substring("qual", read_at, n).alias("qb"),
        F.substring("f_seq", (lo - F.col("f_start") + 1).cast("int"), n).alias("fb"),
    )
    counted = segments.mapInArrow(_count_bases, "read_group string, reported_quality long, observations long, mismatches long")
    table = counted.groupBy("read_group", "reported_quality").agg(
        F.sum("observations").alias("observations"), F.sum("mismatches").alias("mismatches")
    )
    empirical = -10.0 * F.log10((F.col("mismatches") + 1) / (F.col("observations") + 2))
    return table.select(
        "read_group", F.col("reported_quality").cast("int"), "observations", "mismatches",
        empirical.alias("empirical_quality"),
        (empirical - F.col("reported_quality")).alias("quality_shift"),
    )
