"""Marking duplicate fragments by where their reads end.

Rows with one name and sample form a template. The places where its reads
would begin without clipping tell copies of one fragment apart from others. A
template's set of places becomes a hash of fixed size, so copies meet by a
plain aggregation that first combines within tasks, also where very many
fragments begin at one place.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtrack.functions import flags as FL
from gtrack.functions.quality import PHRED_OFFSET
from gtrack.plans.workspace import written_table

#: Lowest quality that counts for a template's score.
LEAST_QUALITY = 15
#: Parts that the templates at one place are dealt into when they meet the result for it.
_PARTS = 16


@functools.cache
def _score_udf(least: int):
    def score(quals: pd.Series) -> pd.Series:
        texts = quals.fillna("").tolist()
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) - PHRED_OFFSET
        sums = np.concatenate(([0], np.cumsum(np.where(codes >= least, codes, 0))))
        ends = np.cumsum([0] + [len(text) for text in texts])
        return pd.Series(sums[ends[1:]] - sums[ends[:-1]])

    return F.pandas_udf(score, "long")


def _clipped(cigar: str, pattern: str) -> Column:
    """Bases cut from one side of a read."""
    lengths = F.regexp_extract_all(F.regexp_extract(cigar, pattern, 0), F.lit("[0-9]+"), 0)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n.cast("long"))


def _templates(reads: DataFrame, least_quality: int) -> tuple[DataFrame, DataFrame]:
    """``sample, name, end, score`` of each template's ends, and ``sample, name, ends, h0, h1, end, score`` of each template."""
    placed = reads.where(
        F.col("read_name").isNotNull() & FL.lacks_bits("flag", FL.UNMAPPED | FL.SECONDARY | FL.SUPPLEMENTARY)
        & F.col("contig").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull() & F.col("cigar").isNotNull()
    )
    reverse = FL.has_bits("flag", FL.REVERSE)
    place = F.when(reverse, F.col("end") + _clipped("cigar", "(?:[0-9]+[SH])+$")).otherwise(F.col("start") - _clipped("cigar", "^(?:[0-9]+[SH])+"))
    # Hashes skip nulls, so which columns are null is hashed, too.
    columns = [F.col(c) for c in reads.columns if c != "flag"] + [F.col("flag").bitwiseAND(F.lit(~FL.DUPLICATE))]
    rows = placed.select(
        "sample", F.col("read_name").alias("name"), F.struct("contig", reverse.alias("reverse"), place.alias("place")).alias("end"),
        F.xxhash64(*columns, *[F.isnull(c) for c in columns]).alias("_row"), _score_udf(least_quality)("qual").alias("score"),
    )
    distinct = rows.groupBy("sample", "name", "end", "_row").agg(F.first("score").alias("score"))
    ends = written_table(distinct.groupBy("sample", "name", "end").agg(F.sum("score").alias("score")), "template-ends")
    templates = ends.groupBy("sample", "name").agg(
        F.count(F.lit(1)).alias("ends"), F.bit_xor(F.xxhash64("end")).alias("h0"), F.bit_xor(F.xxhash64("end", F.lit("second"))).alias("h1"),
        F.min("end").alias("end"), F.sum("score").alias("score"),
    )
    return ends, written_table(templates, "templates")


def _meet(templates: DataFrame, results: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with one row of ``results`` for each key, which very many templates may share."""
    part = F.pmod(F.xxhash64("name"), F.lit(_PARTS))
    dealt = results.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long"))))
    return templates.withColumn("_part", part).join(dealt, [*keys, "_part"]).drop("_part")


def duplicate_templates(reads: DataFrame, least_quality: int = LEAST_QUALITY) -> DataFrame:
    """Distinct ``sample, name`` of the templates that copy a better one."""
    ends, templates = _templates(reads, least_quality)
    keys = ["sample", "ends", "h0", "h1"]
    copies = templates.groupBy(*keys).agg(F.min(F.struct((-F.col("score")).alias("score"), "name")).alias("_best"), F.count(F.lit(1)).alias("_n"))
    worse = _meet(templates, copies.where(F.col("_n") > 1).drop("_n"), keys).where(F.col("name") != F.col("_best.name"))
    several = ends.join(templates.where(F.col("ends") > 1).select("sample", "name"), ["sample", "name"], "left_semi").select("sample", "end").distinct()
    partial = _meet(templates.where(F.col("ends") == 1), several, ["sample", "end"])
    return worse.select("sample", "name").unionByName(partial.select("sample", "name")).distinct()


def mark_duplicates(reads: DataFrame, least_quality: int = LEAST_QUALITY) -> DataFrame:
    """``reads`` (canonical alignment rows and their ``sample``) with the duplicate bit set anew.

    Templates of one sample whose mapped primary reads have the same set of
    unclipped ends are copies; the one with the highest sum of base qualities
    of ``least_quality`` or more stays unmarked, on a tie the one with the
    smaller name. A template with a single end is also a duplicate if one with
    several shares it. Every row of a duplicate gets the bit, every other row
    loses it, as do rows without a name. Equal rows count once. A null sample
    is one sample.
    """
    known = reads.withColumn("sample", F.concat(F.lit("="), "sample")).fillna("", ["sample"])
    duplicates = duplicate_templates(known, least_quality).select("sample", F.col("name").alias("read_name"), F.lit(FL.DUPLICATE).alias("_bit"))
    cleared = F.col("flag").bitwiseAND(F.lit(~FL.DUPLICATE))
    return known.join(duplicates, ["sample", "read_name"], "left").withColumn(
        "flag", cleared.bitwiseOR(F.coalesce("_bit", F.lit(0)))
    ).select(*[c for c in reads.columns if c != "sample"])
