"""Calling single-base variants of each sample from its reads.

Reads are put in order of position, so that those of one batch overlap. Each
batch counts the bases at every position it covers in one pass over arrays,
and only these counts, a row for each position rather than each base, are
summed across tasks and compared with the reference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.functions import flags as FL
from gtrack.functions.cigar import ALIGNED, CONSUMES_READ, CONSUMES_REFERENCE, query_length
from gtrack.functions.quality import PHRED_OFFSET

_BASES = "ACGT"
_PIECE = 1024
_UNUSED = FL.UNMAPPED | FL.SECONDARY | FL.QC_FAIL | FL.DUPLICATE | FL.SUPPLEMENTARY
_ITEM = re.compile(r"([0-9]+)([MIDNSHP=X])")
_CODES = np.full(256, -1, np.int8)
for _i, _base in enumerate(_BASES):
    _CODES[[ord(_base), ord(_base.lower())]] = _i


def _codes(texts: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(texts.to_pylist()).encode("latin-1", "replace"), np.uint8)


def _aligned_blocks(cigars: list[str], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read, reference position, place among the batch's bases and length of every aligned block."""
    blocks = []
    for read, (cigar, at, place) in enumerate(zip(cigars, starts.tolist(), (np.cumsum(lengths) - lengths).tolist())):
        for n, operation in _ITEM.findall(cigar):
            n = int(n)
            if operation in ALIGNED:
                blocks.append((read, at, place, n))
            at += n * (operation in CONSUMES_REFERENCE)
            place += n * (operation in CONSUMES_READ)
    return np.array(blocks, np.int64).reshape(-1, 4)


def _pileup(least_quality: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column("sequence")).to_numpy().astype(np.int64)
            bases = _CODES[_codes(batch.column("sequence"))]
            good = (_codes(batch.column("qual")).astype(np.int64) - PHRED_OFFSET >= least_quality) & (bases >= 0)
            read, at, place, n = _aligned_blocks(batch.column("cigar").to_pylist(), batch.column("start").to_numpy(), lengths).T
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            used = good[np.repeat(place, n) + within]
            read, at, base = np.repeat(read, n)[used], (np.repeat(at, n) + within)[used], bases[(np.repeat(place, n) + within)[used]]
            # Reads of one sample and contig have one number, so a position's bases sort together.
            groups = pa.StructArray.from_arrays([batch.column("sample"), batch.column("contig")], ["sample", "contig"])
            names = pc.binary_join_element_wise(*[pc.fill_null(c, "") for c in groups.flatten()], pc.if_else(pc.is_valid(batch.column("sample")), "1", "0"), "\n")
            group = names.dictionary_encode().indices.to_numpy().astype(np.int64)[read]
            order = np.lexsort((at, group))
            read, at, base, group = read[order], at[order], base[order], group[order]
            first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (group[1:] != group[:-1])))[:len(at)])
            counts = [np.add.reduceat(base == i, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64) for i in range(len(_BASES))]
            whose = pa.array(read[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("sample").take(whose), batch.column("contig").take(whose), pa.array(at[first]), *map(pa.array, counts)],
                ["sample", "contig", "start", *_BASES],
            )

    return count


def base_counts(reads: DataFrame, least_mapq: int = 20, least_quality: int = 20) -> DataFrame:
    """``sample, contig, start, A, C, G, T``: how often reads show each base at every covered position.

    ``reads`` are distinct canonical alignment rows with their ``sample``.
    Duplicates, secondary and failed reads don't count, nor do those whose
    sequence, qualities and CIGAR differ in length.
    """
    size = F.length("sequence")
    usable = reads.where(
        FL.lacks_bits("flag", _UNUSED) & (F.col("mapq") >= least_mapq) & F.col("contig").isNotNull() & F.col("start").isNotNull()
        & (size == F.length("qual")) & (size == query_length("cigar"))
    ).select("sample", "contig", "start", "cigar", "sequence", "qual")
    ordered = usable.repartitionByRange("contig", "start", F.xxhash64("sequence", "qual")).sortWithinPartitions("contig", "start")
    counted = ordered.mapInArrow(_pileup(least_quality), "sample string, contig string, start long, A long, C long, G long, T long")
    return counted.groupBy("sample", "contig", "start").agg(*[F.sum(base).alias(base) for base in _BASES])


def call_variants(
    reads: DataFrame, fragments: DataFrame, least_mapq: int = 20, least_quality: int = 20,
    min_depth: int = 4, min_reads: int = 2, min_percent: int = 20,
) -> DataFrame:
    """``sample, contig, start, end, ref_allele, alt_allele, depth, alt_reads``: bases that differ from the reference.

    A call needs ``min_depth`` counted bases at its position, and
    ``min_reads`` and ``min_percent`` percent of them with its allele.
    Positions where the reference has no clear base give no calls. A null
    sample is a sample of its own.
    """
    depth = sum((F.col(base) for base in _BASES[1:]), F.col(_BASES[0]))
    enough = lambda n: (n >= min_reads) & (100 * n >= min_percent * F.col("depth"))
    alleles = F.filter(F.array(*[F.struct(F.lit(b).alias("base"), F.col(b).alias("n")) for b in _BASES]), lambda x: enough(x["n"]))
    likely = base_counts(reads, least_mapq, least_quality).withColumn("depth", depth).where(F.col("depth") >= min_depth).select(
        "sample", "contig", "start", "depth", alleles.alias("_shown"), F.floor(F.col("start") / _PIECE).alias("_piece"),
    ).where(F.size("_shown") > 0)
    copies = fragments.dropDuplicates(["contig", "start"]).where(F.length("sequence") > 0)
    pieces = copies.select(
        "contig", F.col("start").alias("_from"), "end", "sequence",
        F.explode(F.sequence(F.floor(F.col("start") / _PIECE), F.floor((F.col("end") - 1) / _PIECE))).alias("_piece"),
    )
    first, last = F.greatest("_from", F.col("_piece") * _PIECE), F.least("end", (F.col("_piece") + 1) * _PIECE)
    pieces = pieces.select("contig", "_piece", first.alias("_first"), F.upper(
        F.substr("sequence", (first - F.col("_from") + 1).cast("int"), (last - first).cast("int"))
    ).alias("_text"))
    at = F.col("start") - F.col("_first")
    compared = likely.join(pieces, ["contig", "_piece"]).where((at >= 0) & (at < F.length("_text"))).withColumn(
        "ref_allele", F.substr("_text", (at + 1).cast("int"), F.lit(1))
    ).where(F.col("ref_allele").isin(*_BASES))
    called = compared.select("sample", "contig", "start", "ref_allele", "depth", F.explode("_shown").alias("_alt")).where(F.col("_alt.base") != F.col("ref_allele"))
    return called.select(
        "sample", "contig", "start", (F.col("start") + 1).alias("end"), "ref_allele", F.col("_alt.base").alias("alt_allele"),
        "depth", F.col("_alt.n").alias("alt_reads"),
    )
