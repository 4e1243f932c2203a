"""CIGAR strings as column expressions.

A CIGAR is a run of ``<length><op>`` items. The reference span of a read sums
the lengths of the operations that consume the reference (M, D, N, =, X); the
query length sums those that consume the read (M, I, S, =, X).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONSUMES_REFERENCE = "MDN=X"
CONSUMES_READ = "MIS=X"
ALIGNED = "M=X"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _summed(cigar: Column | str, ops: str) -> Column:
    """Sum of the lengths of the items whose operation is one of ``ops``."""
    pattern = "([0-9]+)[" + ops.replace("=", "\\=") + "]"
    lengths = F.regexp_extract_all(_col(cigar), F.lit(pattern), 1)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def reference_span(cigar: Column | str) -> Column:
    """Bases of reference covered by the alignment; null for a null CIGAR."""
    return F.when(_col(cigar).isNotNull(), _summed(cigar, CONSUMES_REFERENCE))


def query_length(cigar: Column | str) -> Column:
    """Read bases described by the CIGAR; null for a null CIGAR."""
    return F.when(_col(cigar).isNotNull(), _summed(cigar, CONSUMES_READ))


def operations(cigar: Column | str) -> Column:
    """Array of ``struct(n, op, ref_off, read_off)``, one per CIGAR item.

    ``ref_off`` and ``read_off`` are the reference and read offsets at which
    the item begins, counted from the alignment start and the first read base.
    """
    items = F.regexp_extract_all(_col(cigar), F.lit("([0-9]+[MIDNSHP=X])"), 1)
    parsed = F.transform(
        items,
        lambda x: F.struct(
            F.substring(x, 1, F.length(x) - 1).cast("long").alias("n"),
            F.substring(x, -1, 1).alias("op"),
        ),
    )
    init = F.struct(
        F.lit(0).cast("long").alias("ref"),
        F.lit(0).cast("long").alias("read"),
        F.array().cast("array<struct<n:bigint,op:string,ref_off:bigint,read_off:bigint>>").alias("out"),
    )

    def step(acc, x):
        n, op = x["n"], x["op"]
        item = F.struct(n.alias("n"), op.alias("op"), acc["ref"].alias("ref_off"), acc["read"].alias("read_off"))
        return F.struct(
            (acc["ref"] + F.when(F.lit(CONSUMES_REFERENCE).contains(op), n).otherwise(F.lit(0).cast("long"))).alias("ref"),
            (acc["read"] + F.when(F.lit(CONSUMES_READ).contains(op), n).otherwise(F.lit(0).cast("long"))).alias("read"),
            F.array_append(acc["out"], item).alias("out"),
        )

    return F.aggregate(parsed, init, step, lambda acc: acc["out"])
