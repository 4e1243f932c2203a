"""Half-open interval predicates shared by every region query.

Coordinates are zero-based and intervals half-open, ``[start, end)``. A row
overlaps ``contig:[s, e)`` when its contig is exactly ``contig``, its start is
below ``e`` and its end is above ``s``. Null coordinates never match, and a
zero-width region ``[s, s)`` matches rows strictly spanning ``s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_region(contig: str, start: int, end: int) -> None:
    """Reject a region whose bounds are reversed or missing."""
    if contig is None or start is None or end is None:
        raise ValueError("a region needs a contig, a start and an end")
    if start > end:
        raise ValueError(f"region start {start} is after its end {end}")


def overlaps(contig: str, start: int, end: int, prefix: str = "") -> Column:
    """Predicate for rows overlapping one region; pushed down to Parquet scans."""
    check_region(contig, start, end)
    return (
        (F.col(prefix + "contig") == F.lit(contig))
        & (F.col(prefix + "start") < F.lit(end))
        & (F.col(prefix + "end") > F.lit(start))
    )
