"""Running sums and running maxima along ordered lines, without one task per file.

A window ordered over a whole file runs in a single task. Here lines are cut
into blocks of ``block_size`` consecutive line numbers: each block is
summarized to one row, the summaries (a table with one row per block) are
scanned per file, and each block then scans only its own lines, starting
from its summary's carried value. No task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def blocked_scan(df: DataFrame, group: str | list[str], order: str, sums: dict[str, Column] | None = None,
                 maxes: dict[str, Column] | None = None, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add exclusive running sums and inclusive running maxima per ``group`` in ``order``.

    For each name in ``sums``, ``<name>_before`` is the sum of the value over
    the group's earlier rows. For each name in ``maxes``, ``<name>_upto`` is
    the largest value over rows up to and including this one. ``order`` must
    be an integer column with no repeats inside a group.
    """
    group = [group] if isinstance(group, str) else group
    sums = sums or {}
    maxes = maxes or {}
    base = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    for name, value in {**sums, **maxes}.items():
        base = base.withColumn(f"_v_{name}", value)

    aggs = [F.sum(f"_v_{n}").alias(f"_bs_{n}") for n in sums] + [F.max(f"_v_{n}").alias(f"_bm_{n}") for n in maxes]
    blocks = base.groupBy(*group, "_blk").agg(*aggs)
    # One row per block: the carry window is bounded by lines / block_size per file.
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *group, "_blk",
        *[F.coalesce(F.sum(f"_bs_{n}").over(earlier), F.lit(0)).alias(f"_cs_{n}") for n in sums],
        *[F.max(f"_bm_{n}").over(earlier).alias(f"_cm_{n}") for n in maxes],
    )
    joined = base.join(carried, [*group, "_blk"], "left")
    in_block_before = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    in_block_upto = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for n in sums:
        out = out.withColumn(
            f"{n}_before",
            F.col(f"_cs_{n}") + F.coalesce(F.sum(f"_v_{n}").over(in_block_before), F.lit(0)),
        )
    for n in maxes:
        out = out.withColumn(f"{n}_upto", F.greatest(F.col(f"_cm_{n}"), F.max(f"_v_{n}").over(in_block_upto)))
    drop = ["_blk"] + [f"_v_{n}" for n in {**sums, **maxes}] + [f"_cs_{n}" for n in sums] + [f"_cm_{n}" for n in maxes]
    return out.drop(*drop)
