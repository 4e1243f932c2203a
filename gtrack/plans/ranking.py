"""Distributed row numbering in a total order.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned and sorted by Spark's distributed
sort instead; each partition then numbers its rows locally, and an offset per
partition (a table with one row per partition, so its size is bounded by the
partition count) turns local numbers into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.workspace import cut_lineage


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... in the order given by ``order``.

    Rows that tie on every ordering column take consecutive ranks in some
    order. The sorted, locally numbered rows are checkpointed once so that the
    partition counts and the row numbers come from the same materialization.
    """
    indexed = (
        df.orderBy(*order)
        .withColumn("_rank_pid", F.spark_partition_id())
        .withColumn("_rank_mid", F.monotonically_increasing_id())
    )
    indexed = cut_lineage(indexed)
    per_partition = indexed.groupBy("_rank_pid").agg(
        F.count(F.lit(1)).alias("_rank_n"), F.min("_rank_mid").alias("_rank_first")
    )
    # One row per partition: a single small window is fine here.
    before = Window.orderBy("_rank_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_rank_pid",
        "_rank_first",
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"),
    )
    ranked = indexed.join(F.broadcast(offsets), "_rank_pid")
    rank = F.col("_rank_offset") + (F.col("_rank_mid") - F.col("_rank_first")) + F.lit(1)
    return ranked.withColumn(name, rank.cast("long")).drop("_rank_pid", "_rank_mid", "_rank_first", "_rank_offset")
