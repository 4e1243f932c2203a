"""Read coverage: binned depth and merged coverage islands.

Binned depth explodes each read over the fixed bins it touches and sums the
covered bases per bin with partial aggregation. Islands need reads in
position order: reads are range-partitioned on ``(contig, start)``, so even
a contig holding a large share of the reads spreads over many tasks, and
each task merges its sorted run in Arrow batches. Only the first and last
island of each task and contig can continue across tasks; those few rows
(bounded by twice the number of task-contig pairs) are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gtrack.functions import flags as FL
from gtrack.plans.workspace import cut_lineage


def counted_reads(alignments: DataFrame) -> DataFrame:
    """Mapped, primary, non-duplicate reads with coordinates."""
    return alignments.where(
        FL.lacks_bits("flag", FL.COUNTED_READ_EXCLUDE) & F.col("start").isNotNull() & F.col("end").isNotNull()
        & F.col("contig").isNotNull()
    )


def coverage_bins(alignments: DataFrame, dictionary: DataFrame, bin_size: int = 1000) -> DataFrame:
    """``contig, bin, bin_start, bin_end, covered_bases, mean_depth`` for every bin of every contig.

    Bins cover ``[b*B, min(contig_length, (b+1)*B))``; empty bins are kept.
    A read covers its whole span, clipped to the contig.
    """
    B = bin_size
    lengths = dictionary.select("contig", "contig_length").where(F.col("contig_length") > 0)
    reads = (
        counted_reads(alignments)
        .where(F.col("end") > F.col("start"))
        .select("contig", "start", "end")
        .join(lengths, "contig")
        .where(F.col("start") < F.col("contig_length"))
    )
    last = F.least(F.col("end"), F.col("contig_length")) - F.lit(1)
    exploded = reads.select(
        "contig", "start", "end", "contig_length",
        F.explode(F.sequence(F.floor(F.col("start") / B), F.floor(last / B))).alias("bin"),
    )
    bin_start = F.col("bin") * B
    bin_end = F.least(F.col("contig_length"), (F.col("bin") + 1) * B)
    covered = exploded.select(
        "contig", F.col("bin").cast("int").alias("bin"),
        (F.least(F.col("end"), bin_end) - F.greatest(F.col("start"), bin_start)).alias("covered"),
    ).groupBy("contig", "bin").agg(F.sum("covered").cast("long").alias("covered_bases"))
    n_bins = F.ceil(F.col("contig_length") / F.lit(B)).cast("int")
    bins = lengths.select(
        "contig", "contig_length", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin")
    ).select(
        "contig", F.col("bin").cast("int").alias("bin"),
        (F.col("bin").cast("long") * B).alias("bin_start"),
        F.least(F.col("contig_length"), (F.col("bin").cast("long") + 1) * B).alias("bin_end"),
    )
    out = bins.join(covered, ["contig", "bin"], "left").withColumn(
        "covered_bases", F.coalesce(F.col("covered_bases"), F.lit(0)).cast("long")
    )
    return out.select(
        "contig", "bin", "bin_start", "bin_end", "covered_bases",
        (F.col("covered_bases") / (F.col("bin_end") - F.col("bin_start"))).alias("mean_depth"),
    )


_PARTIAL = T.StructType(
    [
        T.StructField("contig", T.StringType()),
        T.StructField("island_start", T.LongType()),
        T.StructField("island_end", T.LongType()),
        T.StructField("reads", T.LongType()),
        T.StructField("cont", T.BooleanType()),
        T.StructField("edge", T.BooleanType()),
        T.StructField("pid", T.IntegerType()),
    ]
)


def _merge_partition(batches):
    """Merge one task's reads, sorted by (contig, start), into islands.

    ``carry`` on each row is the largest end of the same contig in earlier
    tasks, so a read starting at or before it continues an island opened
    there (``cont``). ``edge`` marks the first and last island of each contig
    in this task; every other island is final.
    """
    state = None  # open island: contig, start, end, reads, cont, first_of_contig
    seen = set()
    pid = None
    for pdf in batches:
        if pdf.empty:
            continue
        pid = int(pdf["pid"].iloc[0])
        contig = pdf["contig"].to_numpy(dtype=object)
        s = pdf["start"].to_numpy(dtype=np.int64)
        e = pdf["end"].to_numpy(dtype=np.int64)
        carry = pdf["carry"].to_numpy(dtype=np.float64)
        w = np.ones(len(s), dtype=np.int64)
        cont0 = np.zeros(len(s), dtype=bool)
        first0 = np.zeros(len(s), dtype=bool)
        if state is not None:
            contig = np.concatenate([[state[0]], contig])
            s = np.concatenate([[state[1]], s])
            e = np.concatenate([[state[2]], e])
            carry = np.concatenate([[np.nan], carry])
            w = np.concatenate([[state[3]], w])
            cont0 = np.concatenate([[state[4]], cont0])
            first0 = np.concatenate([[state[5]], first0])
        n = len(s)
        new_contig = np.ones(n, dtype=bool)
        new_contig[1:] = contig[1:] != contig[:-1]
        if state is not None:
            new_contig[0] = False
        seg = np.cumsum(new_contig)
        frame = pd.DataFrame({"seg": seg, "e": e})
        prev = frame.groupby("seg")["e"].cummax().groupby(frame["seg"]).shift(1).to_numpy(dtype=np.float64)
        # Value carried into the first row of each contig run.
        base = np.where(new_contig, carry, np.nan)
        base_seg = pd.Series(base).groupby(seg).transform("max").to_numpy(dtype=np.float64)
        prev_max = np.fmax(prev, base_seg)
        breaks = ~(s <= prev_max)  # NaN compares false: nothing before it
        if state is not None:
            breaks[0] = False  # the carried row is the open island itself
        first_of_contig = new_contig.copy()
        for i in np.flatnonzero(new_contig):
            first_of_contig[i] = contig[i] not in seen
            seen.add(contig[i])
        starts_island = breaks | new_contig
        if state is not None:
            starts_island[0] = True
        island = np.cumsum(starts_island) - 1
        k = island[-1] + 1
        i_start = np.zeros(k, dtype=np.int64)
        first_idx = np.flatnonzero(starts_island)
        i_start[:] = s[first_idx]
        i_end = np.full(k, np.iinfo(np.int64).min, dtype=np.int64)
        np.maximum.at(i_end, island, e)
        i_reads = np.bincount(island, weights=w, minlength=k).astype(np.int64)
        i_contig = contig[first_idx]
        # An island continues earlier tasks when its first row did not break.
        i_cont = np.where(cont0[first_idx], True, new_contig[first_idx] & ~breaks[first_idx])
        if state is not None:
            i_cont[0] = state[4]
        i_first = np.where(first0[first_idx] | (first_of_contig[first_idx] & new_contig[first_idx]), True, False)
        if state is not None:
            i_first[0] = state[5]
        i_last = np.zeros(k, dtype=bool)
        i_last[:-1] = i_contig[1:] != i_contig[:-1]
        out = pd.DataFrame(
            {
                "contig": i_contig[:-1], "island_start": i_start[:-1], "island_end": i_end[:-1],
                "reads": i_reads[:-1], "cont": i_cont[:-1], "edge": (i_first | i_last)[:-1],
                "pid": np.full(k - 1, pid, dtype=np.int32),
            }
        )
        if len(out):
            yield out
        state = (i_contig[-1], int(i_start[-1]), int(i_end[-1]), int(i_reads[-1]), bool(i_cont[-1]), bool(i_first[-1]))
    if state is not None:
        yield pd.DataFrame(
            {
                "contig": [state[0]], "island_start": [state[1]], "island_end": [state[2]], "reads": [state[3]],
                "cont": [state[4]], "edge": [True], "pid": np.array([pid], dtype=np.int32),
            }
        )


def coverage_islands(alignments: DataFrame, partitions: int | None = None) -> DataFrame:
    """``contig, island_start, island_end, reads``: maximal covered intervals of counted reads.

    Touching intervals (one's end equal to the other's start) join one island.
    """
    return _merged_intervals(counted_reads(alignments), partitions)


def coverage_islands_by_sample(stored: DataFrame, partitions: int | None = None) -> DataFrame:
    """``sample, contig, island_start, island_end, reads``: each sample's own coverage islands.

    Takes the stored alignment track, which names each read's sample; reads
    without one form a sample of their own.
    """
    sample = F.col("recordGroupSample").alias("sample")
    reads = counted_reads(stored.select(sample, F.col("contigName").alias("contig"), "start", "end", FL.pack_flags_expr().alias("flag")))
    # Islands are merged along one text key, here both names in JSON.
    islands = _merged_intervals(reads.withColumn("contig", F.to_json(F.struct("sample", "contig"))), partitions)
    names = F.from_json("contig", "sample string, contig string")
    return islands.select(names.alias("_names"), "island_start", "island_end", "reads").select("_names.*", "island_start", "island_end", "reads")


def _merged_intervals(rows: DataFrame, partitions: int | None) -> DataFrame:
    """Maximal intervals covered by ``rows``, for each ``contig``, with the number of rows inside."""
    reads = rows.where(F.col("end") > F.col("start")).select("contig", "start", "end")
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        reads.repartitionByRange(n, "contig", "start")
        .sortWithinPartitions("contig", "start")
        .withColumn("pid", F.spark_partition_id())
    )
    # Freeze the partitioning so per-task summaries and the merge see the same rows.
    ordered = cut_lineage(ordered)
    per_task = ordered.groupBy("pid", "contig").agg(F.max("end").alias("task_end"))
    earlier = Window.partitionBy("contig").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_task.select("pid", "contig", F.max("task_end").over(earlier).cast("double").alias("carry"))
    # Only a task's first contig can go on from earlier tasks: at most one row per task, and a broadcast keeps row order.
    carry = carry.where(F.col("carry").isNotNull())
    with_carry = ordered.join(F.broadcast(carry), ["pid", "contig"], "left").select(
        "contig", "start", "end", "carry", "pid"
    )
    partial = with_carry.mapInPandas(_merge_partition, _PARTIAL)
    partial = cut_lineage(partial)
    final = partial.where(~F.col("edge")).select("contig", "island_start", "island_end", "reads")
    edges = partial.where(F.col("edge"))
    order = Window.partitionBy("contig").orderBy("island_start", "pid").rowsBetween(Window.unboundedPreceding, 0)
    grouped = edges.withColumn("gid", F.sum(F.when(F.col("cont"), 0).otherwise(1)).over(order))
    merged = grouped.groupBy("contig", "gid").agg(
        F.min("island_start").alias("island_start"),
        F.max("island_end").alias("island_end"),
        F.sum("reads").cast("long").alias("reads"),
    ).drop("gid")
    return final.unionByName(merged)
