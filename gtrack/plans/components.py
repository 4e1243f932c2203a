"""Connected components of an edge table by alternating star contraction.

Every round points the larger neighbours of a vertex, then its smaller ones,
at the smallest vertex it knows (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). The edge count never grows and the number of
rounds grows with the logarithm of a component's diameter. A vertex with very
many edges is safe: minima combine before the shuffle, and adaptive execution
splits skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.plans.workspace import cut_lineage


def _larger_to_minimum(edges: DataFrame) -> DataFrame:
    minima = (
        edges.select(F.explode(F.array(
            F.struct(F.col("lo").alias("vertex"), F.col("lo").alias("near")),
            F.struct(F.col("hi").alias("vertex"), F.col("lo").alias("near")),
        )).alias("e")).groupBy(F.col("e.vertex").alias("lo")).agg(F.min("e.near").alias("least"))
    )
    return edges.join(minima, "lo").select(F.col("least").alias("lo"), "hi").distinct()


def _smaller_to_minimum(edges: DataFrame) -> DataFrame:
    minima = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    pointed = edges.join(minima, "hi").select("least", F.explode(F.array("lo", "hi")).alias("hi"))
    return pointed.where(F.col("least") != F.col("hi")).select(F.col("least").alias("lo"), "hi").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex reachable from each vertex of ``edges`` (``a, b``).

    Edges with a null end and loops are ignored, so a vertex without another
    edge is not listed. An empty edge table gives an empty result.
    """
    edges = cut_lineage(
        edges.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("lo") < F.col("hi"))).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = cut_lineage(_smaller_to_minimum(_larger_to_minimum(edges)))
    roots = edges.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).unionByName(roots)
