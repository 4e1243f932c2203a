"""Scaffold links: contigs joined by read pairs whose mates map to different contigs.

Edge weights come from a distinct count of read names per contig pair (a
shuffle on the pair, with partial aggregation). Components come from star
contraction over the edge table, in rounds that grow with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.functions import flags as FL
from gtrack.plans.components import connected_components
from gtrack.plans.workspace import cut_lineage


def link_edges(alignments: DataFrame, min_links: int = 3) -> DataFrame:
    """``a, b, weight``: unordered contig pairs linked by at least ``min_links`` read names."""
    f = F.col("flag")
    links = alignments.where(
        FL.has_bits(f, FL.PAIRED)
        & FL.lacks_bits(f, FL.UNMAPPED | FL.MATE_UNMAPPED | FL.SECONDARY | FL.SUPPLEMENTARY)
        & F.col("contig").isNotNull() & F.col("mate_contig").isNotNull()
        & (F.col("contig") != F.col("mate_contig"))
    ).select(
        F.least("contig", "mate_contig").alias("a"), F.greatest("contig", "mate_contig").alias("b"), "read_name"
    )
    named = links.where(F.col("read_name").isNotNull()).distinct()
    return named.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")).where(F.col("weight") >= min_links)


def scaffold_link_components(alignments: DataFrame, min_links: int = 3) -> DataFrame:
    """``contig, component, links``: each linked contig, its component's smallest name and its edge count."""
    edges = cut_lineage(link_edges(alignments, min_links))
    degree = edges.select(F.explode(F.array("a", "b")).alias("contig")).groupBy("contig").agg(
        F.count(F.lit(1)).alias("links")
    )
    components = connected_components(edges)
    return degree.join(components, degree["contig"] == components["vertex"]).select(
        "contig", "component", F.col("links").cast("long")
    )
