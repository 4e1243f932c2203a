"""Removal of boilerplate lines that many sites carry.

A line counts as boilerplate when it stands in the documents of at least
``min_sites`` different sites. Its spread is estimated by one HyperLogLog
sketch of site names per line, merged by aggregation, so a line found in a
third of all documents costs no more than any other. Lines whose estimate lies
within the sketch's error of the threshold are counted exactly. The first
occurrence in the corpus stays, so no content is lost altogether.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtrack.plans.workspace import written_table

SKETCH_BITS = 12
LINE_KEY = ("_line_hash", "_line_length")
DOC_KEY = ("_doc_id", "_text_hash")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank, without the line itself: its key, place and site."""
    exploded = docs.select(
        F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_text_hash"),
        F.coalesce("source", F.lit("")).alias("_site"), F.posexplode(F.split("text", "\n")).alias("_at", "_line"),
    )
    return exploded.select(*DOC_KEY, "_site", "_at", F.trim("_line").alias("_line")).where(F.length("_line") > 0).select(
        *DOC_KEY, "_site", "_at", F.xxhash64("_line").alias("_line_hash"), F.length("_line").alias("_line_length")
    )


def boilerplate_lines(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """Keys of the lines that at least ``min_sites`` sites carry, with the place of their first occurrence."""
    lines = _lines(docs)
    spread = written_table(
        lines.groupBy(*LINE_KEY).agg(
            F.hll_sketch_agg("_site", SKETCH_BITS).alias("_sites"), F.min(F.struct(*DOC_KEY, "_at")).alias("_first")
        ).select(*LINE_KEY, "_first", F.hll_sketch_estimate("_sites").alias("_estimate"))
        .where(F.col("_estimate") >= min_sites - _margin(min_sites)),
        "line-spread",
    )
    near = F.col("_estimate") <= min_sites + _margin(min_sites)
    exact = (
        lines.join(spread.where(near).select(*LINE_KEY), list(LINE_KEY), "left_semi")
        .select(*LINE_KEY, "_site").distinct().groupBy(*LINE_KEY).count().where(F.col("count") >= min_sites)
    )
    confirmed = spread.where(near).join(exact, list(LINE_KEY), "left_semi")
    return spread.where(~near).unionByName(confirmed).select(*LINE_KEY, "_first")


def _margin(min_sites: int) -> int:
    """Four standard errors of the sketch, and one site at least."""
    return max(1, math.ceil(4 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites))


def _without(text: Column, places: Column) -> Column:
    """``text`` without its lines at the sorted ``places``: the runs between them, joined again."""
    lines = F.split(text, "\n")
    cuts = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(places) + 1),
        lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
    )
    return F.array_join(F.flatten(runs), "\n")


def remove_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """``docs`` (``doc_id, text, source`` and any other columns) without cross-site boilerplate, plus ``removed_lines``.

    Every row comes back, with a text that may be empty. Null and empty texts
    stay as they are. Rows without a source count as one site together. Lines
    are compared without the spaces around them; blank lines always stay. The
    occurrence in the smallest ``doc_id`` stays; where a row is repeated, in
    each of its copies. A column named ``removed_lines`` is replaced.
    """
    lines = _lines(docs)
    found = written_table(boilerplate_lines(docs, min_sites), "boilerplate")
    removed = (
        lines.join(found, list(LINE_KEY)).where(F.struct(*DOC_KEY, "_at") != F.col("_first"))
        .groupBy(*DOC_KEY).agg(F.array_sort(F.collect_set("_at")).alias("_places"))
    )
    removed = written_table(removed, "boilerplate-places")
    keyed = docs.drop("removed_lines").withColumn("_own_hash", F.xxhash64("text"))
    joined = keyed.join(
        removed, keyed["doc_id"].eqNullSafe(removed["_doc_id"]) & (keyed["_own_hash"] == removed["_text_hash"]), "left"
    )
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_places")))
    return joined.select(
        *[text.alias("text") if c == "text" else keyed[c] for c in keyed.columns if c != "_own_hash"],
        F.coalesce(F.size("_places"), F.lit(0)).cast("int").alias("removed_lines"),
    )
