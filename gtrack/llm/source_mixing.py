"""Mixing document sources to target weights.

Every source gets a word budget: its weight's share of the whole mix, at most
``max_epochs`` times its size. Whole passes over the source fill the budget as
far as they go. What is left is a subset-sum problem over the source's
histogram of document lengths, solved per source by taking documents of all
lengths in proportion, then a bounded-knapsack dynamic program over the last
few thousand words, or more where documents are long. The documents to take of each length are the ones
with the smallest seeded hashes, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.ranking import global_rank
from gtrack.plans.workspace import cut_lineage, written_table

WORD = r"[^\x20\x09-\x0D]+"
#: Words of budget handed to the dynamic program at least, whose table has two bits for each.
PROGRAM_WORDS = 8192
#: The program can also hold this many of a source's shortest documents, so that few long ones are combined freely.
_PROGRAM_DOCS = 16
#: A draw is a 64-bit hash; its top bits deal the documents of one length into blocks.
_BLOCK_BITS = 12


def _source_key():
    """Sorts as the source does, by code point, with a null source last."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumn("_source", _source_key()).withColumn("size", F.regexp_count("text", F.lit(WORD)).cast("long")).withColumn(
        "size", F.coalesce("size", F.lit(0))
    ).withColumn("_draw", F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Word budget of each source in ``sizes`` (``_source, source_size``).

    Weights repeat over the sources in order. A source whose share exceeds
    ``max_epochs`` times its size is held there, and the rest is dealt again
    by weight among the others. Each deal is one aggregation.
    """
    ranked = global_rank(sizes, ["_source"], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = written_table(ranked.select("_source", "source_size", weight.alias("_weight")), "source-sizes")
    cap = F.col("source_size") * max_epochs
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        before = level
        full = cap <= F.col("_weight") * level if level else F.lit(False)
        held, free = ranked.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if not free:
            level = math.inf
            break
        level = (total * share - (held or 0)) / free
    target = cap.cast("double") if math.isinf(level) else F.least(F.col("_weight") * level, cap.cast("double"))
    return ranked.select("_source", "source_size", target.alias("target"))


def _words(counts: dict[int, int]) -> int:
    return sum(size * n for size, n in counts.items())


def _in_proportion(counts: dict[int, int], words: int) -> dict[int, int]:
    """Documents of at most ``words`` words in all, with each length's share handed on to the next shorter one where it is no whole document."""
    total, due, taken = _words(counts), 0, {}
    for size in sorted(counts, reverse=True):
        due += size * counts[size] * words
        taken[size] = min(counts[size], due // (size * total))
        due -= taken[size] * size * total
    return taken


def _shortest(counts: dict[int, int], docs: int) -> int:
    """Words of the ``docs`` shortest documents."""
    words = 0
    for size in sorted(counts):
        words += size * min(docs, counts[size])
        docs -= min(docs, counts[size])
    return words


def fit_budget(counts: dict[int, int], budget: int, program_words: int = PROGRAM_WORDS) -> dict[int, int]:
    """How many documents of each length to take so that their words come as near ``budget`` as can be found.

    ``counts`` has the number of documents by length. Documents are taken in
    proportion first, so the choice follows the source's own mix of lengths,
    and an exact program settles the rest: ``program_words``, or more where
    the documents left are too long to fill that.
    """
    counts = {size: n for size, n in counts.items() if size > 0}
    total = _words(counts)
    if budget <= 0 or not total:
        return {}
    if budget >= total:
        return dict(counts)
    program_words = max(1, program_words, _shortest(counts, _PROGRAM_DOCS))
    while True:
        taken = _in_proportion(counts, max(0, budget - program_words))
        left, rest = {size: n - taken[size] for size, n in counts.items()}, budget - _words(taken)
        if program_words >= budget or _words({size: n for size, n in left.items() if size <= program_words}) >= rest:
            break
        program_words *= 2
    for size, n in _nearest_subset(left, rest).items():
        taken[size] += n
    return {size: n for size, n in taken.items() if n}


def _nearest_subset(counts: dict[int, int], budget: int) -> dict[int, int]:
    """The choice whose words come nearest to ``budget``, by dynamic programming over the sums that can be reached.

    Bit ``n`` of ``sums`` says whether some choice has ``n`` words. Counts are
    dealt in lots of 1, 2, 4, ..., so any number up to a count can be made.
    The documents that fill the budget in proportion come first, and the
    choice uses as few of the others as it can.
    """
    steps, sums, full = [], 1, (1 << (2 * budget + 1)) - 1
    first = _in_proportion(counts, min(budget, _words(counts)))
    for size, n in [*first.items(), *((size, counts[size] - first[size]) for size in sorted(counts))]:
        left, lot = min(n, 2 * budget // size), 1
        while left and not sums >> budget & 1:
            lot = min(lot, left)
            grown = sums | sums << size * lot & full
            if grown != sums:
                steps.append((size, lot, sums))
            sums = grown
            left, lot = left - lot, lot * 2
    below, above = (sums & (1 << (budget + 1)) - 1).bit_length() - 1, sums >> budget
    at = budget + (above & -above).bit_length() - 1 if above else below
    at = at if at - budget < budget - below else below
    chosen: dict[int, int] = {}
    for size, lot, before in reversed(steps):
        if not before >> at & 1:
            chosen[size] = chosen.get(size, 0) + lot
            at -= size * lot
    return chosen


def _fit_sources(histogram: DataFrame, program_words: int) -> DataFrame:
    """``_source, size, _extra``: documents of each length that one more, partial pass takes."""

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(part["size"].tolist(), part["n"].tolist()))
        taken = fit_budget(counts, int(part["_rest"].iloc[0]), program_words)
        return pd.DataFrame({"_source": part["_source"].iloc[0], "size": list(taken), "_extra": list(taken.values())})

    return histogram.groupBy("_source").applyInPandas(fit, "_source string, size long, _extra long")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2, seed: int = 17,
    program_words: int = PROGRAM_WORDS,
) -> DataFrame:
    """``docs`` (``doc_id, text, source`` and any other columns) with how often the mix takes each row.

    Adds ``size`` (words), ``source_size``, ``target`` (words the source should
    give), ``copies`` and ``taken`` (``size`` times ``copies``); columns of
    those names are replaced. Sources are weighed in code-point order, a null
    source last. ``share`` is the size of the mix relative to all documents.
    Null and empty texts have size 0. A source without words gets no copies.
    Rows equal in id and text are drawn together. An empty table gives an
    empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    measured = _measured(docs, seed)
    block = F.shiftright(F.col("_draw"), 64 - _BLOCK_BITS).alias("_block")
    draws = cut_lineage(measured.select("_source", "size", block, "_draw"))
    blocks = written_table(draws.groupBy("_source", "size", "_block").agg(F.count(F.lit(1)).alias("n")), "mix-blocks")
    histogram = blocks.groupBy("_source", "size").agg(F.sum("n").alias("n"))
    sizes = histogram.groupBy("_source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = written_table(
        source_targets(sizes, weights, share, max_epochs).withColumn("_passes", passes).withColumn(
            "_rest", F.round(F.col("target") - F.col("_passes") * F.col("source_size")).cast("long")
        ), "mix-targets",
    )
    extra = written_table(_fit_sources(histogram.join(targets, "_source").where(F.col("_rest") > 0), program_words), "mix-extra")
    # The last draw taken of each length: find its block from the counts, then its place inside the block.
    until = Window.partitionBy("_source", "size").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        blocks.join(extra, ["_source", "size"]).withColumn("_until", F.sum("n").over(until))
        .where((F.col("_until") >= F.col("_extra")) & (F.col("_until") - F.col("n") < F.col("_extra")))
        .select("_source", "size", "_block", (F.col("_extra") - F.col("_until") + F.col("n")).alias("_place"))
    )
    inside = Window.partitionBy("_source", "size", "_block").orderBy("_draw")
    last = (
        draws.join(edge, ["_source", "size", "_block"]).withColumn("_at", F.row_number().over(inside))
        .where(F.col("_at") == F.col("_place")).select("_source", "size", F.col("_draw").alias("_last"))
    )
    last = written_table(last, "mix-last")
    copies = F.col("_passes") + F.when(F.col("_draw") <= F.col("_last"), 1).otherwise(0)
    return (
        measured.join(targets, "_source").join(last, ["_source", "size"], "left")
        .select(*docs.columns, "size", "source_size", "target", copies.cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where(F.col("copies") > 0)
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)
