"""Exact top-k inner-product search by a three-phase uniform threshold.

A vector's components are cut into ``slices`` runs; a score is the sum of the
slices' partial scores. Queries and vectors meet in blocks, and for each query:

1. every block reports its best rows by partial score in each slice, with
   their exact scores; the k-th best of all reported scores is a safe cutoff,
   as the final k-th score can't be lower;
2. the cutoff goes out with the queries, and every block collects the entries
   with a partial score of at least the cutoff over the number of slices: an
   entry below that in all slices can't reach the cutoff;
3. the remaining partial scores of just those entries are resolved, and the
   block's best k that reach the cutoff go on to the final ranking.

Scores are sums of integers, so they are exact and don't depend on order
(Cao and Wang, "Efficient top-K query calculation in distributed networks", 2004).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.workspace import cut_lineage

SCALE = 256
SLICES = 2
VECTOR_BLOCK = 16384
QUERY_BLOCK = 1024
_ROWS_AT_ONCE = 128
_FOUND = "query_id long, vec_id long, score long"
_EXACT_IN_DOUBLE = float(2**53)
_LARGEST = 2**61


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: floor(scale * x) of every component; vectors with a null or non-finite one are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")
    )


def _matrices(queries: pd.Series, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as matrices of one width; shorter vectors end in zeros."""
    rows = [*queries, *vectors]
    width = max(map(len, rows))
    whole = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        whole[at, : len(row)] = row
    return whole[: len(queries)], whole[len(queries):]


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles while every sum fits one, in whole numbers beyond.

    What exceeds ``_LARGEST`` is held there, so that sums of slices fit a long.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < _EXACT_IN_DOUBLE:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -_LARGEST, _LARGEST).astype(np.int64)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.drop_duplicates().sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ordered.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def _found(queries: pd.DataFrame, vectors: pd.DataFrame, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    frame = pd.DataFrame({
        "query_id": queries["vec_id"].to_numpy()[rows], "vec_id": vectors["vec_id"].to_numpy()[cols], "score": scores,
    })
    return frame[frame["query_id"] != frame["vec_id"]]


_NONE = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def _local_lists(k: int, slices: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def local_lists(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return _NONE
        q, v = _matrices(queries["vector"], vectors["vector"])
        depth = min(k + 1, len(v))  # one more, as a query may meet itself
        lists = []
        for at in range(0, len(q), _ROWS_AT_ONCE):
            some = q[at:at + _ROWS_AT_ONCE]
            parts = [_scores(a, b) for a, b in zip(np.array_split(some, slices, axis=1), np.array_split(v, slices, axis=1))]
            cols = np.concatenate([np.argpartition(-part, depth - 1, axis=1)[:, :depth] for part in parts], axis=1)
            rows, cols = np.repeat(np.arange(len(some)), cols.shape[1]), cols.ravel()
            lists.append(_found(queries, vectors, rows + at, cols, sum(part[rows, cols] for part in parts)))
        return _best(pd.concat(lists), k)

    return local_lists


def _sufficient_entries(k: int, slices: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def sufficient_entries(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return _NONE
        q, v = _matrices(queries["vector"], vectors["vector"])
        cutoff = queries["cutoff"].to_numpy(np.int64)
        least = -(-cutoff // slices)  # the smallest whole partial score that suffices
        found = []
        for at in range(0, len(q), _ROWS_AT_ONCE):
            some = q[at:at + _ROWS_AT_ONCE]
            enough = np.zeros((len(some), len(v)), bool)
            for a, b in zip(np.array_split(some, slices, axis=1), np.array_split(v, slices, axis=1)):
                enough |= _scores(a, b) >= least[at:at + _ROWS_AT_ONCE, None]
            for row, entries in enumerate(enough, at):
                cols = np.flatnonzero(entries)
                scores = _scores(q[row:row + 1], v[cols])[0]
                reach = scores >= cutoff[row]
                found.append(_found(queries, vectors, np.full(reach.sum(), row), cols[reach], scores[reach]))
        return _best(pd.concat(found), k)

    return sufficient_entries


def _in_blocks(queries: DataFrame, vectors: DataFrame, counts: tuple[int, int], search: Callable) -> DataFrame:
    """Apply ``search`` to every block of queries with every block of vectors."""
    q_blocks, v_blocks = max(1, -(-counts[0] // QUERY_BLOCK)), max(1, -(-counts[1] // VECTOR_BLOCK))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = queries.withColumn("q", block(q_blocks)).withColumn("v", every(v_blocks))
    right = vectors.withColumn("v", block(v_blocks)).withColumn("q", every(q_blocks))
    return left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(search, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE, slices: int = SLICES
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows of ``vectors`` (``vec_id, embedding``), itself excluded.

    ``is_query`` chooses the query rows. Ties go to the smaller ``vec_id``;
    fewer rows than ``k`` are all returned. Null vectors, and vectors with a
    null or non-finite component, take no part, nor do rows without an id. A
    shorter vector counts as one that ends in zeros. A repeated id counts once, with its best
    score.
    """
    whole = cut_lineage(integer_vectors(vectors, scale))
    queries = whole.where(is_query)
    n_vectors, n_queries = whole.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    counts = (n_queries, n_vectors)
    lists = _in_blocks(queries, whole, counts, _local_lists(k, slices))
    reported = _ranked(lists, k).groupBy("query_id").agg(F.min("score").alias("_lowest"), F.count(F.lit(1)).alias("_n"))
    # With fewer than k different rows reported, no score is a safe cutoff and every entry counts.
    cutoff = F.when(F.col("_n") == k, F.col("_lowest")).otherwise(F.lit(-(2**62)))
    cutoffs = reported.select(F.col("query_id").alias("vec_id"), cutoff.alias("cutoff"))
    asked = cut_lineage(queries.join(cutoffs, "vec_id"))
    return _ranked(_in_blocks(asked, whole, counts, _sufficient_entries(k, slices)), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )
