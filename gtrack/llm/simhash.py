"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so similar texts differ in few bits. Two fingerprints within ``max_distance``
bits have a common variant within half that distance of both. Every distinct
fingerprint therefore emits all its variants, a shuffle on the variant brings
neighbours together, and each is linked to the smallest fingerprint met there.
A variant meets at most as many fingerprints as its ball holds, however many
documents are copies of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.components import connected_components
from gtrack.plans.workspace import cut_lineage

SEED = 42
BITS = 64
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a text; zero where it has no words.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and white space only.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _BLOCK):
        spans = zip(starts[k:k + _BLOCK].tolist(), ends[k:k + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def _fingerprint(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint


def near_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``a, b``: links that join every two values of ``fingerprint`` within ``max_distance`` bits, directly or through others.

    The distance must be 0, 2 or 4: only an even one has a half that both sides can cover.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips])
    balls = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("variant")
    )
    met = balls.select(
        F.min("fingerprint").over(Window.partitionBy("variant")).alias("a"), F.col("fingerprint").alias("b")
    )
    pairs = met.where(F.col("a") != F.col("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the
    smallest ``doc_id`` reachable over links, itself included. Texts without
    words, null ones too, have fingerprint zero and link like any other. A row
    without ``doc_id`` keeps its row and takes part. Repeated rows give
    repeated results, and an empty table an empty one.
    """
    prints = cut_lineage(docs.select("doc_id", _fingerprint(shingle_words)("text").alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    labels = connected_components(near_fingerprints(prints, max_distance)).withColumnRenamed("vertex", "fingerprint")
    linked = labels.join(firsts, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("_first").alias("_reached"))
    reached = linked.join(smallest, "component").select("fingerprint", "_reached")
    classes = firsts.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("_reached", "_first").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    It is the one with the smallest ``doc_id``; rows without an id come last.
    Rows with the same id but different texts are documents of their own.
    """
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), shingle_words, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
