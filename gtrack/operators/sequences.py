"""Whole contig sequences reassembled from reference fragments, and the places of short sequences in them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bases that are searched at a time; a window also gets the bases that a match starting in it may reach.
SEARCH_WINDOW = 200_000
_COMPLEMENT = str.maketrans("ACGT", "TGCA")


def contig_sequences(fragments: DataFrame) -> DataFrame:
    """``contig, contig_length, assembled_length, complete, gc_fraction, sequence`` per contig.

    Distinct fragment rows are joined in fragment-number order. Base counts
    are summed per fragment, so only the final concatenation handles a whole
    contig; its row is as long as the contig, which bounds the contig size
    this can serve (Spark rows stay under 2 GB).
    """
    frags = fragments.distinct().select(
        "contig", "fragment_number", "fragment_count", "contig_length", "sequence",
        F.length("sequence").cast("long").alias("_len"),
        (F.length("sequence") - F.length(F.regexp_replace("sequence", "[GCgc]", ""))).cast("long").alias("_gc"),
        (F.length("sequence") - F.length(F.regexp_replace("sequence", "[Nn]", ""))).cast("long").alias("_n"),
    )
    per = frags.groupBy("contig").agg(
        F.max("contig_length").alias("contig_length"),
        F.sum("_len").alias("assembled_length"),
        F.sum("_gc").alias("_gc"),
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("fragment_number").alias("_numbers"),
        F.min("fragment_number").alias("_min"),
        F.max("fragment_number").alias("_max"),
        F.max("fragment_count").alias("_count"),
        F.min("fragment_count").alias("_count_min"),
        F.sort_array(F.collect_list(F.struct("fragment_number", "sequence"))).alias("_parts"),
    )
    complete = (
        (F.col("_rows") == F.col("_count")) & (F.col("_numbers") == F.col("_count"))
        & (F.col("_count_min") == F.col("_count")) & (F.col("_min") == 0) & (F.col("_max") == F.col("_count") - 1)
        & (F.col("assembled_length") == F.col("contig_length"))
    )
    called = F.col("assembled_length") - F.col("_n")
    return per.select(
        "contig", "contig_length", F.col("assembled_length").cast("long"),
        complete.alias("complete"),
        F.when(called > 0, F.col("_gc") / called).alias("gc_fraction"),
        F.array_join(F.transform("_parts", lambda p: p["sequence"]), "").alias("sequence"),
    )


def find_motifs(fragments: DataFrame, motifs: Iterable[str], window: int = SEARCH_WINDOW) -> DataFrame:
    """``motif, contig, start, end, strand``: every place of each motif, on both strands.

    ``motifs`` are texts of A, C, G and T in either case; repeats count once.
    Strand 1 means that the bases of ``[start, end)`` read as the motif, -1
    that they read as its reverse complement; a motif that is its own reverse
    complement gives both. Other letters and missing fragments match nothing.

    Fragments are cut at fixed windows of each contig, so matches may cross
    any number of fragments, a task never holds more than a window, and copies
    of a fragment fold into one before the shuffle. One automaton looks for
    all motifs in a single pass.
    """
    wanted = sorted({motif.upper() for motif in motifs})
    if bad := [motif for motif in wanted if not motif or set(motif) - set("ACGT")]:
        raise ValueError(f"motifs need one or more letters of A, C, G and T: {bad}")
    schema = "motif string, contig string, start bigint, end bigint, strand int"
    if not wanted:
        return fragments.sparkSession.createDataFrame([], schema)
    readings = defaultdict(list)
    for motif in wanted:
        readings[motif].append((motif, 1))
        readings[motif.translate(_COMPLEMENT)[::-1]].append((motif, -1))
    overlap = max(map(len, wanted)) - 1
    width = max(window, overlap)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for text, meanings in readings.items():
            automaton.add_word(text, (len(text), meanings))
        automaton.make_automaton()
        for batch in batches:
            for contig, number, pieces in zip(batch["contig"], batch["window"], batch["pieces"]):
                bases = bytearray(b"-" * (width + overlap))
                for piece in pieces:
                    bases[piece["at"]:piece["at"] + len(piece["bases"])] = piece["bases"].encode("ascii", "replace")
                found = [
                    (motif, contig, number * width + last + 1 - size, number * width + last + 1, strand)
                    for last, (size, meanings) in automaton.iter(bases.decode()) if last + 1 - size < width
                    for motif, strand in meanings
                ]
                yield pd.DataFrame(found, columns=["motif", "contig", "start", "end", "strand"])

    placed = fragments.where(F.length("sequence") > 0).select(
        "contig", "start", (F.col("start") + F.length("sequence")).alias("end"), F.translate("sequence", "acgt", "ACGT").alias("sequence")
    )
    first, last = F.floor((F.col("start") - overlap) / width), F.floor((F.col("end") - 1) / width)
    low = F.greatest(F.col("start"), F.col("window") * width)
    high = F.least(F.col("end"), (F.col("window") + 1) * width + overlap)
    pieces = placed.withColumn("window", F.explode(F.sequence(first, last))).select(
        "contig", "window", F.struct(
            (low - F.col("window") * width).alias("at"),
            F.substring("sequence", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")).alias("bases"),
        ).alias("piece"),
    )
    return pieces.groupBy("contig", "window").agg(F.collect_set("piece").alias("pieces")).mapInPandas(search, schema)
