"""Mining phrases whose words belong together, by the stripes pattern.

Every prefix keys a stripe: a counter of the words that follow it. Tasks build
stripes for their texts, and stripes merge element by element. A merged stripe
holds the phrases that extend its prefix, each with its total as a prefix of
longer phrases, and by its maximum tells whether the prefix is only a part of
one of them.

Prefixes grow by one word at a time. A phrase can only be frequent if the
phrases within it are, so each step leaves out what a bitmap of the frequent
phrases before it rules out. The bitmap has a fixed size; phrases that share a
bit only cost time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.workspace import written_table

UNKNOWN = "und"
#: Punctuation and line ends cut a text into pieces; pieces are cut into words at spaces and tabs.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_CUT = bytes.maketrans(_PIECE_ENDS + b"\t", b"\n" * len(_PIECE_ENDS) + b" ")
#: Bytes of text whose stripes a task builds at once, as they take many times its memory; a longer piece stays whole.
_CHUNK = 1 << 21
_BITMAP = 1 << 27
#: Parts that the phrases of a language are ranked in before the best of all parts are.
_PARTS = 64


def _chunks(texts: pa.StringArray) -> Iterator[pa.DictionaryArray]:
    """The words of all texts with A-Z in lower case, a line end after every piece, and empty words between spaces."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // _CHUNK
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for first, last in zip(cuts, cuts[1:]):
        some = [text or "" for text in texts.slice(first, last - first).to_pylist()]
        joined = "\n".join(some).encode("utf-8", "surrogatepass").lower().translate(_CUT) + b"\n"
        start = 0
        while start < len(joined):
            end = joined.find(b"\n", start + _CHUNK) + 1 or len(joined)
            yield pa.array(joined[start:end].replace(b"\n", b" \n ").split(b" "), pa.binary()).dictionary_encode()
            start = end


def _known(hashes: np.ndarray, size: int, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the phrase of ``size`` words that starts at each place."""
    n = len(hashes) - size + 1
    mixed = hashes[:n]
    for i in range(1, size):
        mixed = (mixed << np.uint64(7) | mixed >> np.uint64(57)) ^ hashes[i:i + n]
    at = mixed & np.uint64(_BITMAP - 1)
    return bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _chunk_stripes(words: pa.DictionaryArray, size: int, bitmap: np.ndarray | None) -> tuple[pa.Array, pa.ListArray]:
    """Prefixes of ``size - 1`` words, and the stripe of each."""
    names, codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
    codes = codes[codes != pc.index(names, b"").as_py()]
    inside = codes != pc.index(names, b"\n").as_py()
    n = max(0, len(codes) - size + 1)
    whole = np.logical_and.reduce([inside[i:i + n] for i in range(size)])
    if bitmap is not None and n:
        hashes = np.array([xxhash.xxh64_intdigest(name, 42) for name in names.to_pylist()], np.uint64)[codes]
        parts = _known(hashes, size - 1, bitmap)
        whole &= parts[:n] & parts[1:n + 1]
    at = np.flatnonzero(whole)
    firsts, prefix = at[:1], np.zeros(len(at), np.int64)
    for i in range(size - 1):
        _, first, prefix = np.unique(prefix * len(names) + codes[at + i], return_index=True, return_inverse=True)
        firsts = at[first]
    keys, counts = np.unique(prefix * len(names) + codes[at + size - 1], return_counts=True)
    prefixes = [names.take(pa.array(codes[firsts + i])) for i in range(size - 1)]
    joined = pc.binary_join_element_wise(*prefixes, b" ") if prefixes else pa.array([b""] * len(firsts), pa.binary())
    items = pa.StructArray.from_arrays([names.take(pa.array(keys % len(names))).cast(pa.string()), pa.array(counts)], ["word", "n"])
    offsets = np.searchsorted(keys // len(names), np.arange(len(firsts) + 1))
    return joined.cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _stripes(docs: DataFrame, size: int, bitmap: np.ndarray | None) -> DataFrame:
    """``lang, prefix, stripe``: counters of the words after every prefix of ``size - 1`` words, one for each chunk of text."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                for words in _chunks(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    prefixes, stripes = _chunk_stripes(words, size, shared.value)
                    langs = pa.array([lang.as_py()] * len(prefixes), pa.string())
                    yield pa.RecordBatch.from_arrays([langs, prefixes, stripes], ["lang", "prefix", "stripe"])

    kind = "lang string, prefix string, stripe array<struct<word: string, n: bigint>>"
    return docs.select("text", "lang").mapInArrow(build, kind)


def _frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits at the hashes of all phrases: at most ``_BITMAP / 64`` rows reach the driver, however many phrases there are."""
    mixed = F.aggregate(
        F.split("phrase", " "), F.lit(0).cast("long"),
        lambda h, word: F.shiftleft(h, 7).bitwiseOR(F.shiftrightunsigned(h, 57)).bitwiseXOR(F.xxhash64(word)),
    )
    placed = phrases.select(mixed.bitwiseAND(F.lit(_BITMAP - 1)).alias("_at"))
    bits = placed.select(F.shiftright("_at", 6).alias("at"), F.expr("shiftleft(1L, cast(_at & 63 as int))").alias("bit"))
    table = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(_BITMAP // 64, np.uint64)
    bitmap[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def _inner_phrases(words: Column, size: int, shortest: int) -> Column:
    """All contiguous parts of ``words`` with ``shortest`` to ``size - 1`` words."""
    return F.array(*[
        F.array_join(F.slice(words, at + 1, n), " ") for n in range(shortest, size) for at in range(size - n + 1)
    ])


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of every frequent phrase, single words included, and ``lang, n``, the number of all words."""
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    phrases, totals, bitmap = None, None, None
    for size in range(1, max_words + 1):
        items = _stripes(docs, size, bitmap).select("lang", "prefix", F.explode("stripe").alias("item"))
        merged = items.groupBy("lang", "prefix", F.col("item.word").alias("word")).agg(F.sum("item.n").alias("f"))
        if size == 1:
            merged = written_table(merged, "words")
            totals = merged.groupBy("lang").agg(F.sum("f").alias("n"))
        frequent = merged.where(F.col("f") >= min_count).select(
            "lang", F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word").alias("phrase"), "f", F.lit(size).alias("size")
        )
        level = written_table(frequent, "phrases")
        phrases = level if phrases is None else phrases.unionByName(level)
        bitmap = _frequent_bitmap(level) if size < max_words else None
    return phrases, totals


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``top`` phrases of 2 to ``max_words`` words.

    A phrase has ``min_count`` occurrences at least, overlapping ones included.
    Of all cuts in two, the weakest sets its score: a million times the square of
    its count ``a``, over the counts ``l`` and ``r`` of the two parts. A phrase
    goes if a longer frequent one around it occurs ``covered_percent`` percent
    as often. ``n`` counts the language's words. Equal scores are ranked by
    count, then by phrase. Texts (``text``) may be null or empty; without a
    ``lang`` they count as ``und``. No phrases give an empty result.
    """
    phrases, totals = phrase_counts(docs, max_words, min_count)
    longer = phrases.where(F.col("size") > 2).withColumn("_words", F.split("phrase", " "))
    inner = F.lit(None).cast("array<string>")
    for size in range(3, max_words + 1):
        inner = F.when(F.col("size") == size, _inner_phrases(F.col("_words"), size, 2)).otherwise(inner)
    around = longer.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("_around"))
    candidates = phrases.where(F.col("size") > 1).join(around, ["lang", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < covered_percent * F.col("f"))
    )
    cuts = candidates.select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).withColumns({
        "_left": F.expr("substring_index(phrase, ' ', k)"),
        "_right": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)"),
    })
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r"))
    # Whole numbers of up to 38 digits: exact for counts up to 10^15.
    exact = lambda column, digits: F.col(column).cast(f"decimal({digits},0)")
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumns({
        "_above": (exact("a", 16) * exact("a", 16) * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
        "_below": (exact("l", 19) * exact("r", 19)).cast("decimal(38,0)"),
    }).withColumn("score", F.expr("_above div _below"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    found = weakest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score", F.pmod(F.hash("phrase"), F.lit(_PARTS)).alias("_part"))
    # The best of each part come first, so that a large language doesn't rank all its phrases in one task.
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
