"""Grouping spelling variants with Bloom filters that guide the search for neighbours.

Words are near when they differ by one inserted, deleted or replaced
character. Every word's possible edits are generated and probed against
blocked Bloom filters of the vocabulary, one for each word length. Only edits
that a filter lets through are shuffled to an exact join with the vocabulary,
which removes the false ones. A pair is found from one side only: the longer
word deletes, and of two equally long ones that with the smaller character
replaces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack.plans.ranking import global_rank
from gtrack.plans.workspace import cut_lineage, written_table

#: Latin-1 has every letter that words consist of. Its other characters become spaces, and A-Z lower case.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Distinct words a task counts before it passes them on, and edits it probes at once.
_COUNTED = 300_000
_PROBED = 1 << 19
#: A filter has 64-bit blocks, and as many bits for each word. A vocabulary that needs more blocks than are
#: broadcast at once is searched in several passes, each with the filters of a part of the words.
_BITS = 24
_BLOCKS = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bits that a word sets in its block, chosen by 16 bits of its hash.
_MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(1).integers(0, 64, (1 << 16, 6), np.uint64), axis=1)


def letters_only(text: str | None) -> bytes:
    """The text in Latin-1, one byte for each character: letters, with A-Z in lower case, and spaces for all others."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def count_words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """``word, n``: maximal runs of Latin letters in all texts, with A-Z in lower case, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update([run for run in letters_only(text.as_py()).split() if len(run) >= min_length])
                if len(counts) > _COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(max(0, n - 1), base, np.uint64))))[:n]


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray]]:
    """Length, words, their places and their characters, of the words of each length, few enough to probe at once."""
    words = np.array(batch.column("word").to_pylist(), object)
    places = batch.column("place").to_numpy()
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        chosen = np.flatnonzero(lengths == length)
        step = max(1, _PROBED // (length * 64))
        for at in range(0, len(chosen), step):
            rows = chosen[at:at + step]
            letters = np.frombuffer("".join(words[rows]).encode("utf-32-le"), np.uint32).reshape(-1, length)
            yield length, words[rows].tolist(), places[rows], letters.astype(np.uint64)


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _filters(vocabulary: DataFrame, sizes: dict[int, int], part: int, parts: int) -> dict[int, np.ndarray]:
    """The Bloom filter of each word length, of the words whose hash belongs to ``part``."""
    blocks = {length: n * _BITS // (64 * parts) + 1 for length, n in sizes.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, _, letters in _by_length(batch):
                hashes = _mixed((letters * _powers(_BASE, length)).sum(axis=1, dtype=np.uint64))
                hashes = hashes[hashes % np.uint64(parts) == part]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(hashes), length)), pa.array(_block(hashes, blocks[length])),
                    pa.array(_MASKS[(hashes & np.uint64(0xFFFF)).astype(np.int64)].view(np.int64)),
                ], ["length", "block", "mask"])

    filled = vocabulary.select("word", "place").mapInArrow(fill, "length long, block long, mask long")
    # At most _BLOCKS rows, and one for each length.
    table = filled.groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    length, block, mask = (table[name].to_numpy() for name in ("length", "block", "mask"))
    filters = {}
    for size in np.unique(length).tolist():
        filters[size] = np.zeros(blocks[size], np.uint64)
        filters[size][block[length == size]] = mask[length == size].view(np.uint64)
    return filters


def _likely_edits(vocabulary: DataFrame, filters: dict[int, np.ndarray], alphabet: str, part: int, parts: int) -> DataFrame:
    """``place, edit``: the edits of every word that the filters let through."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)
    codes = np.array([ord(c) for c in alphabet], np.uint64)

    def passed(sums: np.ndarray, length: int) -> np.ndarray:
        if length not in shared.value:
            return np.zeros(sums.shape, bool)
        hashes, table = _mixed(sums), shared.value[length]
        masks = _MASKS[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        found = table[_block(hashes, len(table))] & masks == masks
        return found if parts == 1 else found & (hashes % np.uint64(parts) == part)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words, places, letters in _by_length(batch):
                powers = _powers(_BASE, length)
                terms = letters * powers
                upto = np.cumsum(terms, axis=1, dtype=np.uint64)
                whole = upto[:, -1:]
                row, at = np.nonzero(passed(upto - terms + (whole - upto) * np.uint64(_INVERSE), length - 1))
                sources, edits = [places[row]], [words[r][:i] + words[r][i + 1:] for r, i in zip(row.tolist(), at.tolist())]
                step = max(1, _PROBED // (len(words) * len(codes)))
                for start in range(0, length, step):
                    some = letters[:, start:start + step, None]
                    sums = whole[:, :, None] + (codes - some) * powers[start:start + step, None]
                    row, at, new = np.nonzero(passed(sums, length) & (codes > some))
                    sources.append(places[row])
                    edits += [
                        words[r][:i] + alphabet[c] + words[r][i + 1:]
                        for r, i, c in zip(row.tolist(), (at + start).tolist(), new.tolist())
                    ]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sources)), pa.array(edits, pa.string())], ["place", "edit"])

    return vocabulary.select("word", "place").mapInArrow(probe, "place long, edit string").distinct()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, b``: the places of every two words of ``vocabulary`` (``word, place``) that differ by one edit, once."""
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    alphabet = "".join(sorted(r[0] for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]))
    parts = -(-sum(sizes.values()) * _BITS // (64 * _BLOCKS)) or 1
    found = None
    for part in range(parts):
        edits = _likely_edits(vocabulary, _filters(vocabulary, sizes, part, parts), alphabet, part, parts)
        pairs = edits.join(vocabulary.select(F.col("word").alias("edit"), F.col("place").alias("b")), "edit").select(F.col("place").alias("a"), "b")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _last_forms(forms: DataFrame) -> DataFrame:
    """``place, root``: where each chain of ``forms`` (``place, form``) ends. Every round doubles the steps taken."""
    chains = cut_lineage(forms.select("place", F.col("form").alias("root")))
    while True:
        after = chains.select(F.col("place").alias("root"), F.col("root").alias("_further"))
        longer = cut_lineage(chains.join(after, "root", "left").select(
            "place", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")
        ))
        chains = longer.select("place", "root")
        if longer.where("_moved").isEmpty():
            return chains


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts (``text``).

    Words have ``min_length`` characters and ``min_count`` occurrences at
    least. A word's ``form`` is the most frequent word near it, if that is
    ``ratio`` times as frequent; of equally frequent ones the first in
    code-point order. ``root`` is reached by following forms. Texts that are
    null, empty or without letters have no words; repeated rows count again.
    No words give an empty result.
    """
    counted = count_words(docs, min_length).where(F.col("n") >= min_count)
    # The more frequent word has the smaller place, so the best neighbour is the one with the smallest.
    vocabulary = written_table(global_rank(counted, [F.desc("n"), F.asc("word")], "place"), "vocabulary")
    pairs = near_words(vocabulary).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = pairs.groupBy(F.col("p.a").alias("place")).agg(F.count(F.lit(1)).alias("n_near"), F.min("p.b").alias("best"))
    best = vocabulary.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    joined = vocabulary.join(near, "place", "left").join(best, "best", "left")
    taken = F.col("form_n") >= ratio * F.col("n")
    words = written_table(joined.select(
        "word", "n", "place", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(taken, F.col(c)).alias(c) for c in ("best", "form", "form_n")],
    ), "spellings")
    roots = _last_forms(words.where(F.col("best").isNotNull()).select("place", F.col("best").alias("form")))
    named = roots.join(vocabulary.select(F.col("place").alias("root"), F.col("word").alias("_root")), "root").select("place", "_root")
    return words.join(named, "place", "left").select(
        "word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n"
    )
