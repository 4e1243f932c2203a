"""Removing passages that earlier documents have, by sorted suffixes.

Every passage of ``length`` bytes has an anchor: of its 16-byte strings, the
one with the smallest hash. Equal passages have equal anchors, so stretches of
text travel to tasks by the hash of their anchor. There suffix sorting first
keeps the stretches whose anchor several documents have, then brings equal
passages together, and all but those of the smallest document are removed.

A task sends only one of its equal stretches; the others lose to it at once.
Where an anchor is in very many documents, its passages travel one by one, by
their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtrack.llm.suffix_order import sort_suffixes
from gtrack.plans.workspace import written_table

_ANCHOR = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.uint64((1 << 24) - 1)
#: Passages that a task looks at together, and bytes of text whose stretches meet in one group.
_BLOCK = 1 << 21
_GROUP = 1 << 23
#: Passages whose hashes are held at once; these take many times the memory of the text.
_HASHED = 1 << 17
_SORTED = 1 << 20
#: Documents beyond which an anchor's passages travel one by one, and how many of them a sample must hold to show it.
_CROWDED = 1_000_000
_SHOWN = 20
#: Where a document's version is kept in a position: rows that share an id but not their text have different ones.
_VERSION = 40


def _hashes(text: np.ndarray, length: int, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """The hash of the ``length`` bytes from every place on."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(text * powers[:len(text)], dtype=np.uint64)))
    mixed = (sums[length:] - sums[:-length]) * inverses[:len(text) - length + 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


class _Stretches:
    """Cuts blocks of text into stretches whose passages share an anchor."""

    def __init__(self, length: int, crowded: np.ndarray):
        self.length, self.crowded = length, crowded
        size = _HASHED + length
        self.powers, self.inverses = (np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, _INVERSE))

    def cut(self, text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of passages, place of the anchor in it and hash of every stretch; ``valid`` marks where passages start."""
        parts = []
        for at in range(0, len(valid), _HASHED):
            starts, *others = self._cut_part(text[at:at + _HASHED + self.length - 1], valid[at:at + _HASHED])
            parts.append((starts + at, *others))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _cut_part(self, text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = _hashes(text, _ANCHOR, self.powers, self.inverses)
        places = np.arange(len(hashes), dtype=np.uint64)
        anchors = (_smallest(hashes & ~_PLACE | places, self.length - _ANCHOR + 1) & _PLACE).astype(np.int64)
        new = valid.copy()
        new[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
        starts = np.flatnonzero(new)
        ends = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
        anchors, counts = anchors[starts], ends - starts + 1
        found = starts, counts, anchors - starts, hashes[anchors]
        if not len(self.crowded) or not (many := np.isin(found[3], self.crowded)).any():
            return found
        n = counts[many]
        single = np.repeat(starts[many] - np.cumsum(n) + n, n) + np.arange(n.sum())
        own = _hashes(text, self.length, self.powers, self.inverses)[single]
        one, none = np.ones(len(single), np.int64), np.zeros(len(single), np.int64)
        return tuple(np.concatenate((x[~many], y)) for x, y in zip(found, (single, one, none, own)))


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text and where passages start in it, then start, id and position of each of its documents, for blocks of a batch."""
    texts = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in batch.column("text")]
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    joined = np.frombuffer(b"".join(texts), np.uint8)
    del texts
    ids, versions = batch.column("doc_id").to_numpy(), batch.column("_version").to_numpy().astype(np.int64)
    for at in range(0, len(joined) - length + 1, _BLOCK):
        text = joined[at:at + _BLOCK + length - 1]
        valid = np.ones(len(text) - length + 1, bool)
        held = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(text)))
        for end in (ends[held] - at).tolist():
            valid[max(0, end - length + 1):max(0, end)] = False
        yield text, valid, starts[held] - at, ids[held], (versions[held] << _VERSION) + at - starts[held]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each of ``starts`` on, in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _smallest_in_class(first: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every place of a sorted order, the smallest document among the equal ones."""
    begins = np.flatnonzero(first)
    return np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(docs)))) if len(docs) else docs


_SENT = {"bucket": pa.int64(), "places": pa.binary(), "text": pa.binary()}


def _packed(docs: np.ndarray, at: np.ndarray, n: np.ndarray, anchors: np.ndarray) -> bytes:
    """Four whole numbers of each stretch, compressed. Bytes of equal weight lie together, as most of the high ones are 0."""
    values = np.stack((np.diff(docs, prepend=0), at, n, anchors)).astype(np.int64)
    return zstandard.compress(values.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(places: bytes) -> np.ndarray:
    """The rows ``docs, at, n, anchors`` that were packed."""
    values = np.frombuffer(zstandard.decompress(places), np.uint8).reshape(4, 8, -1).transpose(0, 2, 1)
    steps, *others = np.ascontiguousarray(values).view(np.int64)[..., 0]
    return np.stack((np.cumsum(steps), *others))


def _sender(length: int, groups: int, crowded: np.ndarray):
    width = -(-(2 * length - _ANCHOR + 2) // 8) * 8

    def row(bucket: int, docs, at, n, anchors, text=None) -> pa.RecordBatch:
        packed = None if text is None else zstandard.compress(text.tobytes(), 3)
        values = [bucket], [_packed(docs, at, n, anchors)], [packed]
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, _SENT.values())], list(_SENT))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed stretches for each group; those that lost already go to negative ones, without their text."""
        stretches = _Stretches(length, crowded)
        for batch in batches:
            for text, valid, begins, ids, positions in _blocks(batch, length):
                starts, counts, anchors, hashes = stretches.cut(text, valid)
                if not len(starts):
                    continue
                owner = np.searchsorted(begins, starts, "right") - 1
                docs, at = ids[owner], positions[owner] + starts
                sizes = counts + length - 1
                padded = np.append(text, np.zeros(width, np.uint8))
                rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
                inside = np.arange(width) < sizes[:, None]
                rows *= inside
                rows[:, -2:] = sizes.astype(">u2").view(np.uint8).reshape(-1, 2)
                order, first = sort_suffixes(np.append(rows.ravel(), np.zeros(width + 8, np.uint8)), np.arange(len(rows)) * width, width)
                lost = docs[order] > _smallest_in_class(first, docs[order])
                if lost.any():
                    gone = order[lost]
                    yield row(-1 - int(hashes[gone[0]] % np.uint64(groups)), docs[gone], at[gone], counts[gone], anchors[gone])
                # In the order of the text, the numbers of neighbours differ little and pack well.
                kept = np.sort(order[~lost])
                # An anchor has the smallest hash around, so its high bits alone would favour the first groups.
                spread = hashes[kept] * np.uint64(_BASE) >> np.uint64(32)
                bucket = (spread * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                kept = kept[np.argsort(bucket, kind="stable")]
                bucket = np.sort(bucket)
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    some = kept[a:b]
                    yield row(int(bucket[a]), docs[some], at[some], counts[some], anchors[some], rows[some][inside[some]])

    return send


def _removed(length: int):
    def resolve(group: pa.Table) -> pa.Table:
        """``doc, start, end``: what the stretches of one group lose."""
        docs, at, n, anchors = np.concatenate([_unpacked(places) for places in group["places"].to_pylist()], axis=1)
        if group["bucket"][0].as_py() < 0:
            return pa.table({"doc": docs, "start": at, "end": at + n + length - 1})
        sizes = n + length - 1
        packed = [zstandard.decompress(text) for text in group["text"].to_pylist()]
        text = np.frombuffer(b"".join([*packed, bytes(length + 8)]), np.uint8)
        offsets = np.cumsum(sizes) - sizes
        order, first = sort_suffixes(text, offsets + anchors, _ANCHOR)
        # The largest document is the smallest of the negated ones.
        several = _smallest_in_class(first, docs[order]) < -_smallest_in_class(first, -docs[order])
        order, begins = order[several], np.flatnonzero(first[several])
        # Equal passages have equal anchors, so passages are sorted in parts that end with an anchor.
        part = (np.cumsum(n[order]) - n[order])[begins] // _SORTED
        cuts = np.append(begins[np.flatnonzero(np.diff(part, prepend=-1))], len(order))
        found = [np.zeros((3, 0), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            owner, passages = np.repeat(order[a:b], n[order[a:b]]), _ranges(offsets[order[a:b]], n[order[a:b]])
            places, new = sort_suffixes(text, passages, length)
            gone = np.zeros(len(passages), bool)
            gone[places] = docs[owner[places]] > _smallest_in_class(new, docs[owner[places]])
            apart = owner[1:] != owner[:-1]
            starts = np.flatnonzero(gone & np.append(True, apart | ~gone[:-1]))
            ends = np.flatnonzero(gone & np.append(apart | ~gone[1:], True))
            moved = at[owner[starts]] - offsets[owner[starts]]
            found.append(np.stack((docs[owner[starts]], moved + passages[starts], moved + passages[ends] + length)))
        return pa.table(dict(zip(("doc", "start", "end"), np.concatenate(found, axis=1))))

    return resolve


def _crowded_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Hashes of the anchors that over ``_CROWDED`` documents have, as a sample of documents shows. They only spread the work."""
    if docs.count() <= _CROWDED:
        return np.zeros(0, np.uint64)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = _Stretches(length, np.zeros(0, np.uint64))
        for batch in batches:
            for text, valid, begins, _, _ in _blocks(batch, length):
                starts, _, _, hashes = stretches.cut(text, valid)
                owned = np.unique(np.stack((np.searchsorted(begins, starts, "right"), hashes.view(np.int64))), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(owned[1])], ["hash"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_CROWDED)) < _SHOWN)
    counted = sample.mapInArrow(anchors, "hash long").groupBy("hash").count().where(F.col("count") >= _SHOWN // 2)
    return counted.toArrow()["hash"].to_numpy().view(np.uint64)


def _with_versions(docs: DataFrame) -> DataFrame:
    """``doc_id, text, _version``: a number that tells apart the texts of rows with the same id; 0 for an id with one text."""
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    repeated = texts.groupBy("doc_id").agg(F.min("_hash").alias("_a"), F.max("_hash").alias("_b")).where(F.col("_a") != F.col("_b"))
    different = texts.join(repeated, "doc_id", "left_semi").select("doc_id", "_hash").distinct()
    numbered = different.withColumn("_version", F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash")))
    return texts.join(written_table(numbered, "text-versions"), ["doc_id", "_hash"], "left").select(
        "doc_id", "text", F.coalesce("_version", F.lit(0)).alias("_version")
    )


def _written_alone(found: DataFrame) -> DataFrame:
    """``found`` as a written table; what was shuffled for it is removed at once."""
    settings, cleanup = found.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = settings.get(cleanup, None)
    settings.set(cleanup, "true")
    try:
        return written_table(found, "removed-passages")
    finally:
        settings.unset(cleanup) if previous is None else settings.set(cleanup, previous)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping spans, and what is left of each text between them."""
    for batch in batches:
        kept, removed, sizes = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("_spans")):
            text = (text.as_py() or "").encode("utf-8", "surrogatepass")
            ends = np.zeros((0, 2), np.int64)
            if spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                apart = start[1:] > end[:-1]
                ends = np.stack((start[np.append(True, apart)], end[np.append(apart, True)]), axis=1)
            edges = [0, *ends.ravel().tolist(), len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            removed.append([{"start": a, "end": b} for a, b in ends.tolist()])
            sizes.append(len(text))
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs`` (``doc_id``, a whole number, and ``text``).

    Texts are UTF-8 bytes. Every string of ``length`` bytes, from 24 to 200,
    that a document with a smaller id also has is removed, judged on the texts
    as given. ``removed`` lists the spans that go, as ``start`` and ``end``,
    exclusive; ``kept`` has the remaining bytes. Null texts are empty. Rows
    without an id neither lose nor claim anything. Rows that share an id don't
    take from each other. An empty table gives an empty result.
    """
    if not 24 <= length <= 200:
        raise ValueError("length must be from 24 to 200")
    texts = _with_versions(docs)
    known = texts.where(F.col("doc_id").isNotNull()).withColumn("doc_id", F.col("doc_id").cast("long"))
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _GROUP + 1
    sent = known.mapInArrow(
        _sender(length, groups, _crowded_anchors(known, length)),
        "bucket long, places binary, text binary",
    )
    # Written first, so that the stretches are gone from disk before the texts are dealt out to meet their spans.
    removed = _written_alone(sent.groupBy("bucket").applyInArrow(_removed(length), "doc long, start long, end long"))
    place = lambda column: F.col(column).bitwiseAND(F.lit((1 << _VERSION) - 1)).alias(column)
    spans = removed.groupBy(F.col("doc").alias("doc_id"), F.shiftright("start", _VERSION).cast("int").alias("_version")).agg(
        F.collect_list(F.struct(place("start"), place("end"))).alias("_spans")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["doc_id", "_version"], "left").select("doc_id", "text", "_spans").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
