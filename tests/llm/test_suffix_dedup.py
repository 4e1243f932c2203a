"""Removed passages against a plain dictionary of every string, and suffix orders against sorting."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gtrack.llm import suffix_dedup
from gtrack.llm.suffix_order import sort_suffixes


def plain_removal(rows, length=50):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1) if doc is not None else ():
            first[raw[i:i + length]] = min(first.get(raw[i:i + length], doc), doc)
    found = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1) if doc is not None else ():
            if first[raw[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        spans = [i for i in range(len(raw) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(raw) else 0)]
        found.append((doc, list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(found, key=repr)


def removal(docs, **options):
    rows = suffix_dedup.remove_repeats(docs, **options).collect()
    return sorted([(r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in rows], key=repr)


@pytest.fixture(scope="module")
def rows(prose):
    draw = random.Random(2)
    shared = [prose(100 + i, 30) for i in range(4)]
    found = []
    for i in range(80):
        text = prose(i, draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            passage, at = draw.choice(shared), draw.randint(0, len(text))
            text = text[:at] + passage[draw.randint(0, 60):draw.randint(90, 200)] + text[at:]
        found.append((draw.randint(0, 10**12), text))
    copy = found[0][1] + prose(7, 50)
    found += [(i, copy) for i in range(5)] + [(6, copy + "!"), (7, "é漢字" * 60), (8, "漢字é" * 60), (9, "a" * 300), (10, "b" + "a" * 120)]
    # Edge cases: no text, exactly as long as a passage, one byte less, repeated rows, one id with two texts, no id.
    found += [(11, None), (12, ""), (13, copy[:50]), (14, copy[:49]), (5, copy), (5, copy), (15, copy[9:80]), (15, shared[0]), (None, copy)]
    return found


def test_equal_to_plain_removal(documents, rows):
    expected = plain_removal(rows)
    assert sum(len(spans) for _, spans, _ in expected) > 60
    assert removal(documents(rows)) == expected
    assert removal(documents(rows), length=24) == plain_removal(rows, 24)


def test_crowded_anchors_change_nothing(documents, rows, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_CROWDED", 22)
    docs = documents(rows)
    assert len(suffix_dedup._crowded_anchors(suffix_dedup._with_versions(docs.where("doc_id is not null")), 50)) > 5
    assert removal(docs) == plain_removal(rows)


def test_empty_table(documents):
    assert removal(documents([])) == []


def test_suffix_order():
    for seed in range(200):
        draw = random.Random(seed)
        text = bytes(draw.choices(b"ab\0\xff"[:draw.randint(1, 4)], k=draw.randint(0, 60))) * draw.randint(1, 6)
        depth, starts = draw.choice([1, 7, 8, 9, 16, 17, 20, 50, 88]), draw.sample(range(len(text)), len(text))
        order, first = sort_suffixes(np.frombuffer(text + bytes(depth + 8), np.uint8), np.array(starts, np.int64), depth)
        found = [(text + bytes(depth))[starts[i]:starts[i] + depth] for i in order.tolist()]
        assert found == sorted(found)
        assert first.tolist() == [not i or found[i] != found[i - 1] for i in range(len(found))]


def test_places_of_stretches_pack_well():
    draw = np.random.default_rng(4)
    docs = np.sort(draw.integers(-10**12, 10**12, 300)).repeat(20)
    places = np.stack((docs, np.tile(np.arange(20) * 18, 300), draw.integers(1, 36, 6000), draw.integers(0, 35, 6000)))
    packed = suffix_dedup._packed(*places)
    assert (suffix_dedup._unpacked(packed) == places).all()
    assert len(packed) < 5 * 6000


def test_sending_takes_little_memory_for_its_text():
    # Made-up letters.
    text = np.random.default_rng(5).integers(97, 123, 1 << 21, np.uint8).tobytes().decode()
    batch = pa.record_batch({"doc_id": [1], "text": [text], "_version": pa.array([0], pa.int32())})
    tracemalloc.start()
    try:
        sent = sum(1 for _ in suffix_dedup._sender(50, 2, np.zeros(0, np.uint64))(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent == 2
    assert peak < 80_000_000
