"""Phrases against plain counting of every run of words."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from gtrack.llm import collocations
from gtrack.llm.collocations import mine_collocations


def plain_phrases(rows, max_words=3, min_count=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(
                tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)
            )
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        kept = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def texts(seed=3):
    draw = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "Àb", "àb", "漢字", "x\x1cy", "a-b", " ", "in"]
    rows = []
    for i in range(120):
        weights = range(1, 13) if i % 2 else range(12, 0, -1)
        text = "".join(draw.choices(words, weights)[0] + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ? "]) for _ in range(60))
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" .. \n", "fr"), ("new york new york " * 30, "en"), ("one " * 50, "de")]


def mined(documents, rows, **options):
    docs = documents([(i, text, lang, "site") for i, (text, lang) in enumerate(rows)])
    return sorted(tuple(r) for r in mine_collocations(docs, **options).collect())


def test_equal_to_plain_counting(documents):
    rows = texts()
    assert mined(documents, rows) == plain_phrases(rows)
    assert mined(documents, rows, top=5) == plain_phrases(rows, top=5)


def test_longer_phrases(documents):
    rows = texts(4)
    assert mined(documents, rows, max_words=4, min_count=4) == plain_phrases(rows, max_words=4, min_count=4)


def test_tables_without_phrases(documents):
    assert mined(documents, []) == mined(documents, [("a b c", "en")]) == []


def test_stripes_take_little_memory_however_many_texts_come(prose):
    texts = pa.array([None, *[prose(i, 1500) for i in range(100)] * 10])
    tracemalloc.start()
    try:
        words = 0
        for chunk in collocations._chunks(texts):
            words += sum(stripe["n"] for row in collocations._chunk_stripes(chunk, 1, None)[1].to_pylist() for stripe in row)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 1_500_000
    assert peak < 50_000_000
