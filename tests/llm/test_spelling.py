"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from gtrack.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, min_length=5, min_count=3):
    lower = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    neighbours = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, found in neighbours.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(neighbours[w]), words.get(form[w])) for w, n in words.items()}


def grouped(docs):
    rows = spelling.group_spellings(docs).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture()
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abÀÿé") for _ in range(draw.randint(4, 7))) for _ in range(300)]
    found = [" ".join(draw.choices(words, range(300, 0, -1), k=400)) for _ in range(10)]
    # A chain of forms, a very long word with a variant, letters that only Unicode lowers, and texts without words.
    found += ["chained " * 40 + "chaine " * 20 + "chain " * 10 + "chair " * 5 + "Chairs " * 3]
    found += [("x" * 30_000 + " ") * 6 + ("x" * 20_000 + "y" + "x" * 9_999 + " ") * 3, "ÀBCDE àbcde " * 3, None, "", "12 !", "aaaa " * 9]
    return found


def test_equal_to_all_pairs(documents, texts):
    assert grouped(documents(list(enumerate(texts)))) == plain_groups(texts)


def test_several_passes_find_the_same(documents, texts, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCKS", 40)
    assert grouped(documents(list(enumerate(texts)))) == plain_groups(texts)


def test_empty_table(documents):
    assert grouped(documents([])) == {}
