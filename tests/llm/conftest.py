import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river crosses old stone bridges where small boats carry bread cheese and letters toward quiet towns".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def build(rows):
        full = [(i, t, *(rest or ("en", f"site{(i or 0) % 7}")), len(t or "")) for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences; the same seed gives the same text."""

    def write(seed, words):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", ",", "."]) for _ in range(words))

    return write
