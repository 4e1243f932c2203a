"""Held-out accuracy, and each kind of evidence on its own."""

import random

from gtrack.llm.language_id import identify_languages

WORDS = {
    "en": "the house with a garden was quiet while they were waiting for something to happen there".split(),
    "de": "das haus mit einem garten war ruhig während sie darauf warteten dass etwas geschehen würde".split(),
    "fr": "la maison avec un jardin était calme pendant que nous attendions quelque chose là bas".split(),
}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


def test_held_out_documents(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(WORDS)) for _ in range(600)]
    rows = [(i, write(rng, x, 30), x if i < 300 else None, f"s{i % 5}", 0) for i, x in enumerate(langs)]
    rows += [(1000, None, "en", "s1", 0), (1001, "", None, None, 0), (1002, "123 *** 4.5", "fr", "s1", 0), (1003, "Das Haus", "", None, 0),
             (1004, write(rng, "de", 50_000), "en", "s1", 0)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame([*rows, rows[0]], DOCS)).collect()}
    assert sum(got[i].language == langs[i] for i in range(300, 600)) >= 297
    assert all(got[i].accepted for i in range(600))
    assert [(got[i].language, got[i].accepted) for i in (1000, 1001, 1002)] == [("und", False)] * 3
    assert got[1003].language == "de" and got[1004].language == "de"


def test_address_and_markup_settle_a_short_text(spark):
    rng = random.Random(2)
    rows = [(i, write(rng, x, 40), x, f"www{i % 4}.site{i % 3}.{x}", 0) for i in range(90) for x in [list(WORDS)[i % 3]]]
    unclear = "ok"
    rows += [(200, unclear, "fr", "new.de", 0), (201, unclear, None, "other.site9.fr", 0), (202, unclear, None, "www0.site1.de", 0)]
    got = {r.doc_id: r.language for r in identify_languages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[201] == "fr" and got[202] == "de"


def test_regional_declarations_are_one_language(spark):
    rng = random.Random(3)
    stated = ["en", "en-US", "EN_gb", " en-au ", "de", "de-AT"]
    rows = [(i, write(rng, x.strip()[:2].lower(), 30), x, None, 0) for i in range(240) for x in [stated[i % 6]]]
    rows += [(300 + i, write(rng, "en", 8), None, None, 0) for i in range(20)]
    got = identify_languages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.language for r in got} == {"en", "de"}
    assert all(r.language == "en" and r.probability > 0.9 for r in got if r.doc_id >= 300)


def test_rare_languages_among_many(spark):
    rng = random.Random(4)
    # Made-up languages, each with words of its own few letters.
    names = [f"q{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    letters = {x: [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(6)] for x in names}

    def text(name):
        return " ".join("".join(rng.choices(letters[name], k=4)) for _ in range(40))

    rows = [(i, text(x), x, None, 0) for i, x in enumerate([*names, *names[:200]])]
    rows += [(1000 + i, text(x), None, None, 0) for i, x in enumerate(names[200:])]
    got = {r.doc_id: r.language for r in identify_languages(spark.createDataFrame(rows, DOCS)).where("doc_id >= 1000").collect()}
    assert got == {1000 + i: x for i, x in enumerate(names[200:])}


def test_no_declarations_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "some text", None, "s", 0), (2, None, " ", None, 0)], DOCS).selectExpr("*", "7 as language")
    got = identify_languages(rows)
    assert [(r.language, r.accepted) for r in got.collect()] == [("und", False)] * 2 and got.columns.count("language") == 1
    assert identify_languages(rows.limit(0)).count() == 0
