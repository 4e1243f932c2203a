"""Rules case by case, and the trees on held-out URLs."""

import random

import pytest

from gtrack.llm.url_filter import judge_urls

PAGES = "page_id long, url string, html string"


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES)
    return [r for r in judge_urls(rows, **options).orderBy("page_id").collect()]


def test_parts_and_longest_rule(spark):
    cases = [
        ("http://A.Example.ORG/es/1?x=/en", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://b.com/fr/a://c", "b.com", "/fr/a://c", "com/fr/", "allow"),
        ("http://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        ("http://example.org", "example.org", "", None, None), ("http://É.com?q", "É.com", "", None, None),
        ("example.org/es/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None), ("://", "", "", None, None),
        ("http://x.net/" + "a1/" * 5000, "x.net", "/" + "a1/" * 5000, None, None),
    ]
    for row, (_, host, path, rule, verdict) in zip(judged(spark, [c[0] for c in cases]), cases, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_trees_learn_from_ruled_urls(spark):
    rng = random.Random(4)

    def url(bad, host):
        tail = "/".join(str(rng.randrange(10**9)) for _ in range(4)) + "?a=1&b=2" if bad else rng.choice(["news", "about", "team"])
        return f"http://{host}/{'bad' if bad else 'good'}/{tail}"

    kinds = [i % 2 == 0 for i in range(400)]
    urls = [url(bad, "site.test" if i < 200 else f"h{i % 9}.other") for i, bad in enumerate(kinds)]
    got = judged(spark, urls, rules=(("allow", "site.test/good"), ("block", "site.test/bad")))
    right = [(r.verdict == "block") == bad for r, bad in zip(got[200:], kinds[200:])]
    assert all(r.rule is None for r in got[200:]) and sum(right) / len(right) > 0.95


def test_lexical_features_tell_where_suffixes_cannot(spark):
    """Both kinds of made-up URLs are under every suffix, so only their spelling tells them apart."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        bad, suffix = rng.random() < 0.5, rng.choice(["one", "two", "six"])
        host = f"{'evil' if bad else 'good'}.test" if i < 600 else f"home.{suffix}"
        spelled = bad != (rng.random() < 0.05)
        tail = "".join(rng.choices("0123456789" if spelled else "abcdefgh", k=rng.randint(6, 14)))
        rows.append((f"http://w{i % 50}.{host}/{tail}", bad, spelled))
    got = judged(spark, [url for url, _, _ in rows], rules=(("allow", "good.test/"), ("block", "evil.test/")))
    assert sum((r.verdict == "block") == spelled for r, (_, _, spelled) in zip(got[600:], rows[600:])) >= 285


def test_nothing_to_learn_from(spark):
    assert judged(spark, []) == []
    assert [(r.verdict, r.block_probability) for r in judged(spark, ["http://a.net/", None])] == [("allow", None)] * 2
    with pytest.raises(StopIteration):
        next(r for r in judged(spark, ["http://a.org/"], rules=()) if r.rule)
