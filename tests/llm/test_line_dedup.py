"""Boilerplate removal against exact counts in plain Python."""

from pyspark.sql import functions as F

from gtrack.llm.line_dedup import remove_boilerplate


def plain_removal(rows, min_sites):
    sites, first = {}, {}
    for i, text, _, source in rows:
        for at, line in enumerate((text or "").split("\n")):
            if key := line.strip(" "):
                sites.setdefault(key, set()).add(source or "")
                first[key] = min(first.get(key, (i, at)), (i, at))
    out = {}
    for i, text, _, _ in rows:
        kept = [
            line for at, line in enumerate((text or "").split("\n"))
            if not (key := line.strip(" ")) or len(sites[key]) < min_sites or first[key] == (i, at)
        ]
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_equals_exact_counts_around_the_threshold(documents, prose):
    rows = []
    for i in range(60):
        shared = [f"shared by {k} sites" for k in range(1, 12) if i % 12 < k]
        own = [prose(i, 12), "", "  "]
        lines = [*shared, *own, *shared[:1], "seen twice " + str(i)]
        rows.append((i, "\n".join(lines[i % 3:] + lines[:i % 3]), "en", None if i % 12 == 3 else f"s{i % 12}"))
    rows += [(100, None, "en", "s1"), (101, "", "en", "s2"), (102, "shared by 9 sites", "en", "s3"), (103, "\n\n", None, None)]
    for min_sites in (2, 5, 9):
        got = {r.doc_id: r.text for r in remove_boilerplate(documents(rows), min_sites).collect()}
        assert got == plain_removal(rows, min_sites)


def test_many_sites_and_extra_columns(documents):
    rows = [(i, f"own {i}\nterms of use", "en", f"site{i}") for i in range(300)]
    docs = documents(rows).withColumn("removed_lines", F.lit("x")).withColumn("count", F.lit(1))
    got = remove_boilerplate(docs.union(docs.where("doc_id in (0, 5)")), 250)
    assert sorted(got.columns) == sorted(docs.columns)
    texts = sorted((r.doc_id, r.text, r.removed_lines) for r in got.collect())
    assert texts[:2] == [(0, "own 0\nterms of use", 0)] * 2 and texts[2] == (1, "own 1", 1) and len(texts) == 302


def test_empty_table(documents):
    assert remove_boilerplate(documents([])).count() == 0
