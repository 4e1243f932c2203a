"""Equal roots, located edits and likeness."""

from pyspark.sql import functions as F

from gtrack.llm.text_tree import compare_versions, edited_paragraphs, likeness, with_fingerprints

TEXT = "First part, second part. Third part.\nA new line; with more. And more still.\nThe end."


def test_edits_are_located(spark):
    versions = [TEXT, TEXT.replace("with", "WITH"), TEXT + "\nAdded.", TEXT.replace(" ", "  ", 1), "The end.\n" + TEXT, "", None]
    rows = spark.createDataFrame([(i, TEXT, v) for i, v in enumerate(versions)], "doc_id int, old string, new string")
    prints = with_fingerprints(rows, before="old", after="new")
    edits = sorted(map(tuple, edited_paragraphs(prints).collect()))
    assert edits == [(1, 1, 1), (2, 3, 0), (3, 0, 0), (5, 0, 0), (6, 0, 0)]
    got = prints.select("*", likeness(F.col("before"), F.col("after")).alias("near")).orderBy("doc_id").collect()
    assert [r.before == r.after for r in got] == [True] + [False] * 6 and got[5].after == got[6].after
    assert got[0].near == 1 and 0.8 < got[1].near < 1 and got[5].near == 0


def test_versions_of_documents(spark, prose):
    rows = []
    for i in range(50):
        text, after = prose(i, 300), prose(i + 1, 300)
        rows.append((i, text, text[: len(text) - len(text) // 2] + after[: len(text) // 2], after))
    rows += [(90, None, None, ""), (91, "x" * 300_000, "x" * 299_999 + "y", None), rows[0]]
    got = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert all(0.35 < by_id[i].near_edited < 0.75 and by_id[i].near_next < by_id[i].near_edited for i in range(50))
    assert by_id[90].near_edited == by_id[90].near_next == 1 and by_id[90].n_chars == 0 and by_id[91].near_edited == 0
