"""Merkle-tree fingerprints of documents.

A text is a tree: its sections are its lines, and a section's paragraphs are
the stretches that end with punctuation, so prose kept on one line still
divides. Paragraphs are the leaves. Each node's digest covers its children's,
and the root covers the text, so equal roots mean equal texts, and where roots
differ only the differing sections need a look to find the edited paragraphs.

The fingerprint is the tree as text: the root's 32 hex digits, a colon, then
the sections separated by semicolons, each a list of its paragraphs' 8-digit
digests separated by commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A paragraph ends behind punctuation and white space, where a control character marks the cut.
_PARAGRAPH_END, _CUT = r"[.,;:!?|][^\S\n]", "\x1f"


def _section(line: Column) -> Column:
    digests = F.transform(F.split(line, _CUT), lambda p: F.substring(F.concat(F.lit("0000000"), F.hex(F.xxhash64(p))), -8, 8))
    return F.concat_ws(",", digests)


def with_fingerprints(texts: DataFrame, **columns: str) -> DataFrame:
    """``texts`` with a fingerprint, under each keyword's name, of the text column it gives; a null text counts as empty.

    The root also covers the text's length and its 64-bit hash, so two texts
    whose short paragraph digests happen to agree still differ in it.
    """
    trees = {}
    for name, column in columns.items():
        whole = F.coalesce(column, F.lit(""))
        marked = F.regexp_replace(whole, _PARAGRAPH_END, f"$0{_CUT}")
        trees[f"_{name}_tree"] = F.concat_ws(";", F.transform(F.split(marked, "\n"), _section))
        trees[f"_{name}_whole"] = F.concat_ws(":", F.length(whole), F.xxhash64(whole))
    # The trees are columns of their own, so that root and fingerprint share one evaluation.
    grown = texts.withColumns(trees)
    return grown.withColumns({
        name: F.concat_ws(":", F.substring(F.sha2(F.concat_ws(":", f"_{name}_whole", f"_{name}_tree"), 256), 1, 32), f"_{name}_tree")
        for name in columns
    }).drop(*trees)


def root(fingerprint: Column) -> Column:
    return F.substring(fingerprint, 1, 32)


def _sections(fingerprint: Column) -> Column:
    return F.split(F.substr(fingerprint, F.lit(34)), ";")


def _paragraphs(fingerprint: Column) -> Column:
    return F.array_distinct(F.split(F.translate(F.substr(fingerprint, F.lit(34)), ";", ","), ","))


def likeness(a: Column, b: Column) -> Column:
    """Share of different paragraphs that two fingerprints have in common, from 0 to 1; 1 for equal roots."""
    left, right = _paragraphs(a), _paragraphs(b)
    shared = 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    return F.when(root(a) == root(b), 1.0).otherwise(shared)


def edited_paragraphs(versions: DataFrame) -> DataFrame:
    """``doc_id, section, paragraph``: places, from 0, of the paragraphs that an edit changed or added.

    ``versions`` has ``doc_id, before, after``, one row per document. Equal
    roots end the search at once, and sections found unchanged in the old
    version are not searched.
    """
    changed = versions.where(root(F.col("before")) != root(F.col("after")))
    old_sections = changed.select("doc_id", F.explode(_sections(F.col("before"))).alias("digests"))
    old = changed.select("doc_id", F.explode(_paragraphs(F.col("before"))).alias("digest"))
    sections = changed.select("doc_id", F.posexplode(_sections(F.col("after"))).alias("section", "digests"))
    paragraphs = sections.join(old_sections, ["doc_id", "digests"], "left_anti").select(
        "doc_id", "section", F.posexplode(F.split("digests", ",")).alias("paragraph", "digest")
    )
    return paragraphs.join(old, ["doc_id", "digest"], "left_anti").select("doc_id", "section", "paragraph")


def compare_versions(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text, edited, next_text``) by fingerprint, with each text's likeness to its edited version and to the next one.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty. Every row gives one
    result.
    """
    prints = with_fingerprints(
        docs.select("doc_id", "text", "edited", "next_text"), fingerprint="text", edited_fingerprint="edited", next_print="next_text"
    ).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "next_print",
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"),
    )
