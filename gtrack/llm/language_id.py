"""Language identification by fusing evidence with Bayes' rule.

Four kinds of evidence speak for a document's language: its text, by the
likelihood of its character trigrams; the language its markup declares; its
address's suffix; and what else its host publishes. Trigram models are fitted
on a bounded sample of documents that declare a language. Host priors come
from one grouped aggregation over all documents and are smoothed level by
level: a host leans on its registered domain, that on its suffix, and that on
the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtrack.plans.workspace import written_table

#: Documents per language the trigram model is fitted on, at most.
TRAINING_DOCS = 1000
UNKNOWN = "und"
_BUCKETS = 1 << 15
_CHARS = 1 << 20
_DRAWS = 1 << 40
#: Trigrams a training document counts for at most, so that a long one with a wrong declaration can't spoil a model.
_WEIGHT = 2000
#: A character is in three trigrams, so a third of them count; beyond this many, a text gains no more certainty.
_EVIDENCE_TRIGRAMS = 40
#: Chance that markup names the true language.
_DECLARED_RIGHT = 0.8
#: Documents' worth of trust that a level of the host hierarchy puts in the level above.
_PRIOR_DOCS = 10.0
#: A document's share in a language that no number of documents adds up to anything.
_NO_SHARE = 1e-12


def _trigrams(text: str | None) -> np.ndarray:
    """Hashed trigrams of the letters of a text, with every run of other characters as one space."""
    codes = []
    text = text or ""
    for at in range(0, len(text), _CHARS):
        part = f" {text[at:at + _CHARS].lower()} "
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points[(points < 97) | ((points > 122) & (points < 192))] = 32
        points = points[(points != 32) | np.concatenate(([True], points[:-1] != 32))]
        mixed = (points[:-2] * 961 + points[1:-1] * 31 + points[2:]) * 2654435761
        codes.append((mixed >> 12) % _BUCKETS)
    return np.concatenate(codes) if codes else np.zeros(0, np.int64)


def _main_language(declared: Column) -> Column:
    """``en`` for ``en-US`` and ``EN_gb``; empty for what isn't a language code.

    Codes have two or three letters. Private names, which start with x or i and a hyphen, keep their next part.
    """
    return F.regexp_extract(F.lower(F.trim(declared)), r"^(?:[a-z]{2,3}|[xi]-[a-z0-9]{1,8})(?![^-_])", 0)


def fit_trigrams(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of every trigram bucket in each, from documents with a declared language."""
    declared = docs.where(F.trim("declared") != "")
    sizes = {r["declared"]: r["count"] for r in declared.groupBy("declared").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, _BUCKETS), np.float32)
    # About twice the documents needed have a small enough draw, so the exact choice sees few rows of a large language.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS))
    enough = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(_DRAWS, 2 * training_docs * _DRAWS // n + 1))])
    drawn = Window.partitionBy("declared").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = declared.where(draw < F.try_element_at(enough, F.col("declared"))).select("doc_id", "declared").withColumn(
        "_place", F.row_number().over(drawn)
    ).where(F.col("_place") <= training_docs).select("doc_id", "declared")
    sample = declared.select("doc_id", "declared", "text").join(written_table(ids.distinct(), "language-sample"), ["doc_id", "declared"], "left_semi")

    def count(parts):
        counts: dict[str, np.ndarray] = {}
        for part in parts:
            for language, text in zip(part["declared"], part["text"]):
                counts.setdefault(language, np.zeros(_BUCKETS, np.int64))
                codes = _trigrams(text)
                counts[language] += np.bincount(codes, minlength=_BUCKETS) * _WEIGHT // max(_WEIGHT, len(codes))
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"declared": language, "bucket": used, "n": found[used]})

    counted = sample.select("declared", "text").mapInPandas(count, "declared string, bucket long, n long")
    # At most one row for each language and bucket, whatever the size of the corpus.
    table = counted.groupBy("declared", "bucket").agg(F.sum("n").alias("n")).toPandas()
    found = dict(iter(table.groupby("declared")))
    likelihoods = np.empty((len(languages), _BUCKETS), np.float32)
    for i, language in enumerate(languages):
        counts = np.full(_BUCKETS, 0.1)
        if language in found:
            counts[found[language]["bucket"].to_numpy(int)] += found[language]["n"].to_numpy(float)
        likelihoods[i] = np.log(counts / counts.sum())
    return languages, likelihoods


def _text_posterior(table: np.ndarray):
    shared, n = np.ascontiguousarray(table.T), len(table)
    trust = np.log(_DECLARED_RIGHT / max((1 - _DECLARED_RIGHT) / max(1, n - 1), 1e-9))

    @F.pandas_udf("array<double>")
    def text_posterior(texts: pd.Series, stated: pd.Series) -> pd.Series:
        """Probability of each language by the text and the place of its declared language, from 1, or 0; null without letters."""
        found = []
        for text, place in zip(texts, stated):
            codes = _trigrams(text)
            if len(codes) < 1:
                found.append(None)
                continue
            mean = (np.bincount(codes, minlength=_BUCKETS) @ shared if len(codes) > _BUCKETS else shared[codes].sum(axis=0, dtype=np.float64)) / len(codes)
            evidence = mean * min(len(codes) / 3, _EVIDENCE_TRIGRAMS)
            if place > 0:
                evidence[int(place) - 1] += trust
            odds = np.exp(evidence - evidence.max())
            found.append(odds / odds.sum())
        return pd.Series(found, dtype=object)

    return text_posterior


def _levels(host: Column) -> list[Column]:
    """The host, its registered domain (the last two labels) and its suffix; a name without dots is only a host."""
    dotted = F.instr(host, ".") > 0
    return [
        F.coalesce(host, F.lit("")),
        F.when(dotted, F.substring_index(host, ".", -2)).otherwise(""),
        F.when(dotted, F.substring_index(host, ".", -1)).otherwise(""),
    ]


def _host_priors(scored: DataFrame, n: int) -> DataFrame:
    """``_host, _prior``: smoothed share of each language among the documents of every host."""
    names = ["_host", "_domain", "_suffix"]
    shares = scored.select(*names, F.posexplode("_posterior").alias("_at", "_share")).where(F.col("_share") > _NO_SHARE)
    hosts = written_table(shares.groupBy(*names, "_at").agg(F.sum("_share").alias("_share")), "language-hosts")

    def level(*keys: str) -> DataFrame:
        summed = hosts.groupBy(*keys, "_at").agg(F.sum("_share").alias("_share"))
        return summed.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("_at", "_share"))).alias("_own"), F.sum("_share").alias("_docs")
        )

    def smoothed(above: Column) -> Column:
        return F.transform(above, lambda up, i: (F.coalesce(F.try_element_at("_own", i), F.lit(0.0)) + _PRIOR_DOCS * up) / (F.col("_docs") + _PRIOR_DOCS))

    whole = np.zeros(n)
    for row in hosts.groupBy("_at").agg(F.sum("_share").alias("_share")).collect():
        whole[row["_at"]] = row["_share"]
    corpus = F.lit(((whole + _PRIOR_DOCS / n) / (whole.sum() + _PRIOR_DOCS)).tolist())
    suffixes = level("_suffix").select("_suffix", smoothed(corpus).alias("_above"))
    domains = level("_domain", "_suffix").join(suffixes, "_suffix").select("_domain", "_suffix", smoothed(F.col("_above")).alias("_above"))
    priors = level(*names).join(domains, ["_domain", "_suffix"]).select("_host", smoothed(F.col("_above")).alias("_prior"))
    return written_table(priors, "language-priors")


def identify_languages(
    docs: DataFrame, declared: str = "lang", host: str = "source", min_probability: float = 0.5,
    training_docs: int = TRAINING_DOCS,
) -> DataFrame:
    """``docs`` (``doc_id, text`` and any other columns) with ``language``, ``probability`` and ``accepted``.

    ``declared`` names the column with the language the markup states, of which
    only the main language counts, ``host`` the one with the address's host. Every row comes back. A text without
    letters, an empty or a null one has language ``und``, is not accepted and
    has a null probability; so has every row where no document declares a
    language. Missing declarations and hosts leave the other evidence to
    decide. Columns with the names of the results are replaced.
    """
    docs = docs.drop("language", "probability", "accepted")
    evidence = docs.withColumn("_declared", _main_language(F.col(declared)))
    languages, table = fit_trigrams(evidence.select("doc_id", "text", F.col("_declared").alias("declared")), training_docs)
    n = len(languages)
    if not n:
        return docs.select("*", F.lit(UNKNOWN).alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(False).alias("accepted"))
    names = F.array(*[F.lit(x) for x in languages])
    host_levels = dict(zip(("_host", "_domain", "_suffix"), _levels(F.col(host).cast("string"))))
    stated = F.coalesce(F.array_position(names, F.col("_declared")), F.lit(0))
    scored = evidence.withColumns(host_levels).withColumn("_posterior", _text_posterior(table)("text", stated))
    known = scored.where(F.col("_posterior").isNotNull()).select(*host_levels, "_posterior")
    fused = scored.join(_host_priors(known, n), "_host", "left").withColumn("_fused", F.zip_with("_posterior", "_prior", lambda own, share: own * share))
    most, total = F.array_max("_fused"), F.aggregate("_fused", F.lit(0.0), lambda total, share: total + share)
    judged = fused.withColumn("probability", most / total)
    return judged.select(
        *docs.columns,
        F.coalesce(F.get(names, (F.array_position("_fused", most) - 1).cast("int")), F.lit(UNKNOWN)).alias("language"),
        "probability", F.coalesce(F.col("probability") >= min_probability, F.lit(False)).alias("accepted"),
    )
