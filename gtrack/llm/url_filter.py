"""URL verdicts from host rules, and from boosted trees where no rule fits.

A rule decides the URLs of its host and subdomains under its path. Those URLs
are labelled examples; gradient-boosted trees learn from their lexical features
(length, depth, digit ratio, entropy, parameter count and statistics of the
host's suffix) and judge the rest. The trees are fitted on a bounded sample;
the suffix statistics cover all URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtrack.plans.workspace import cut_lineage, written_table

ALLOW, BLOCK = "allow", "block"
#: Verdict and rule: a host, then the start of a path.
RULES = (
    (ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"),
)
#: Labelled URLs the trees are fitted on, at most.
TRAINING_ROWS = 20_000
_FEATURES = (
    "_length", "_depth", "_digit_ratio", "_entropy", "_parameters", "_suffix_length", "_suffix_pages", "_suffix_blocked",
)
#: Folds that labelled hosts are dealt into.
_FOLDS = 5
#: Weight of the overall share of blocked URLs in a suffix's own.
_PRIOR_ROWS = 20
#: Fewest URLs in a leaf, so that trees don't learn single mislabelled ones.
_LEAF_ROWS = 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits ``host`` and ``path``, or null."""
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    bits = F.aggregate(counts, F.lit(0.0), lambda total, c: total + F.when(c > 0, c * F.log2(c)).otherwise(0.0))
    return pages.select(
        "*",
        F.length(url).cast("double").alias("_length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("_depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("_digit_ratio"),
        (F.log2(n) - bits / n).alias("_entropy"),
        F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")).cast("double").alias("_parameters"),
        F.substring_index("host", ".", -1).alias("_suffix"),
        F.when(F.col("_ruled").isNotNull(), (F.col("_ruled.verdict") == BLOCK).cast("double")).alias("_label"),
    )


def _with_suffix_statistics(urls: DataFrame) -> DataFrame:
    """Pages of each suffix, and its smoothed share of blocked ones.

    Labelled hosts are dealt into folds, and a labelled URL's share comes from
    the other folds, so that it doesn't give away the URL's own label.
    """
    fold = F.when(F.col("_label").isNotNull(), F.pmod(F.xxhash64("host"), F.lit(_FOLDS)).cast("int"))
    urls = urls.withColumn("_fold", fold)
    by_fold = lambda column: F.array(*[F.coalesce(F.sum(F.when(F.col("_fold") == i, F.col(column))), F.lit(0.0)) for i in range(_FOLDS)])
    table = written_table(
        urls.withColumn("_one", F.lit(1.0)).groupBy("_suffix").agg(
            F.count(F.lit(1)).alias("_pages"), by_fold("_one").alias("_labelled"), by_fold("_label").alias("_blocked"),
        ), "url-suffixes",
    )
    whole = lambda column: F.aggregate(column, F.lit(0.0), lambda total, n: total + n)
    labelled, blocked = table.agg(F.sum(whole("_labelled")), F.sum(whole("_blocked"))).first()
    overall = (blocked or 0.0) / labelled if labelled else 0.0
    others = lambda column: whole(column) - F.coalesce(F.get(column, F.col("_fold")), F.lit(0.0))
    share = (others("_blocked") + overall * _PRIOR_ROWS) / (others("_labelled") + _PRIOR_ROWS)
    return urls.join(table, "_suffix", "left").withColumns({
        "_suffix_length": F.length("_suffix").cast("double"), "_suffix_pages": F.log1p("_pages"), "_suffix_blocked": share,
    })


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, training_rows: int = TRAINING_ROWS, seed: int = 7
) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every row of ``pages`` (``page_id, url``).

    ``rule`` is null where none fits, and the trees then decide; the
    probability is theirs, for ruled URLs too. If the rules leave fewer than
    two kinds of labelled URLs there is nothing to learn: the probability is
    null and unruled URLs are allowed. Null URLs and texts without ``://``
    have an empty host and path. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = _with_suffix_statistics(_lexical(parsed.withColumn("_ruled", _fitting_rule(rules))))
    urls = VectorAssembler(inputCols=list(_FEATURES), outputCol="_features").transform(urls)
    labelled = urls.where(F.col("_label").isNotNull()).select("_features", "_label", F.xxhash64(F.lit(seed), "url", "page_id").alias("_draw"))
    sample = cut_lineage(labelled.orderBy("_draw").limit(training_rows).coalesce(2))
    if sample.select("_label").distinct().count() == 2:
        trees = GBTClassifier(
            featuresCol="_features", labelCol="_label", maxDepth=4, maxIter=20, minInstancesPerNode=_LEAF_ROWS, seed=seed,
        ).fit(sample)
        urls = trees.transform(urls).withColumn("_block", vector_to_array("probability")[1])
    else:
        urls = urls.withColumn("_block", F.lit(None).cast("double"))
    judged = F.when(F.col("_block") > 0.5, BLOCK).otherwise(ALLOW)
    return urls.select(
        "page_id", "host", "path", F.col("_ruled.rule").alias("rule"),
        F.coalesce("_ruled.verdict", judged).alias("verdict"), F.col("_block").alias("block_probability"),
    )
