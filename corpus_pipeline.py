"""From raw documents to a tokenised training mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
works on everything its predecessor kept; all but the last return the columns
of the documents they were given. ``run`` writes every step's result to the
shared folder and reads it again, so a lost executor never costs more than the
step at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtrack.llm import byte_bpe, jobs, language_id, line_dedup, simhash, source_mixing
from gtrack.plans.workspace import written_table

#: Bytes of rows that Spark hands to a Python worker at once.
_PYTHON_BATCH = "2m"


def _small_python_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches, in this session from now on.

    Spark's own limit is 10,000 rows or 64 MB. An executor holds such a batch
    several times for each core, and idle workers keep much of that memory
    through the later steps.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _PYTHON_BATCH)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    _small_python_batches(spark)
    return language_id.identify_languages(docs).where("accepted").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites carry; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _small_python_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return source_mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to.

    The ids are written in between. In one job, each core would run a Python
    worker for either step at the same time, each with a vocabulary of its own.
    """
    _small_python_batches(spark)
    ranks = jobs.rank_file()
    encoded = written_table(byte_bpe.encode_documents(docs, ranks), "token-ids")
    return byte_bpe.decode_documents(encoded, ranks)


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", one_of_near_duplicates),
    ("source mixing", weighted_mix),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
