"""Table-level jobs over a folder with ``documents``, ``pages`` and ``embeddings``.

Each takes ``(spark, tables)``, applies one operator to the whole table and
returns its result; digests stand for texts and spans where results are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtrack.llm import (
    byte_bpe, collocations, language_id, line_dedup, personal_data, secret_scan, simhash, source_mixing, suffix_dedup, text_spans, url_filter, vector_search,
)


def rank_file(folder: str | None = None) -> str:
    """Rank file of the multilingual vocabulary, in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, tables, "pages"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that many sites carry."""
    return line_dedup.remove_boilerplate(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    return vector_search.exact_top_k(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix weighted by source takes from every document."""
    mixed = source_mixing.mix_sources(_table(spark, tables, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    ranks = rank_file(tokenizer_dir)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, tables, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of secrets in all documents, with counts and a digest of the plain patterns' part."""
    spans = F.col("spans")
    return secret_scan.scan_secrets(_table(spark, tables, "documents")).select(
        "doc_id", *[text_spans.count_of(spans, kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(text_spans.joined(text_spans.plain(spans)), 256).alias("base_sha256"), text_spans.joined(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, tables, "documents"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in all documents, with counts and a digest of the plain patterns' part."""
    spans = F.col("spans")
    return personal_data.scan_personal_data(_table(spark, tables, "documents")).select(
        "doc_id", *[text_spans.count_of(spans, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(text_spans.joined(text_spans.plain(spans)), 256).alias("base_sha256"), text_spans.joined(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, how sure it is, and whether that suffices to keep the document."""
    languages = language_id.identify_languages(_table(spark, tables, "documents"))
    return languages.select("doc_id", "lang", "source", "language", "probability", "accepted")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of two or three words that hold together best, for each language."""
    return collocations.mine_collocations(_table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What all documents lose to passages of earlier ones, and a digest of the rest."""
    return suffix_dedup.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
