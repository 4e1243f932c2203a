"""Open stored tracks and map them to the flat canonical columns.

A track is one Parquet dataset of kind Alignment, Reference or Variants. The
readers check the stored columns against the kind (reading only Parquet
footers), then scan with a declared schema so that Catalyst can push region
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gtrack import schemas as S
from gtrack.plans.workspace import path_exists
from gtrack.functions.flags import pack_flags_expr


class MissingColumnsError(ValueError):
    """A stored track lacks columns its kind needs."""


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Top-level column names of a Parquet dataset (nested contig fields flattened), or None if absent."""
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        return None
    names = []
    for field in schema.fields:
        if field.name == "contig" and isinstance(field.dataType, T.StructType):
            names.extend(sub.name for sub in field.dataType.fields)
        else:
            names.append(field.name)
    return names


def layout_ok(columns: list[str] | None, kind: str) -> bool:
    return columns is not None and all(c in columns for c in S.REQUIRED_COLUMNS[kind])


def read_stored(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Scan a stored track with its declared schema, failing on missing needed columns.

    Both the flat layout and the nested one (a ``contig`` struct holding
    ``contigName`` and ``contigLength``) are accepted; the result is flat.
    """
    if kind not in S.STORED:
        raise ValueError(f"unknown track kind {kind!r}; expected one of {S.KINDS}")
    try:
        file_schema = spark.read.parquet(path).schema
    except AnalysisException as exc:
        raise FileNotFoundError(f"no track at {path}") from exc
    declared = S.STORED[kind]
    nested = "contig" in file_schema.fieldNames() and isinstance(file_schema["contig"].dataType, T.StructType)
    present = set(file_schema.fieldNames())
    if nested:
        present |= set(file_schema["contig"].dataType.fieldNames())
    missing = [c for c in S.REQUIRED_COLUMNS[kind] if c not in present]
    if missing:
        raise MissingColumnsError(f"track {path} of kind {kind} lacks columns {missing}")

    if not nested:
        read_schema = T.StructType([f for f in declared.fields if f.name in present])
        df = spark.read.schema(read_schema).parquet(path)
    else:
        df = spark.read.parquet(path)
        contig_fields = set(file_schema["contig"].dataType.fieldNames())
        cols = []
        for f in declared.fields:
            if f.name in ("contigName", "contigLength") and f.name in contig_fields:
                cols.append(F.col("contig")[f.name].cast(f.dataType).alias(f.name))
            elif f.name in present:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        df = df.select(*cols)
    # Optional columns that are absent become typed nulls.
    for f in declared.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*S.column_names(declared))


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalize_alignments(stored: DataFrame, with_sample: bool = False) -> DataFrame:
    """Stored alignment rows to canonical rows: one row each, repeats kept; if asked, with their ``sample``."""
    return stored.select(
        F.col("readName").alias("read_name"),
        pack_flags_expr().alias("flag"),
        F.col("contigName").alias("contig"),
        F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        F.col("mapq").cast("int").alias("mapq"),
        F.col("cigar"),
        F.col("mateContigName").alias("mate_contig"),
        F.col("mateAlignmentStart").cast("long").alias("mate_start"),
        F.col("inferredInsertSize").cast("long").alias("insert_size"),
        F.col("sequence"),
        F.col("qual"),
        _empty_to_null(F.col("recordGroupName")).alias("read_group"),
        F.col("contigLength").cast("long").alias("contig_length"),
        *([F.col("recordGroupSample").alias("sample")] if with_sample else []),
    )


def normalize_fragments(stored: DataFrame) -> DataFrame:
    """Stored fragments to canonical rows with a true end, start plus sequence length."""
    start = F.col("fragmentStartPosition").cast("long")
    return stored.select(
        F.col("contigName").alias("contig"),
        start.alias("start"),
        (start + F.length("fragmentSequence").cast("long")).alias("end"),
        F.col("fragmentNumber").cast("int").alias("fragment_number"),
        F.col("numberOfFragmentsInContig").cast("int").alias("fragment_count"),
        F.col("contigLength").cast("long").alias("contig_length"),
        F.col("fragmentSequence").alias("sequence"),
    )


def normalize_variants(stored: DataFrame) -> DataFrame:
    """Stored variants to canonical rows, one per alternate allele."""
    return stored.select(
        F.col("contigName").alias("contig"),
        F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        F.col("referenceAllele").alias("ref_allele"),
        F.col("alternateAllele").alias("alt_allele"),
    )


NORMALIZERS = {S.ALIGNMENT: normalize_alignments, S.REFERENCE: normalize_fragments, S.VARIANTS: normalize_variants}


def read_track(spark: SparkSession, path: str, kind: str, cache: bool = False) -> DataFrame:
    """Open a stored track of ``kind`` as canonical rows.

    A stored track written by :func:`gtrack.sources.writers.write_track` is
    already canonical and partitioned by contig; it is read with the canonical
    schema so contig names such as ``01`` stay text. ``cache=True`` keeps the
    rows in memory and on disk for repeated queries in one session; leave it
    off for one-off region queries, since filling a cache scans every column.
    """
    columns = stored_columns(spark, path)
    canonical = S.CANONICAL[kind]
    if columns is None:
        if not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
            raise FileNotFoundError(f"no track at {path}")
        columns = S.column_names(canonical)  # completely written, and without rows
    if all(c in columns for c in S.column_names(canonical)):
        df = spark.read.schema(canonical).parquet(path).select(*S.column_names(canonical))
    else:
        df = NORMALIZERS[kind](read_stored(spark, path, kind))
    if cache:
        df = df.persist()
    return df
