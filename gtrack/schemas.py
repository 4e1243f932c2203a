"""Declared schemas for stored tracks and for the flat canonical tables.

Stored tracks are read with these schemas instead of inferring them, so that a
contig named ``20`` or ``01`` stays text and a missing required column is an
error rather than a silent column of nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

ALIGNMENT = "Alignment"
REFERENCE = "Reference"
VARIANTS = "Variants"
KINDS = (ALIGNMENT, REFERENCE, VARIANTS)

# Stored layouts, as written by conversion tools. Flat column names.
STORED_ALIGNMENTS = T.StructType(
    [
        T.StructField("readName", T.StringType()),
        T.StructField("contigName", T.StringType()),
        T.StructField("contigLength", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("qual", T.StringType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("readPaired", T.BooleanType()),
        T.StructField("properPair", T.BooleanType()),
        T.StructField("readMapped", T.BooleanType()),
        T.StructField("mateMapped", T.BooleanType()),
        T.StructField("readNegativeStrand", T.BooleanType()),
        T.StructField("mateNegativeStrand", T.BooleanType()),
        T.StructField("firstOfPair", T.BooleanType()),
        T.StructField("secondOfPair", T.BooleanType()),
        T.StructField("secondaryAlignment", T.BooleanType()),
        T.StructField("supplementaryAlignment", T.BooleanType()),
        T.StructField("failedVendorQualityChecks", T.BooleanType()),
        T.StructField("duplicateRead", T.BooleanType()),
        T.StructField("mateContigName", T.StringType()),
        T.StructField("mateContigLength", T.LongType()),
        T.StructField("mateAlignmentStart", T.LongType()),
        T.StructField("inferredInsertSize", T.LongType()),
        T.StructField("recordGroupName", T.StringType()),
        T.StructField("recordGroupSample", T.StringType()),
        T.StructField("attributes", T.StringType()),
    ]
)

STORED_FRAGMENTS = T.StructType(
    [
        T.StructField("contigName", T.StringType()),
        T.StructField("contigLength", T.LongType()),
        T.StructField("fragmentStartPosition", T.LongType()),
        T.StructField("fragmentNumber", T.IntegerType()),
        T.StructField("numberOfFragmentsInContig", T.IntegerType()),
        T.StructField("fragmentSequence", T.StringType()),
    ]
)

STORED_VARIANTS = T.StructType(
    [
        T.StructField("contigName", T.StringType()),
        T.StructField("contigLength", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("referenceAllele", T.StringType()),
        T.StructField("alternateAllele", T.StringType()),
        T.StructField("variantErrorProbability", T.IntegerType()),
        T.StructField("isSomatic", T.BooleanType()),
    ]
)

STORED = {ALIGNMENT: STORED_ALIGNMENTS, REFERENCE: STORED_FRAGMENTS, VARIANTS: STORED_VARIANTS}

# Columns a stored track must have for its kind to be served.
REQUIRED_COLUMNS = {
    ALIGNMENT: (
        "contigName", "start", "end", "readName", "sequence", "qual", "cigar", "mapq",
        "mateAlignmentStart", "recordGroupName",
    ),
    REFERENCE: (
        "contigName", "contigLength", "fragmentStartPosition", "fragmentNumber",
        "numberOfFragmentsInContig", "fragmentSequence",
    ),
    VARIANTS: ("contigName", "start", "end", "referenceAllele", "alternateAllele"),
}

# Flat canonical tables produced by the readers and consumed by every operator.
ALIGNMENTS = T.StructType(
    [
        T.StructField("read_name", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("contig", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("mate_contig", T.StringType()),
        T.StructField("mate_start", T.LongType()),
        T.StructField("insert_size", T.LongType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("qual", T.StringType()),
        T.StructField("read_group", T.StringType()),
        T.StructField("contig_length", T.LongType()),
    ]
)

FRAGMENTS = T.StructType(
    [
        T.StructField("contig", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("fragment_number", T.IntegerType()),
        T.StructField("fragment_count", T.IntegerType()),
        T.StructField("contig_length", T.LongType()),
        T.StructField("sequence", T.StringType()),
    ]
)

VARIANT_ROWS = T.StructType(
    [
        T.StructField("contig", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("ref_allele", T.StringType()),
        T.StructField("alt_allele", T.StringType()),
    ]
)

CANONICAL = {ALIGNMENT: ALIGNMENTS, REFERENCE: FRAGMENTS, VARIANTS: VARIANT_ROWS}

# Raw text tables: one row per line of a file.
LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("contig", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("track_type", T.StringType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
