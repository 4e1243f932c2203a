"""FASTA text to reference fragments, and the FASTA index of each file.

A line's contig and base offset depend on every earlier line of its file.
Both come from a blocked scan over line numbers (see
:mod:`gtrack.plans.prefix`): the last header at or before a line names its
contig, and a running base count gives its offset. Lines are then cut at
fragment boundaries and the pieces of each fragment, at most one fragment
length of bases, are joined in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.plans.prefix import DEFAULT_BLOCK, blocked_scan

DEFAULT_FRAGMENT_LENGTH = 10_000


def _scanned(lines: DataFrame, block_size: int) -> DataFrame:
    """Lines with contig, base and byte positions carried from earlier lines of the file."""
    text = F.regexp_replace("line", "\r+$", "")
    tagged = lines.select(
        "file_path", "line_no", "line",
        text.alias("text"),
        F.col("line").startswith(">").alias("is_header"),
    ).select(
        "*",
        F.when(F.col("is_header"), F.regexp_extract("text", r"^>(\S*)", 1)).alias("name"),
        F.when(~F.col("is_header"), F.length("text")).otherwise(F.lit(0)).cast("long").alias("bases"),
        (F.octet_length("line") + F.lit(1)).cast("long").alias("bytes"),
    )
    return blocked_scan(
        tagged, "file_path", "line_no",
        sums={"bases": F.col("bases"), "bytes": F.col("bytes")},
        maxes={"header": F.when(F.col("is_header"), F.col("line_no"))},
        block_size=block_size,
    )


def _with_contigs(scanned: DataFrame) -> DataFrame:
    """Sequence lines joined to the header that opens their contig."""
    headers = scanned.where("is_header").select(
        "file_path",
        F.col("line_no").alias("header_upto"),
        F.col("name").alias("contig"),
        F.col("bases_before").alias("_contig_base0"),
        F.col("line_no").alias("header_line"),
    )
    seq = scanned.where(~F.col("is_header") & F.col("header_upto").isNotNull())
    return seq.join(headers, ["file_path", "header_upto"]).withColumn(
        "offset", F.col("bases_before") - F.col("_contig_base0")
    )


def fasta_fragments(lines: DataFrame, fragment_length: int = DEFAULT_FRAGMENT_LENGTH,
                    block_size: int = DEFAULT_BLOCK, keep_file: bool = False) -> DataFrame:
    """Canonical fragments from numbered FASTA lines (one file per ``file_path``).

    Contigs are named by the text after ``>`` up to the first white space.
    Fragments are ``fragment_length`` bases, the last one shorter, numbered
    from 0; letter case is kept. A contig with no bases gives no rows.
    """
    F_ = fragment_length
    seq = _with_contigs(_scanned(lines, block_size)).where(F.col("bases") > 0)
    first_frag = F.floor(F.col("offset") / F_).cast("int")
    last_frag = F.floor((F.col("offset") + F.col("bases") - 1) / F_).cast("int")
    pieces = seq.select(
        "file_path", "contig", "offset", "text",
        F.explode(F.sequence(first_frag, last_frag)).alias("fragment_number"),
    )
    lo = F.greatest(F.col("fragment_number").cast("long") * F_, F.col("offset"))
    hi = F.least((F.col("fragment_number").cast("long") + 1) * F_, F.col("offset") + F.length("text"))
    pieces = pieces.select(
        "file_path", "contig", "fragment_number", lo.alias("at"),
        F.substring("text", (lo - F.col("offset") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )
    fragments = pieces.groupBy("file_path", "contig", "fragment_number").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("_pieces")
    ).select(
        "file_path", "contig", "fragment_number",
        F.array_join(F.transform("_pieces", lambda p: p["piece"]), "").alias("sequence"),
    )
    totals = seq.groupBy("file_path", "contig").agg(F.sum("bases").cast("long").alias("contig_length"))
    start = F.col("fragment_number").cast("long") * F_
    out = fragments.join(totals, ["file_path", "contig"]).select(
        "file_path",
        "contig",
        start.alias("start"),
        (start + F.length("sequence")).cast("long").alias("end"),
        F.col("fragment_number").cast("int"),
        F.ceil(F.col("contig_length") / F.lit(F_)).cast("int").alias("fragment_count"),
        "contig_length",
        "sequence",
    )
    return out.select(*(["file_path"] if keep_file else []), *S.column_names(S.FRAGMENTS))


def fasta_index(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``file_path, contig, length, offset, line_bases, line_width`` per contig.

    ``offset`` is the byte position of the contig's first sequence line, with
    every line followed by one newline byte and carriage returns counted as
    bytes; empty lines count only in offsets.
    """
    scanned = _scanned(lines, block_size)
    seq = _with_contigs(scanned).where(F.col("bases") > 0)
    per = seq.groupBy("file_path", "header_line").agg(
        F.sum("bases").cast("long").alias("length"),
        F.min(F.struct("line_no", "bytes_before", "bases", "bytes")).alias("_first"),
    )
    headers = scanned.where("is_header").select("file_path", F.col("line_no").alias("header_line"), F.col("name").alias("contig"))
    return headers.join(per, ["file_path", "header_line"], "left").select(
        "file_path", "contig",
        F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length"),
        F.col("_first")["bytes_before"].cast("long").alias("offset"),
        F.col("_first")["bases"].cast("int").alias("line_bases"),
        F.col("_first")["bytes"].cast("int").alias("line_width"),
    )
