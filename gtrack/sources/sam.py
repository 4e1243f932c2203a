"""SAM text to canonical alignment rows.

Works on numbered lines (``file_path, line_no, line``), one SAM file per
``file_path``. Records are independent rows, so parsing is a narrow
projection; the only join attaches each file's ``@SQ`` lengths, a table with
one row per file and contig.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtrack import schemas as S
from gtrack.functions.cigar import reference_span

INTEGER = r"^-?[0-9]+$"


def once(value: Column) -> Column:
    """``value`` as a column computed once per row.

    A one-element explode is a generator: filters on its output cannot be
    pushed beneath it and so never re-inline (and re-evaluate) the expression.
    """
    return F.explode(F.array(value))


def _clean(lines: DataFrame) -> DataFrame:
    """Remove one trailing carriage return and drop empty lines."""
    line = F.col("line")
    trimmed = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return lines.select("file_path", "line_no", once(trimmed).alias("line")).where(F.col("line") != "")


def _header_field(fields: Column, tag: str) -> Column:
    """Value of ``TAG:value`` among the tab-separated fields of a header line."""
    hit = F.filter(fields, lambda f: f.startswith(tag + ":"))
    return F.substr(F.get(hit, 0), F.lit(len(tag) + 2))


def sequence_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, contig, contig_length`` of every ``@SQ`` header line."""
    sq = _clean(lines).where(F.col("line").startswith("@SQ"))
    fields = F.split(F.col("line"), "\t")
    return sq.select(
        "file_path", "line_no",
        _header_field(fields, "SN").alias("contig"),
        _header_field(fields, "LN").try_cast("long").alias("contig_length"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_path, ref_index, contig, contig_length, sort_order, read_groups`` from each file's header."""
    clean = _clean(lines).where(F.col("line").startswith("@"))
    fields = F.split(F.col("line"), "\t")
    per_file = clean.groupBy("file_path").agg(
        F.min(F.when(F.col("line").startswith("@HD"), F.struct("line_no", _header_field(fields, "SO").alias("so"))))
        .alias("_hd"),
        F.count(F.when(F.col("line").startswith("@RG"), F.lit(1))).cast("int").alias("read_groups"),
    )
    # @SQ lines of one file: the numbering window is bounded by that file's contig count.
    order = Window.partitionBy("file_path").orderBy("line_no")
    sq = sequence_lines(lines).select(
        "file_path", (F.row_number().over(order) - 1).cast("int").alias("ref_index"), "contig", "contig_length"
    )
    return sq.join(per_file, "file_path", "left").select(
        "file_path", "ref_index", "contig", "contig_length", F.col("_hd")["so"].alias("sort_order"), "read_groups"
    )


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def _split_records(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Lines after the header with their tab-separated fields ``f``, and whether they are well-formed records."""
    body = _clean(lines).where(~F.col("line").startswith("@"))
    tagged = body.select("file_path", "line_no", "line", once(F.split(F.col("line"), "\t")).alias("f"))
    numeric_ok = F.lit(True)
    # FLAG and MAPQ become 32-bit columns, POS, PNEXT and TLEN 64-bit ones.
    for i, kind in ((1, "int"), (3, "long"), (4, "int"), (7, "long"), (8, "long")):
        numeric_ok = numeric_ok & _field(i).rlike(INTEGER) & _field(i).try_cast(kind).isNotNull()
    return tagged, (F.size("f") >= 11) & F.coalesce(numeric_ok, F.lit(False))


OPTIONAL_TAG = r"^[A-Za-z][A-Za-z0-9]:[AifZHB]:"


def optional_tags(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tags, quarantine)``: every optional field of the well-formed records.

    ``tags`` has ``file_path, line_no, position, read_name, tag, type, value``,
    positions counted from 1. Fields that don't read ``TAG:TYPE:VALUE`` go to
    ``quarantine`` as ``file_path, line_no, position, field``.
    """
    tagged, well_formed = _split_records(lines)
    fields = tagged.where(well_formed).select(
        "file_path", "line_no", _field(0).alias("read_name"), F.posexplode(F.slice("f", 12, F.size("f"))).alias("i", "field")
    ).withColumn("position", F.col("i") + 1)
    is_tag = F.col("field").rlike(OPTIONAL_TAG)
    tags = fields.where(is_tag).select(
        "file_path", "line_no", "position", "read_name", F.substring("field", 1, 2).alias("tag"),
        F.substring("field", 4, 1).alias("type"), F.substr("field", F.lit(6)).alias("value"),
    )
    return tags, fields.where(~is_tag).select("file_path", "line_no", "position", "field")


def parse_sam(lines: DataFrame, keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(alignments, quarantine)`` from numbered SAM lines.

    A record needs at least 11 tab-separated fields with integer FLAG, POS,
    MAPQ, PNEXT and TLEN; anything else goes to ``quarantine`` as
    ``file_path, line_no, line, reason``. ``keep_file=True`` keeps the
    ``file_path`` column on the alignment rows.
    """
    tagged, well_formed = _split_records(lines)
    reason = F.when(F.size("f") < 11, F.lit("fewer_than_11_fields")).otherwise(F.lit("non_integer_field"))
    quarantine = tagged.where(~well_formed).select("file_path", "line_no", "line", reason.alias("reason"))

    records = tagged.where(well_formed)
    rname = _field(2)
    contig = F.when(rname != "*", rname)
    pos = _field(3).cast("long")
    start = F.when((pos != 0) & contig.isNotNull(), pos - 1)
    cigar = F.when(_field(5) != "*", _field(5))
    mapq = _field(4).cast("int")
    rnext = _field(6)
    pnext = _field(7).cast("long")
    tags = F.slice("f", 12, F.size("f"))
    rg = F.filter(tags, lambda t: t.startswith("RG:Z:"))
    parsed = records.select(
        "file_path",
        _field(0).alias("read_name"),
        _field(1).cast("int").alias("flag"),
        contig.alias("contig"),
        start.alias("start"),
        (start + reference_span(cigar)).alias("end"),
        F.when(mapq != 255, mapq).alias("mapq"),
        cigar.alias("cigar"),
        F.when(rnext == "=", contig).when(rnext != "*", rnext).alias("mate_contig"),
        F.when(pnext != 0, pnext - 1).alias("mate_start"),
        _field(8).cast("long").alias("insert_size"),
        F.when(_field(9) != "*", _field(9)).alias("sequence"),
        F.when(_field(10) != "*", _field(10)).alias("qual"),
        F.substr(F.get(rg, 0), F.lit(6)).alias("read_group"),
    )
    lengths = sequence_lines(lines).groupBy("file_path", "contig").agg(F.max("contig_length").alias("contig_length"))
    out_cols = (["file_path"] if keep_file else []) + S.column_names(S.ALIGNMENTS)
    alignments = parsed.join(lengths, ["file_path", "contig"], "left").select(*out_cols)
    return alignments, quarantine
