"""Text files as numbered lines: ``file_path, line_no, line``.

Spark's text reader splits large files across tasks at line boundaries. Each
line keeps the byte offset of its split (``_metadata.file_block_start``) and
its position inside the split (a monotonically increasing id taken at the
scan). Lines are counted per split, the counts are summed in split order per
file (one row per split), and each line's number is its split's offset plus
its position. The line order never depends on task scheduling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` with its one-based line number."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` from rows tagged with their split start and scan position."""
    splits = raw.groupBy("file_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # One row per split of a file.
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["file_path", "_split"])
    return numbered.select(
        "file_path",
        (F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )


def file_extension(file_path: F.Column) -> F.Column:
    """Lower-cased text after the last dot of the file name, or null without a dot."""
    name = F.element_at(F.split(file_path, "/"), -1)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))
