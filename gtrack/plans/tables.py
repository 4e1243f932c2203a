"""A folder of named Parquet tables, opened as canonical DataFrames.

Jobs address their inputs by table name inside one folder:
``<root>/<name>.parquet``. Track tables are read with declared schemas and
mapped to the canonical columns on the way in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gtrack import schemas as S
from gtrack.sources import tracks


@dataclass
class Tables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def stored(self, name: str, kind: str) -> DataFrame:
        return tracks.read_stored(self.spark, self.path(name), kind)

    # Canonical tracks of the standard table names.
    def alignments_stored(self) -> DataFrame:
        return self.stored("aligned_reads", S.ALIGNMENT)

    def alignments(self) -> DataFrame:
        return tracks.normalize_alignments(self.alignments_stored())

    def fragments(self) -> DataFrame:
        return tracks.normalize_fragments(self.stored("reference_fragments", S.REFERENCE))

    def variants(self) -> DataFrame:
        return tracks.normalize_variants(self.stored("called_variants", S.VARIANTS))

    def lines(self, name: str) -> DataFrame:
        return self.spark.read.schema(S.LINES).parquet(self.path(name))

    def requests(self) -> DataFrame:
        return self.spark.read.schema(S.REQUESTS).parquet(self.path("region_requests"))

    def catalog(self) -> DataFrame:
        return self.spark.read.schema(S.CATALOG).parquet(self.path("track_catalog"))
