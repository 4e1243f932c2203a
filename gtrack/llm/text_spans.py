"""Applying a span finder to every text of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Code points ``start`` to ``end``, exclusive; ``plain`` if the kind's own pattern found it, not the wider method."""

    kind: str
    start: int
    end: int
    plain: bool = True


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(s.start < end and start < s.end for s in spans)


def with_spans(docs: DataFrame, find: Callable[[str], list[Span]]) -> DataFrame:
    """``doc_id, spans``: what ``find`` reports for every row's whole ``text``, in its order; a null text is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPANS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>"
    )


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def plain(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["plain"])


def count_of(spans: Column, kind: str) -> Column:
    """Plain spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
