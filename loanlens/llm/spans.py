"""Detect, redact and summarise labelled spans in a text column."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from loanlens.llm.texts import map_texts

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_FINDINGS_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("redacted", pa.string())])
_FINDINGS_DDL = (
    "spans array<struct<kind: string, start: int, end: int>>, redacted string"
)


class Span(NamedTuple):
    """A labelled range ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace sorted spans with placeholders such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_documents(docs: DataFrame, detector: Callable[[str], list[Span]]) -> DataFrame:
    """Run ``detector`` on each document and return doc_id, the spans and the redacted text."""

    def scan(texts: pa.Array) -> pa.Array:
        findings = ((text, detector(text)) for text in texts.to_pylist())
        rows = [
            (spans, redact(text, spans) if spans else None) for text, spans in findings
        ]
        return pa.array(rows, _FINDINGS_TYPE)

    scanned = docs.select(
        "doc_id", "text", map_texts(scan, _FINDINGS_DDL, "text").alias("found")
    )
    redacted = coalesce("found.redacted", "text")
    return scanned.select("doc_id", "found.spans", redacted.alias("redacted"))


def _serialize_spans(spans: Column) -> Column:
    serialized = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(serialized, ",")


def summarise(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Build an audit record for each scanned document, without any sensitive text.

    Returns doc_id, an ``n_<kind>`` count for each base kind, a ``base_sha256`` hash of the spans
    of those kinds, and ``spans``, which lists all spans as ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _serialize_spans(col("spans")).alias("spans"),
    )
