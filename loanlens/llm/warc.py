"""Write pages to WARC archives and read archives that may contain segmented records.

A record's segments may span multiple files. They are grouped by the ID of the first segment, sorted
by segment number and validated against the declared total length before the HTTP message is
decoded. Unsegmented records are decoded map-side, without a shuffle.
"""

from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.llm.corpus import as_one_step, deduplicate_by_key, materialize
from loanlens.llm.texts import null_to_empty, chunk_slices
from loanlens.llm.warc_records import (
    RECORD_END,
    CorruptWarcError,
    Record,
    compute_digest,
    format_record,
    extract_http_payload,
    encode_chunked,
    parse_records,
)
from loanlens.operators.joins import lookup_join

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# Schema of a parsed record. Before decoding, ``payload`` holds the raw block or one segment of it.
_ROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "original_id": pa.string(),
        "segment": pa.int64(),
        "total_length": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class _RecordBuilder:
    """Serializes pages as WARC records."""

    date: str
    segment_bytes: int
    chunk_bytes: int

    def _record_id(self, page_id: int, digest: str, segment: int = 1) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{self.date}/{page_id}/{digest}/{segment}').urn}>"
        )

    def _records(self, page: dict) -> Iterator[bytes]:
        page_id = page["page_id"]
        original_page_id = page["original"]
        payload = page["html"].encode()
        digest = (
            compute_digest(payload)
            if original_page_id is None
            else b32encode(page["sha1"]).decode()
        )
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_CHARACTERS),
        }
        first_fields = {
            "WARC-Type": "response" if original_page_id is None else "revisit",
            "WARC-Record-ID": self._record_id(page_id, digest),
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original_page_id is not None:
            first_fields["WARC-Profile"] = _REVISIT_PROFILE
            first_fields["WARC-Refers-To"] = self._record_id(original_page_id, digest)
            yield format_record(first_fields, _HTTP_HEADER)
            return
        block = _HTTP_HEADER + encode_chunked(payload, self.chunk_bytes)
        segment_size = self.segment_bytes
        if len(block) > segment_size:
            first_fields["WARC-Segment-Number"] = 1
        yield format_record(first_fields, block[:segment_size])
        for segment_number, start in enumerate(
            range(segment_size, len(block), segment_size), 2
        ):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": self._record_id(page_id, digest, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": first_fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
            }
            if start + segment_size >= len(block):
                continuation_fields["WARC-Segment-Total-Length"] = len(block)
            yield format_record(
                continuation_fields, block[start : start + segment_size]
            )

    def record(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in chunk_slices(batch["html"]):
                pages = batch[batch_slice].to_pylist()
                records = [record for page in pages for record in self._records(page)]
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, original, sha1) for pages that duplicate the payload of a lower page_id."""
    large_pages = pages.where(octet_length("html") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha1("html")).alias("sha1")), "digests"
    )
    originals = digests.groupBy("sha1").agg(F.min("page_id").alias("original"))
    return lookup_join(digests, originals, "sha1").where("page_id != original")


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 256 << 20,
) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page_id is written as a
    response record and the rest as revisit records that refer to it. Responses use HTTP chunks of
    ``chunk_bytes`` and WARC segments of ``segment_bytes``. Each archive holds at most
    ``archive_bytes`` of content blocks.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Invalid URL
    characters are percent-encoded. Rows with a null page_id are dropped and the rest deduplicated
    by page_id, keeping the first html. Empty input produces an archive with no records.
    """
    pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn(
        "html", null_to_empty("html")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
        .withColumn("html", when(isnull("original"), col("html")).otherwise(""))
        .mapInArrow(
            _RecordBuilder(date, segment_bytes, chunk_bytes).record, "record binary"
        )
    )
    # The text writer passes string bytes through unchanged and commits files safely.
    writer = records.select(col("record").cast("string")).write.options(
        maxRecordsPerFile=max(archive_bytes // segment_bytes, 1),
        **{"zlib.compress.level": "BEST_SPEED"},
    )
    with as_one_step(pages.sparkSession):
        writer.text(path, compression="gzip", lineSep=RECORD_END)


def _record_to_row(archive_path: str, record: Record) -> dict:
    get_field = record.fields.get
    algorithm, _, digest = get_field("warc-payload-digest", "").upper().partition(":")
    return {
        "archive": archive_path,
        "record_id": get_field("warc-segment-origin-id") or get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": record.number("page-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "content_type": get_field("content-type", ""),
        "original_id": get_field("warc-refers-to"),
        "segment": record.number("warc-segment-number"),
        "total_length": record.number("warc-segment-total-length"),
        "payload": record.block,
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
    }


def _mark_rejected(row: dict, reason: str) -> dict:
    return row | {"payload": None, "segment": None, "problem": reason}


def _decode_payload(row: dict) -> dict:
    """Replace a complete record's block with its payload and verify the declared digest."""
    if row["record_type"] == "revisit":
        return row | {"payload": None}
    is_http = row["content_type"].lower().startswith("application/http")
    try:
        payload = extract_http_payload(row["payload"]) if is_http else row["payload"]
    except CorruptWarcError as error:
        return _mark_rejected(row, str(error))
    digest = compute_digest(payload)
    if row["payload_digest"] not in (None, digest):
        return _mark_rejected(row, "wrong digest")
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _rows_of(archive_path: str, content: bytes) -> Iterator[dict]:
    try:
        for record in parse_records(content):
            row = _record_to_row(archive_path, record)
            if row["record_id"] is None:
                yield _mark_rejected(row, "record without an id")
            else:
                yield _decode_payload(row) if row["segment"] is None else row
    except CorruptWarcError as error:
        yield _mark_rejected({"archive": archive_path}, str(error))


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"] or b"") + 512
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _ROW_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _ROW_SCHEMA)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _batch_rows(_rows_of(path.as_py(), content.as_py()))


def _reassemble_segments(segments: pa.Table) -> pa.Table:
    """Validate one record's segments and reassemble them into a single row."""
    rows = segments.sort_by("segment").to_pylist()
    block = b"".join(row["payload"] for row in rows)
    total_length = rows[-1]["total_length"]
    segment_numbers = [row["segment"] for row in rows]
    if len(set(segment_numbers)) < len(segment_numbers):
        result_row = _mark_rejected(rows[0], "conflicting segments")
    elif segment_numbers != list(range(1, len(rows) + 1)) or total_length is None:
        result_row = _mark_rejected(rows[0], "missing segment")
    elif total_length != len(block):
        result_row = _mark_rejected(rows[0], "wrong total length")
    else:
        result_row = _decode_payload(rows[0] | {"payload": block})
    return pa.Table.from_pylist([result_row], _ROW_SCHEMA)


def _resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich revisit records with the page ID, payload size and digest of the original record."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    metadata = struct("page_id", "payload_bytes", "payload_digest")
    originals = (
        records.where(~is_revisit & isnull("problem"))
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.min(metadata).alias("original"))
    )
    rejection_reason = when(isnull("original"), "missing original").when(
        col("payload_digest") != col("original.payload_digest"), "wrong digest"
    )
    revisits = lookup_join(
        records.where(is_revisit), originals, "original_id"
    ).withColumns(
        {
            "refers_to": col("original.page_id"),
            "payload_bytes": col("original.payload_bytes"),
            "payload_digest": coalesce("original.payload_digest", "payload_digest"),
            "problem": coalesce("problem", rejection_reason),
        }
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one row per record, reassembling segmented records.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base32), record_type, refers_to, url,
    date, record_id, archive, payload and problem. A revisit has no payload; it takes the size and
    digest of its original, whose page_id is in refers_to. Third-party records have a null page_id.

    A corrupt record has a null payload, with the reason in ``problem``. A partially readable
    archive yields the records before the failure plus one error row. Duplicate segments are
    deduplicated; unsegmented records are not. Each task holds one raw file in memory at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = from_arrow_schema(_ROW_SCHEMA)
    rows = materialize(files.mapInArrow(_read_archives, schema), "records")
    reassembled = (
        rows.where(isnotnull("segment"))
        .groupBy([name for name in rows.columns if name != "archive"])
        .agg(F.min("archive").alias("archive"))
        .groupBy("record_id")
        .applyInArrow(_reassemble_segments, schema)
    )
    records = rows.where(isnull("segment")).unionByName(
        materialize(reassembled, "joined")
    )
    return _resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "date",
        "record_id",
        "archive",
        "payload",
        "problem",
    )
