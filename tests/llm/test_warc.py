"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.warc import read_warc, write_warc
from loanlens.llm.warc_records import (
    CorruptWarcError,
    encode_chunked,
    parse_records,
    decode_chunked,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(block: bytes, **fields) -> bytes:
    field_lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    folded_header = "Content-Type:\r\n application/http"
    header_lines = [
        "WARC/1.0",
        *field_lines,
        folded_header,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(
            CHUNKED_RESPONSE[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        record(CHUNKED_RESPONSE[20:52], **continuation_fields, Segment_Number=2),
        record(
            CHUNKED_RESPONSE[52:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@settings(deadline=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


def test_chunk_extensions_and_trailers_are_skipped():
    assert (
        decode_chunked(b"A;note=1\r\n0123456789\r\n00\r\nExpires: 0\r\n\r\n")
        == b"0123456789"
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"-1\r\n0\r\n"]
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(CorruptWarcError):
        decode_chunked(body)


def test_pages_round_trip_with_segments_across_multiple_archives(spark, tmp_path):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 40
    htmls = [
        adversarial_html,
        None,
        "",
        adversarial_html,
        "<p>a</p>",
        *("x" * size for size in range(90, 130)),
        adversarial_html,
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls, -3)]
    rows += [(2**63 - 1, "a b\r\nWARC-Type: é", "last"), (99, None, "long " * 4000)]
    path = str(tmp_path / "archives")
    pages_df = pages(spark, [*rows, rows[0], (None, "", "lost")])
    write_warc(pages_df, path, segment_bytes=211, chunk_bytes=37, archive_bytes=2000)

    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields, None))
    records_df = read_warc(spark, path)
    assert_same_rows(records_df.drop("url", "date", "record_id", "archive"), expected)
    assert_same_rows(
        records_df.where("page_id >= 99").select("url"),
        [("about:blank",), ("a%20b%0D%0AWARC-Type:%20%C3%A9",)],
    )
    archives = [file.read_bytes() for file in (tmp_path / "archives").glob("*.gz")]
    record_types = [
        warc_record.fields["warc-type"]
        for archive in archives
        for warc_record in parse_records(archive)
    ]
    assert len(archives) > 10 and record_types.count("continuation") > 100


def test_small_payloads_are_not_deduplicated_and_large_payloads_are_not_truncated(
    spark, tmp_path
):
    large_html = "é" * 2_000_000
    rows = [(1, "", "ab"), (2, "", "ab"), (3, "", large_html), (4, "", large_html)]
    write_warc(pages(spark, rows), str(tmp_path / "archives"), min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path / "archives"))
    assert_same_rows(
        records_df.select("page_id", "payload_bytes", "refers_to"),
        [(1, 2, None), (2, 2, None), (3, 4_000_000, None), (4, 4_000_000, 3)],
    )


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    complete, gapped, unterminated, conflicting = map(
        segments, ["whole", "gapped", "endless", "clashing"]
    )
    plain_record = record(
        b"HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
    )
    wrong_digest = f"sha1:{digest(b'other')}"
    files = {
        "a.warc": b"".join(
            [
                complete[2],
                complete[1],
                *gapped[::2],
                *unterminated[:2],
                *segments("long", 7),
            ]
        ),
        "b.warc.gz": b"".join(
            map(gzip.compress, [complete[1], complete[0], *conflicting])
        ),
        "c.warc": conflicting[1].replace(b"ab", b"AB")
        + plain_record
        + plain_record[:-9],
        "d.warc": record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="forged",
            Payload_Digest=wrong_digest,
        )
        + record(CHUNKED_RESPONSE[:-5], Type="response", Record_ID="unframed")
        + record(b"", Type="revisit", Record_ID="orphan", Refers_To="nowhere"),
        "e.warc.gz": gzip.compress(plain_record)[:30],
        "f.warc": b"<html>",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"abcde", None),
            ("plain", b"plain", None),
            ("gapped", None, "missing segment"),
            ("endless", None, "missing segment"),
            ("long", None, "wrong total length"),
            ("clashing", None, "conflicting segments"),
            ("forged", None, "wrong digest"),
            ("unframed", None, "broken chunk framing"),
            ("orphan", None, "missing original"),
            (None, None, "archive cut short"),
            (None, None, "broken compression"),
            (None, None, "not a record"),
        ],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "archives"))
    assert read_warc(spark, str(tmp_path / "archives")).count() == 0
