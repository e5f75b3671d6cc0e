"""Test that a task keeps only a few parsed workbooks in memory, regardless of input size."""

import io
import tracemalloc
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pytest

from loanlens.jobs import ingest
from loanlens.plans import intake, rescheduling
from loanlens.sources.landing import LandingZone, read_landed_files
from loanlens.sources.workbook import _unpack
from loanlens.streaming.files import stream_file_ingest
from tests.support import assert_same_rows, at, write_landing_table
from tests.workbooks import build_row_xml, workbook, workbook_from_xml

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_workbooks_are_yielded_in_small_batches():
    content = workbook([[f"{n:01000}"] for n in range(200)])
    output_batches = list(_unpack(iter([pa.array([content] * 30)])))
    assert max(batch.nbytes for batch in output_batches) < 1_500_000
    files = [records for batch in output_batches for records in batch.to_pylist()]
    assert [[int(row["cells"][0]) for row in rows] for rows in files] == [
        list(range(200))
    ] * 30


def test_unreadable_files_keep_their_positions_across_batches():
    """The corrupt file is synthetic."""
    contents = pa.array([None, b"no archive", workbook([["a"]])] * 200)
    output_batches = list(_unpack(iter([contents, contents[:0], contents])))
    assert max(map(len, output_batches)) < len(contents) / 2
    assert (
        pa.concat_arrays(output_batches).is_valid().to_pylist()
        == [False, False, True] * 400
    )


def test_input_batches_are_consumed_lazily():
    input_batches = iter([pa.array([workbook([[n]])]) for n in range(1, 6)])
    assert next(_unpack(input_batches)).to_pylist() == [
        [{"cells": ["1"], "is_numeric": [True]}]
    ]
    assert len(list(input_batches)) == 4


def test_large_workbook_is_not_materialized_as_python_objects():
    rows = [[f"L{n}", f"S{n}", 44602, n] for n in range(20_000)]
    input_batches = iter([pa.array([workbook(rows)])])
    tracemalloc.start()
    (output_batch,) = _unpack(input_batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4_000_000
    is_numeric = [False, False, True, True]
    expected_records = [
        {"cells": list(map(str, row)), "is_numeric": is_numeric} for row in rows
    ]
    assert output_batch.to_pylist() == [expected_records]


def test_corruption_at_end_of_large_workbook_yields_no_records():
    """The corrupt file is synthetic."""
    corrupt_workbook = workbook_from_xml(
        build_row_xml(["a", "b", 1, 2]) * 10_000 + "<row>"
    )
    (output_batch,) = _unpack(iter([pa.array([corrupt_workbook, workbook([])])]))
    assert output_batch.to_pylist() == [None, []]


@pytest.fixture
def file_ids(spark) -> range:
    return range(25 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def backlog(tmp_path, monkeypatch, file_ids) -> LandingZone:
    """Write 5 MB of synthetic workbooks per task and patch ``_unpack`` to fail on batches over 3 MB."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 3_000_000:
            raise MemoryError(f"A task was sent {batch.nbytes} bytes at once.")
        return batch

    def unpack_with_size_limit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _unpack(map(check_batch_size, batches))

    def make_file_row(n: int) -> tuple:
        rows = [
            ["a"] * 4,
            [f"L{n}", f"S{n}", 44602, 1],
            [f"L{n}", f"wide{n}", 44602, 1, 1],
        ]
        buffer = io.BytesIO(workbook(rows))
        with zipfile.ZipFile(buffer, "a") as archive:
            archive.writestr("xl/media/logo.bmp", bytes(200_000))
        return n, at("2022-06-01"), None, "payment_schedules", "xlsx", buffer.getvalue()

    monkeypatch.setattr("loanlens.sources.workbook._unpack", unpack_with_size_limit)
    return write_landing_table(
        tmp_path / "landing", "source_files", map(make_file_row, file_ids)
    )


def test_quarantine_reads_backlog_in_small_batches(spark, tmp_path, backlog, file_ids):
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    rejected_df = ingest.quarantine_rows(spark, backlog, tmp_path / "target")
    assert_same_rows(
        rejected_df.select("file_id", "row_key"), [(n, f"wide{n}") for n in file_ids]
    )
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_batch_bytes


@pytest.mark.parametrize("load", [stream_file_ingest, ingest.ingest_loan_book])
def test_ingest_reads_backlog_in_small_batches(
    spark, tmp_path, backlog, file_ids, load
):
    summary_df = load(spark, backlog, tmp_path / "target").where("files_loaded > 0")
    expected = [("payment_schedules", len(file_ids), len(file_ids))]
    assert_same_rows(
        summary_df.select("table_name", "rows_loaded", "distinct_keys"), expected
    )


@pytest.mark.parametrize(
    "plan", [intake.source_file_audit, rescheduling.newest_schedules]
)
def test_staged_plan_reads_backlog_in_small_batches(spark, backlog, file_ids, plan):
    result_df = plan(read_landed_files(spark, backlog))
    assert_same_rows(result_df.select("file_id"), [(n,) for n in file_ids])
