"""Test that merge I/O scales with batch size and that interruptions and compactions lose no data."""

from datetime import date
from decimal import Decimal

import pytest

from loanlens.filesystem import Journal, Location
from loanlens.jobs import payments, schedules, upkeep
from loanlens.operators.ordered import HOT_KEY_ROWS_SETTING
from loanlens.queries import AS_OF, balances, reporting
from loanlens.schemas import LONG, STRING, build_schema
from loanlens.sinks import keyed
from loanlens.sinks.keyed import BUCKET_ROWS_SETTING, KeyedTable
from loanlens.sinks.tables import PartitionedTable
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import TableReader
from loanlens.streaming import payments as payment_streams
from loanlens.streaming import rates as rate_streams
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    make_df,
    write_landing_table,
    measured,
    make_fx_response,
    write_tables,
)
from tests.workbooks import workbook

SCHEMA = build_schema(key=STRING, value=LONG)
BASE_ROWS = [(f"k{number % 50}", number) for number in range(100)] + [(None, 0)]
MERGED_ROWS = [row for row in BASE_ROWS if row[0] not in ("k1", "k2")] + [
    ("k1", -3),
    ("k2", -2),
    ("new", -1),
]

# The loan book has 1,000 loans with 10 instalments and 10 payments each.
ROW_COUNT = 10_000


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, tmp_path / "table", SCHEMA, "key")
    base_df = make_df(spark, BASE_ROWS, SCHEMA)
    table.seed(base_df, sized_like=base_df, label="first")
    table.merge(make_df(spark, [("k1", -1), ("k1", -1), ("new", -1)], SCHEMA))
    table.merge(make_df(spark, [("k1", -3), ("k2", -2)], SCHEMA))
    return table


def test_reads_latest_committed_batch_per_key(spark, table, stop_at):
    with stop_at(Journal, "append"):
        table.merge(make_df(spark, [("k3", 0)], SCHEMA), label="second")
    assert_same_rows(table.read(), MERGED_ROWS)
    lookup_keys_df = make_df(
        spark, [("k1",), ("k3",), ("absent",), (None,)], "key string"
    )
    assert_same_rows(table.find(lookup_keys_df), [("k1", -3), ("k3", 3), ("k3", 53)])
    assert table.label == "first"


@pytest.mark.parametrize("bucket_rows", ["1000", "2"])
def test_interrupted_compaction_loses_no_data(
    spark, settings, tmp_path, table, stop_at, bucket_rows
):
    with settings({BUCKET_ROWS_SETTING: bucket_rows}):
        with stop_at(PartitionedTable, "_publish"):
            table.compact()
        keyed_rows = [row for row in MERGED_ROWS if row[0]]
        assert_same_rows(
            table.open().find(make_df(spark, keyed_rows, SCHEMA)), keyed_rows
        )
        upkeep.compact_tables(spark, tmp_path)
    assert_same_rows(spark.read.parquet(table.path).select(SCHEMA.names), MERGED_ROWS)
    assert_same_rows(
        table.find(make_df(spark, keyed_rows[-2:], SCHEMA)), keyed_rows[-2:]
    )
    assert (len(list(tmp_path.glob("table/bucket=*"))) > 16) == (bucket_rows == "2")


def test_table_auto_compacts_at_change_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_CHANGES", 3)
    table.merge(make_df(spark, [("third", 3)], SCHEMA))
    assert_same_rows(
        spark.read.parquet(table.path).select(SCHEMA.names),
        [*MERGED_ROWS, ("third", 3)],
    )
    table.merge(make_df(spark, [("third", 4)], SCHEMA))
    assert_same_rows(table.read(), [*MERGED_ROWS, ("third", 4)])


def test_truncated_journal_entry_is_ignored(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.append({"state": 1})
    (tmp_path / "000000000001.json").write_text('{"sta')
    assert journal.latest() == {"state": 1}
    journal.append({"state": 3})
    assert journal.latest() == {"state": 3}


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    rows = [
        (f"L{n // 10}", f"P{n}", date(2021, 1 + n % 10, 1), Decimal(9))
        for n in range(ROW_COUNT)
    ]
    loans = [("B", f"L{n}", *[None] * 7) for n in range(ROW_COUNT // 10)]
    tables = {"loans": loans, "payment_schedules": rows, "loan_payments": rows}
    return write_tables(tmp_path_factory.mktemp("book"), tables)


def make_corrections(payment_numbers: range, received_at: str) -> list[tuple]:
    timestamp = at(received_at)
    return [
        (
            timestamp.hour * ROW_COUNT + n,
            timestamp,
            f"L{n // 10}",
            f"P{n}",
            "1/1/2021",
            "5",
        )
        for n in payment_numbers
    ]


def test_workbook_merge_writes_only_affected_loans(spark, book, tmp_path):
    def merge_workbook(file_id: int, loan_numbers: range):
        content = workbook(
            [["a"] * 4, *[[f"L{n}", "new", 44602, file_id] for n in loan_numbers]]
        )
        file_row = (
            file_id,
            at("2022-06-01"),
            None,
            "payment_schedules",
            "xlsx",
            content,
        )
        landing = write_landing_table(
            tmp_path / str(file_id), "source_files", [file_row]
        )
        return schedules.replace_loan_schedules(
            spark, book, landing, tmp_path / "target"
        )

    merge_workbook(1, range(1))
    with measured(spark) as metrics:
        merge_workbook(2, range(50))
    assert metrics["written"] <= 2 * 50
    assert (
        TableReader(spark, tmp_path / "target").schedules.count() == ROW_COUNT - 9 * 50
    )


@pytest.mark.parametrize(
    "job",
    [
        payments.upsert_payments,
        lambda *args: payments.refresh_loan_report(*args, AS_OF),
        lambda spark, book, *args: payment_streams.stream_payment_upsert(spark, *args),
        lambda spark, book, feed, target: rate_streams.stream_payments_usd(
            spark, feed, LandingZone.table(target.parent, "fx_responses"), target
        ),
    ],
    ids=["upsert", "report", "stream", "dollars"],
)
def test_incremental_payment_writes_scale_with_batch_size(spark, book, tmp_path, job):
    feed = LandingZone.table(tmp_path, "payment_feed")
    append_rows(tmp_path, "fx_responses", [make_fx_response(1, "2022-06-01", NGN=400)])
    append_rows(
        tmp_path, "payment_feed", make_corrections(range(ROW_COUNT), "2022-06-01 01:00")
    )
    job(spark, book, feed, tmp_path / "target")
    (first_batch_file,) = tmp_path.glob("payment_feed.parquet/*")
    append_rows(
        tmp_path,
        "payment_feed",
        make_corrections(range(0, ROW_COUNT, 200), "2022-06-01 02:00"),
    )
    first_batch_file.unlink()
    with measured(spark) as metrics:
        job(spark, book, feed, tmp_path / "target")
    assert 50 <= metrics["written"] <= 6 * 50


def test_single_payment_update_avoids_full_scan(spark, book, tmp_path):
    def stream_payment(payment_num: int):
        append_rows(
            tmp_path,
            "payment_feed",
            make_corrections(range(payment_num, payment_num + 1), "2022-06-01"),
        )
        feed = LandingZone.table(tmp_path, "payment_feed")
        return payment_streams.stream_loan_arrears(
            spark, book, feed, tmp_path / "target", AS_OF
        )

    stream_payment(0)
    with measured(spark) as metrics:
        arrears_df = stream_payment(77)
    assert 0 < metrics["read"] < ROW_COUNT / 8 and metrics["written"] < 10
    assert_same_rows(
        arrears_df.select("loan_id", "arrears_amount"), [("L0", 4), ("L7", 4)]
    )


@pytest.mark.parametrize(
    "query, tables", [(reporting.payment_ledger, 1), (balances.allocate_payments, 2)]
)
def test_hot_key_scans_source_at_most_three_times(
    spark, settings, tmp_path, query, tables
):
    hot_key_rows = ROW_COUNT // 25
    rows = [
        (f"L{n}" if n >= hot_key_rows else "hot", "E", date(2021, 1, 1), 1)
        for n in range(ROW_COUNT)
    ]
    folder = write_tables(tmp_path, {"payment_schedules": rows, "loan_payments": rows})
    with settings({HOT_KEY_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "40"}):
        with measured(spark) as metrics:
            assert len(query(spark, folder).collect()) == ROW_COUNT
    assert (
        metrics["written"] >= hot_key_rows and metrics["read"] < 4 * tables * ROW_COUNT
    )
