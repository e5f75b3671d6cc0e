"""Tests for batch job output and for rerunning jobs after an interruption.

All input data, including the malformed input, is synthetic.
"""

import csv
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from loanlens.filesystem import Journal
from loanlens.jobs import histories, ingest, payments, rates, reports, schedules
from loanlens.plans.report import REPORT_SCHEMA
from loanlens.queries import AS_OF
from loanlens.sinks.keyed import KeyedTable
from loanlens.sinks.tables import PartitionedTable, Table
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import IncompleteLoadError, TableReader
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    at,
    write_landing_files,
    write_landing_table,
    make_fx_response,
    collect_rows,
    read_stored_rows,
    write_tables,
)
from tests.workbooks import workbook

LANDING_FILES = {
    "borrowers/sheet.csv": b"Ref,Region,Town,Zip,Score\nB1,Velm,,00123,640\nB1,Oska,Tav,1,n/a\n",
    "loans/june.csv": b"a,b,c,d,e,f,g,h,i\nB1,L1,2022-01-10,1,20,100,0,1,2022-02-10\n",
    "payment_schedules/plan.xlsx": workbook(
        [["a", "b", "c", "d"], ["L1", "S1", 44602, 100]]
    ),
    "loan_payments/june.csv": b"a,a,a,a\nL1,P1,2/15/2022,100\nL9,P2,2/16/2022,5\n",
}


def read_exported_csvs(export_dir: Path) -> list[list[list[str]]]:
    files = sorted(export_dir.glob("*.csv"))
    return [list(csv.reader(file.open(encoding="utf-8", newline=""))) for file in files]


def test_report_from_files_recovers_after_interruption(spark, tmp_path, stop_at):
    invalid_files = {
        "loans/scan.pdf": b"%PDF",
        "loan_payments/may.csv": b"a,b,c,d\nL1,P3,2/30/2022,1\n",
    }
    landing = write_landing_files(tmp_path / "landing", LANDING_FILES | invalid_files)
    book = str(tmp_path / "book")
    export_dir = tmp_path / "export"

    with stop_at(Table, "overwrite", call=3):
        reports.report_from_files(spark, landing, book, export_dir, AS_OF)
    with pytest.raises(IncompleteLoadError):
        reports.export_loan_report(spark, book, export_dir, AS_OF)
    report_df = reports.report_from_files(spark, landing, book, export_dir, AS_OF)

    def read_table_rows(table_name: str, *columns: str) -> list[tuple]:
        return collect_rows(
            spark.read.parquet(f"{book}/{table_name}.parquet").select(*columns)
        )

    assert_same_rows(
        report_df.select("loan_id", "city", "zip_code", "par_days"),
        [("L1", "", "00123", 5), ("L1", "Tav", "1", 5)],
    )
    assert all(
        file[0] == REPORT_SCHEMA.names for file in read_exported_csvs(export_dir)
    )
    assert sum(len(file) - 1 for file in read_exported_csvs(export_dir)) == 2
    assert read_table_rows("rejected_files", "file_type", "status") == [
        ("pdf", "unknown_type")
    ]
    assert read_table_rows("rejected_rows", "cells") == [
        (["L1", "P3", "2/30/2022", "1"],)
    ]
    assert read_table_rows("broken_keys", "*") == [("borrowers", "B1", 2, 2)]
    assert read_table_rows("orphans", "*") == [("loan_payments", "L9", 1, Decimal(5))]


@pytest.mark.parametrize(
    "name, content, reason",
    [
        ("loans/scan.pdf", b"%PDF", "unknown_type"),
        ("loans/narrow.csv", b"a,b\n1,2\n", "wrong_width"),
        (
            "loan_payments/wide.csv",
            b"a,b,c,d\nL1,P3,,1,extra\n",
            "record 1: wrong_width",
        ),
        (
            "loan_payments/date.csv",
            b"a,b,c,d\nL1,P3,,1\nL1,P4,13/1/2022,1\n",
            "record 2: bad_date",
        ),
    ],
)
def test_strict_load_fails_before_overwriting_tables(
    spark, tmp_path, name, content, reason
):
    book = write_tables(
        tmp_path / "book", {"loan_payments": [("L0", "P0", None, None)]}
    )
    landing = write_landing_files(tmp_path / "landing", LANDING_FILES | {name: content})
    with pytest.raises(ingest.RejectedInputError, match=reason):
        ingest.ingest_loan_book(spark, landing, book, strict=True)
    assert collect_rows(TableReader(spark, book).payments) == [("L0", "P0", None, None)]


def test_strict_read_rejects_invalid_payment_date(spark, tmp_path):
    landing = write_landing_files(tmp_path, LANDING_FILES)
    assert (
        ingest.read_landed_table(spark, landing, "loan_payments", strict=True).count()
        == 2
    )
    write_landing_files(
        tmp_path, {"loan_payments/may.csv": b"a,b,c,d\nL1,P3,2/5/22,1\n"}
    )
    with pytest.raises(ingest.RejectedInputError, match="bad_date"):
        ingest.read_landed_table(spark, landing, "loan_payments", strict=True)


def test_load_overwrites_existing_tables(spark, tmp_path):
    book = write_tables(
        tmp_path / "book", {"loan_payments": [("L0", "P0", None, None)]}
    )
    ingest.ingest_loan_book(
        spark,
        write_landing_files(tmp_path / "landing", LANDING_FILES),
        book,
        strict=True,
    )
    assert_same_rows(
        TableReader(spark, book).payments.select("payment_id"), [("P1",), ("P2",)]
    )


def test_sql_export_preserves_query_order(spark, sample_folder, tmp_path):
    query_path = tmp_path / "query.sql"
    query_path.write_text(
        "WITH recent AS (SELECT * FROM loan_payments WHERE date_paid < :today)\n"
        "SELECT payment_id, '{;}' AS mark FROM recent WHERE payment_id RLIKE '^.{2}'\n"
        "ORDER BY payment_id DESC; -- newest first\n"
    )
    report_df = reports.export_sql_report(
        spark, query_path, sample_folder, tmp_path / "export", AS_OF
    )
    exported_rows = [
        row for file in read_exported_csvs(tmp_path / "export") for row in file[1:]
    ]
    assert len(exported_rows) == report_df.count() > 0
    assert (
        exported_rows == sorted(exported_rows, reverse=True)
        and exported_rows[0][1] == "{;}"
    )
    assert spark.catalog.listTables() == []


def test_sql_query_supports_nested_ctes_and_julianday(spark, odd_folder):
    query = """
        /* A block comment; with a semicolon. */
        WITH oldest AS (
            WITH past AS (SELECT date(date_paid) AS day FROM loan_payments)
            SELECT min(day) AS day FROM past WHERE day < DATE('now')
        )
        SELECT julianday(day), julianday('2021-01-06 12:00') - julianday(day),
               julianday('now') > julianday(:today)
        FROM oldest WHERE day == '2021-01-01'
    """
    (row,) = reports.query_book(
        TableReader(spark, odd_folder).book, query, AS_OF
    ).collect()
    assert tuple(row) == (2459215.5, 5.5, True)


def test_sql_query_cannot_modify_tables(spark, odd_folder):
    statement = "INSERT OVERWRITE loans SELECT * FROM loans LIMIT 0"
    with pytest.raises(ParseException):
        reports.query_book(TableReader(spark, odd_folder).book, statement, AS_OF)


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_folder, tmp_path, stop_at
):
    feed_rows = read_stored_rows(odd_folder, "payment_feed")
    first_batch = write_landing_table(
        tmp_path / "first", "payment_feed", feed_rows[::2]
    )
    second_batch = write_landing_table(
        tmp_path / "second", "payment_feed", feed_rows[1::2]
    )

    def upsert(landing: LandingZone):
        return payments.upsert_payments(spark, odd_folder, landing, tmp_path / "target")

    upsert(second_batch)
    with stop_at(Journal, "append"):
        upsert(first_batch)
    upsert(first_batch)
    assert_matches_definition(
        upsert(second_batch).drop("received_at"), "upsert_payments", odd_folder
    )


def test_refresh_resumes_after_payments_are_merged(
    spark, odd_folder, tmp_path, stop_at
):
    def refresh():
        landing = LandingZone.table(odd_folder, "payment_feed")
        return payments.refresh_loan_report(spark, odd_folder, landing, tmp_path, AS_OF)

    with stop_at(KeyedTable, "merge"):
        refresh()
    assert_matches_definition(refresh(), "refresh_loan_report", odd_folder)
    files_before = sorted(tmp_path.glob("loan_report.parquet/**/*.parquet"))
    assert_matches_definition(refresh(), "refresh_loan_report", odd_folder)
    assert sorted(tmp_path.glob("loan_report.parquet/**/*.parquet")) == files_before


def test_refresh_preserves_as_of_and_includes_standalone_upserts(
    spark, odd_folder, tmp_path
):
    def refresh(as_of=None):
        return payments.refresh_loan_report(
            spark, odd_folder, empty_feed, tmp_path, as_of
        )

    empty_feed = write_landing_table(tmp_path / "nothing", "payment_feed", [])
    refresh(AS_OF)
    payments.upsert_payments(
        spark, odd_folder, LandingZone.table(odd_folder, "payment_feed"), tmp_path
    )
    with pytest.raises(ValueError, match="as of 2022-06-15"):
        refresh(at("2022-07-01"))
    assert_matches_definition(refresh(), "refresh_loan_report", odd_folder)


def test_older_workbook_does_not_overwrite_newer_schedule(spark, tmp_path):
    def write_workbook(file_id: int, day: str, *rows: list) -> LandingZone:
        content = workbook([["a", "b", "c", "d"], *rows])
        file_row = (file_id, at(day), None, "payment_schedules", "xlsx", content)
        return write_landing_table(tmp_path / day, "source_files", [file_row])

    existing_rows = [
        (loan_id, "stored", None, None) for loan_id in ("L1", "L1", "L3", None)
    ]
    book = write_tables(tmp_path / "book", {"payment_schedules": existing_rows})
    older = write_workbook(2, "2022-06-01", ["L1", "old"], ["L2", "old"])
    newer = write_workbook(
        1, "2022-06-02", ["L1", "new"], ["L1", "new"], [None, "lost"]
    )
    for landing in (newer, older, newer):
        merged_df = schedules.replace_loan_schedules(
            spark, book, landing, tmp_path / "target"
        )
    assert_same_rows(
        merged_df.select("loan_id", "schedule_id"),
        [
            ("L1", "new"),
            ("L1", "new"),
            ("L2", "old"),
            ("L3", "stored"),
            (None, "stored"),
        ],
    )


def test_monthly_positions_rerun_overwrites_only_target_month(
    spark, odd_folder, tmp_path
):
    all_positions = collect_rows(
        histories.store_monthly_positions(spark, odd_folder, tmp_path, AS_OF)
    )
    empty_book = write_tables(tmp_path / "nothing", {})
    march = date(2022, 3, 1)

    without_march_df = histories.store_monthly_positions(
        spark, empty_book, tmp_path, month=march
    )
    assert_same_rows(
        without_march_df, [row for row in all_positions if row[1] != march]
    )
    restored_df = histories.store_monthly_positions(
        spark, odd_folder, tmp_path, month=march
    )
    assert_same_rows(restored_df, all_positions)


def test_keeps_latest_daily_snapshot_regardless_of_arrival_order(
    spark, tmp_path, stop_at
):
    morning = make_fx_response(1, "2024-01-01 01:00", NGN=800, KES=150)
    evening = make_fx_response(2, "2024-01-01 23:00", NGN=810)
    next_day = make_fx_response(3, "2024-01-02 01:00", NGN=820, ZAR=18)
    untracked_currency = make_fx_response(4, "2024-01-02 23:00", ZAR=19)
    latest_rates = [(1, "NGN", 810.0), (2, "NGN", 820.0)]
    steps = [
        ([morning], [(1, "KES", 150.0), (1, "NGN", 800.0)]),
        ([evening], [(1, "NGN", 810.0)]),
        ([next_day, untracked_currency], latest_rates),
        ([next_day, morning], latest_rates),
        ([], latest_rates),
    ]
    columns = ["day(rate_date)", "currency_to", "usd_to_currency_rate"]
    for step, (batch, expected) in enumerate(steps):
        landing = write_landing_table(tmp_path / str(step), "fx_responses", batch)
        history_df = rates.refresh_rates(spark, landing, tmp_path)
        assert_same_rows(history_df.selectExpr(columns), expected)

    with stop_at(PartitionedTable, "_publish"):
        rates.delete_rates_of_day(spark, tmp_path, date(2024, 1, 1))
    for day, expected_remaining in [
        (1, latest_rates[1:]),
        (9, latest_rates[1:]),
        (2, []),
    ]:
        remaining_df = rates.delete_rates_of_day(spark, tmp_path, date(2024, 1, day))
        assert_same_rows(remaining_df.selectExpr(columns), expected_remaining)


def test_current_rates_from_response_files_overwrite_table_and_schema(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "current_rates.parquet"))
    responses = [
        make_fx_response(1, "2024-01-01 01:00", NGN=800, KES=150),
        make_fx_response(2, "2024-01-01 23:00", NGN=1000),
        (3, at("2024-01-02 01:00"), "<html>down</html>"),
    ]
    for response_id, fetched_at, payload in responses:
        landing = write_landing_files(
            tmp_path / "answers", {f"{response_id}.json": payload.encode()}
        )
        os.utime(
            tmp_path / "answers" / f"{response_id}.json", (0, fetched_at.timestamp())
        )
    current_rates_df = rates.overwrite_current_rates(spark, landing, tmp_path)
    assert collect_rows(current_rates_df) == [
        (at("2024-01-01 23:00"), "USD", 1000.0, 0.001, "NGN")
    ]
