"""Tests for the daily close against a row-by-row reference implementation of its merges."""

from collections import defaultdict
from operator import attrgetter
from pathlib import Path

from loanlens.filesystem import Journal
from loanlens.jobs import close
from loanlens.plans.report import REPORT_SCHEMA
from loanlens.queries import AS_OF
from loanlens.sinks.export import read_export
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import TableReader, table_path
from tests import brute_force
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    read_stored_rows,
    arrow_to_tuples,
    write_tables,
)

# Column index of each table's upsert key: incoming rows replace stored rows with the same key.
ID_COLUMN_INDEXES = {
    "borrowers": 0,
    "loans": 1,
    "payment_schedules": 0,
    "loan_payments": 1,
}


def write_expected_merge(folder: str, scratch_dir: Path) -> str:
    files = sorted(
        brute_force.read_landed_files(folder), key=attrgetter("landed_at", "file_id")
    )
    tables = {"payment_feed": read_stored_rows(folder, "payment_feed")}
    for name, key_index in ID_COLUMN_INDEXES.items():
        latest_by_key = {}
        for file in files:
            incoming_by_key = defaultdict(list)
            for row in file.rows() if file.table == name else []:
                incoming_by_key[row[key_index]].append(row)
            latest_by_key |= {key: rows for key, rows in incoming_by_key.items() if key}
        unchanged_rows = [
            row
            for row in read_stored_rows(folder, name)
            if row[key_index] not in latest_by_key
        ]
        tables[name] = unchanged_rows + [
            row for rows in latest_by_key.values() for row in rows
        ]
    upserted_payments = run_sql_definition(
        "upsert_payments", write_tables(scratch_dir / "delivered", tables)
    )
    tables["loan_payments"] = [row[:4] for row in arrow_to_tuples(upserted_payments)]
    tables["rates"] = [
        row[:5] for row in arrow_to_tuples(run_sql_definition("fx_replace_day", folder))
    ]
    return write_tables(scratch_dir / "merged", tables)


def test_close_publishes_atomically_and_is_idempotent(spark, folder, tmp_path, stop_at):
    def run_close(landing_folder: str):
        return close.close_business_day(
            spark,
            LandingZone(landing_folder),
            folder,
            target,
            tmp_path / "export",
            AS_OF.date(),
        )

    def assert_published(expected_folder: str) -> None:
        reader = TableReader(spark, target)
        for name, df in (reader.book.by_name() | {"rates": reader.rates}).items():
            assert_same_rows(df, read_stored_rows(expected_folder, name))

    target = tmp_path / "book"
    merged_folder = write_expected_merge(folder, tmp_path)
    run_close(write_tables(tmp_path / "nothing", {}))
    with stop_at(Journal, "append"):
        run_close(folder)
    assert_published(folder)
    with stop_at(close, "export_loan_report"):
        run_close(folder)
    arrears_df = run_close(folder)
    assert_published(merged_folder)
    exported_df = read_export(spark, tmp_path / "export", REPORT_SCHEMA)
    assert_matches_definition(exported_df, "loan_report", merged_folder)

    rate_calendar = arrow_to_tuples(
        run_sql_definition("fx_rate_calendar", merged_folder)
    )
    (rate,) = [row[3] for row in rate_calendar if row[:2] == ("NGN", AS_OF.date())]
    aging_by_loan = {
        row[0]: row
        for row in arrow_to_tuples(run_sql_definition("arrears_aging", merged_folder))
    }
    original_loan_ids = {row[1] for row in read_stored_rows(folder, "loans")}
    expected = []
    for loan in run_sql_definition("loan_master", merged_folder).to_pylist():
        loan_id, due, paid, arrears, outstanding, _, bucket = aging_by_loan[
            loan["loan_id"]
        ]
        attributes = (loan_id, loan["borrower_id"], loan["state"], loan["credit_band"])
        measures = (due, paid, arrears, outstanding, bucket, float(arrears) / rate)
        expected.append((*attributes, *measures, loan_id not in original_loan_ids))
    assert_same_rows(arrears_df, expected)

    files = brute_force.read_landed_files(folder)
    rejected_df = spark.read.parquet(
        table_path(TableReader(spark, target).folder, "rejected_rows")
    )
    assert_same_rows(
        rejected_df.where("reason LIKE 'no_%'").select("file_id"),
        [
            (file.file_id,)
            for file in files
            for row in file.rows()
            if not row[ID_COLUMN_INDEXES[file.table]]
        ],
    )
