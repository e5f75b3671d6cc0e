"""Compare the queries on landed files against pure Python reference implementations."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest

from loanlens.operators.ordered import HOT_KEY_ROWS_SETTING
from loanlens.queries import loading, reporting
from loanlens.schemas import LOAN_TABLES
from tests import brute_force
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    write_tables,
)

LOADERS = {
    "borrowers": loading.load_borrower_sheets,
    "loans": loading.load_loan_files,
    "payment_schedules": loading.load_schedule_workbooks,
    "loan_payments": loading.load_payment_files,
}


@pytest.fixture(scope="module")
def files(folder) -> list[brute_force.LandedFile]:
    return brute_force.read_landed_files(folder)


@pytest.mark.parametrize("table", LOADERS)
def test_typed_rows(spark, folder, files, table):
    table_files = [file for file in files if file.table == table]
    expected = [(file.file_id, *row) for file in table_files for row in file.rows()]
    assert assert_same_rows(LOADERS[table](spark, folder), expected) > 0


def test_file_audit(spark, folder, files):
    def build_audit_row(file) -> tuple:
        url_match = re.search(r"/d/([\w-]+)", file.source_url or "", re.ASCII)
        matching_ids = [
            other.file_id for other in files if other.content == file.content
        ]
        is_duplicate = file.content is not None and min(matching_ids) < file.file_id
        row_count = len(file.records) - 1 if file.status == "loaded" else None
        return (
            file.file_id,
            url_match and url_match[1],
            file.status,
            row_count,
            min(matching_ids) if is_duplicate else None,
        )

    assert_same_rows(
        loading.source_file_audit(spark, folder), map(build_audit_row, files)
    )


def test_landed_cells(spark, folder, files):
    expected = [
        (file.file_id, file.table, record_num, column_num, cell)
        for file in files
        if file.file_type in ("sheet", "csv", "xlsx") and file.records
        for record_num, record in enumerate(file.records)
        for column_num, cell in enumerate(record, 1)
        if cell is not None
    ]
    numeric_cell_keys = {row[:4] for row in expected if isinstance(row[4], Decimal)}
    cells = collect_rows(loading.landed_cells(spark, folder))
    actual = [
        (*row[:4], Decimal(row[4])) if row[:4] in numeric_cell_keys else row
        for row in cells
    ]
    assert_same_rows(actual, expected)


def test_quarantine(spark, folder, files):
    expected = [
        (
            file.file_id,
            file.table,
            reason,
            len(cells),
            [*cells, None][file.table != "borrowers"] or None,
            cells[2] if reason == "bad_date" else None,
        )
        for file in files
        for cells, reason in file.judged()
        if reason
    ]
    assert assert_same_rows(loading.ingest_quarantine(spark, folder), expected) > 0


def test_load_summary(spark, folder, files):
    def build_summary_row(table) -> tuple:
        table_files = [file for file in files if file.table == table.name]
        loaded_files = [file for file in table_files if file.status == "loaded"]
        rows = [
            dict(zip(table.schema.names, row))
            for file in table_files
            for row in file.rows()
        ]
        keys, amounts, dates = (
            [row[name] for row in rows if row.get(name) is not None]
            for name in (table.key, table.amount, table.date)
        )
        quarantined_count = sum(len(file.records) - 1 for file in loaded_files) - len(
            rows
        )
        counts = (
            len(loaded_files),
            len(table_files) - len(loaded_files),
            len(rows),
            quarantined_count,
            len(set(keys)),
        )
        return (
            table.name,
            *counts,
            sum(amounts) if amounts else None,
            max(dates, default=None),
        )

    assert_same_rows(
        loading.ingest_loan_book(spark, folder),
        map(build_summary_row, LOAN_TABLES.values()),
    )


def test_report_from_files(spark, folder, files, tmp_path):
    reference_book = write_tables(
        tmp_path, {name: brute_force.get_table_rows(files, name) for name in LOADERS}
    )
    report_df = reporting.loan_report_from_files(spark, folder)
    assert_matches_definition(report_df, "loan_report", reference_book)


def test_inferred_schemas(spark, folder, files):
    def is_number(cell: str) -> bool:
        return brute_force.parse_decimal(cell) is not None

    type_checks = {
        "empty": lambda cell: False,
        "integer": lambda cell: is_number(cell) and "." not in cell,
        "decimal": is_number,
        "iso_date": brute_force.iso_date,
        "us_date": brute_force.us_date,
        "text": lambda cell: True,
    }
    expected = []
    for file in (file for file in files if file.file_type == "csv" and file.records):
        valid_records = [
            record for record in file.records if len(record) == len(file.records[0])
        ]
        for column_num, (header, *cells) in enumerate(zip(*valid_records), 1):
            non_blank_cells = [cell for cell in cells if cell.strip(" ")]
            inferred_type = next(
                name
                for name, check in type_checks.items()
                if all(map(check, non_blank_cells))
            )
            counts = (len(non_blank_cells), len(cells) - len(non_blank_cells))
            expected.append((file.file_id, column_num, header, inferred_type, *counts))
    assert_same_rows(loading.infer_csv_schemas(spark, folder), expected)


@pytest.fixture(scope="module")
def delivered(files) -> dict[str, list[tuple]]:
    """Map each loan ID to its schedule rows from its latest workbook, with the file ID appended."""
    schedules = {}
    for file in sorted(files, key=lambda file: (file.landed_at, file.file_id)):
        rows = brute_force.get_table_rows([file], "payment_schedules")
        for loan_id in {row[0] for row in rows} - {None}:
            schedules[loan_id] = [
                (*row, file.file_id) for row in rows if row[0] == loan_id
            ]
    return schedules


def test_replaced_schedules(spark, folder, delivered):
    existing_rows = read_stored_rows(folder, "payment_schedules")
    expected = [(*row, None) for row in existing_rows if row[0] not in delivered]
    expected += [row for rows in delivered.values() for row in rows]
    assert_same_rows(loading.replace_loan_schedules(spark, folder), expected)


def test_restructurings(spark, folder, delivered):
    def summarize_schedule(rows: list[tuple]) -> tuple:
        last_due_date = max((row[2] for row in rows if row[2]), default=None)
        return (
            len(rows),
            sum(brute_force.parse_money(row[3]) or 0 for row in rows),
            last_due_date,
        )

    existing_by_loan = defaultdict(list)
    for row in read_stored_rows(folder, "payment_schedules"):
        existing_by_loan[row[0]].append(row)
    expected = []
    for loan_id in existing_by_loan.keys() & delivered.keys():
        before = summarize_schedule(existing_by_loan[loan_id])
        after = summarize_schedule(delivered[loan_id])
        is_eased = after[1] < before[1] or (after[2] or date.min) > (
            before[2] or date.max
        )
        expected.append((loan_id, *before, *after, is_eased))
    assert (
        assert_same_rows(loading.schedule_restructurings(spark, folder), expected) > 0
    )


@pytest.mark.parametrize("hot_key_rows", ["100000", "2"])
def test_borrower_history(spark, settings, folder, files, hot_key_rows):
    snapshot_rows = [(None, row) for row in read_stored_rows(folder, "borrowers")]
    for file in sorted(files, key=lambda file: file.landed_at):
        snapshot_rows += [
            (file.landed_at, row)
            for row in brute_force.get_table_rows([file], "borrowers")
        ]
    snapshots_by_borrower = defaultdict(lambda: defaultdict(list))
    for landed_at, (borrower_id, *attributes) in snapshot_rows:
        if borrower_id:
            snapshots_by_borrower[borrower_id][landed_at].append(attributes)

    def nulls_last(attributes: list) -> list:
        return [(cell is None, cell) for cell in attributes]

    expected = []
    for borrower_id, snapshots in snapshots_by_borrower.items():
        deduplicated = {
            landed_at: min(candidates, key=nulls_last)
            for landed_at, candidates in snapshots.items()
        }
        change_times = [
            next(times) for _, times in groupby(deduplicated, deduplicated.get)
        ]
        for version, (valid_from, valid_to) in enumerate(
            zip(change_times, [*change_times[1:], None]), 1
        ):
            expected.append(
                (
                    borrower_id,
                    version,
                    *deduplicated[valid_from],
                    valid_from,
                    valid_to,
                    valid_to is None,
                )
            )
    with settings(
        {HOT_KEY_ROWS_SETTING: hot_key_rows, "spark.sql.shuffle.partitions": "60"}
    ):
        assert_same_rows(loading.borrower_history(spark, folder), expected)
