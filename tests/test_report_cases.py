"""Hand-calculated test cases that specify each report metric and each loan's actual arrears."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from loanlens.queries import balances, reporting
from tests.support import at, write_tables

AS_OF = at("2022-06-15 12:00")
MONTHLY_ENTRIES = "01-10 02-10 03-10"


class Case(NamedTuple):
    """A loan and its expected metrics. Entries are ``MM-DD[=amount]`` in 2022 (default 100)."""

    instalments: str
    payments: str
    days_past_due: float | None
    expected: int | None
    paid: int | None
    at_risk: int | None
    par_days: int | None
    arrears: int
    arrears_days: int


CASES = {
    "on time": Case(MONTHLY_ENTRIES, MONTHLY_ENTRIES, 0, 300, 300, 0, 0, 0, 0),
    "five days late": Case("02-10", "02-15", 0, 100, 100, 0, 5, 0, 5),
    "late in full": Case(MONTHLY_ENTRIES, "01-12 02-15 03-11", 0, 300, 300, 0, 8, 0, 8),
    "lump sum as three rows": Case(
        MONTHLY_ENTRIES, "01-10 01-10 01-10", 97.5, 300, 300, 0, 0, 0, 0
    ),
    "lump sum as one row": Case(
        MONTHLY_ENTRIES, "01-10=300", 97.5, 300, 300, None, 0, 0, 0
    ),
    "never paid": Case(
        "01-10=5000 02-10=10000", "", 0, 15000, None, None, None, 15000, 156
    ),
    "short payment": Case(
        MONTHLY_ENTRIES, "01-10 02-12=40 03-10", 0, 300, 240, 60, 0, 60, 125
    ),
    "always early": Case(
        MONTHLY_ENTRIES, "01-05 02-05 03-05", 97.5, 300, 300, 0, -5, 0, 0
    ),
    "due and paid today": Case(
        "05-15 06-15 07-15", "05-15 06-15", -29.5, 100, 100, 0, 0, 0, 0
    ),
    "late catch-up on one day": Case(
        MONTHLY_ENTRIES, "01-10 03-20 03-20", 0, 300, 300, 0, 38, 0, 38
    ),
    "split across two days": Case(
        "01-10", "01-10=50 01-20=50", 0, 100, 100, 50, 0, 0, 10
    ),
    "split within one day": Case("01-10", "01-10=50 01-10=50", 0, 100, 100, 0, 0, 0, 0),
    "nothing due yet": Case("07-15", "06-01", -29.5, None, None, None, None, 0, 0),
    "no schedule": Case("", "01-10", None, None, None, None, None, 0, 0),
    "future-dated payment": Case("06-10", "06-20", 0, 100, None, 0, 10, 100, 5),
    "rounded and overpaid": Case(
        "01-10=100.004 02-10=100.004", "01-10 02-10=150", 0, 200, 250, -50, 0, 0, 0
    ),
}


def parse_entries(loan_id: str, text: str) -> list[tuple]:
    parts = [entry.partition("=") for entry in text.split()]
    return [
        (
            loan_id,
            f"{loan_id} {number}",
            date.fromisoformat(f"2022-{day}"),
            Decimal(amount or 100),
        )
        for number, (day, _, amount) in enumerate(parts)
    ]


@pytest.fixture(scope="module")
def cases_folder(tmp_path_factory) -> str:
    tables = {"loans": [], "payment_schedules": [], "loan_payments": []}
    for name, case in CASES.items():
        tables["loans"].append(("nobody", name, *[None] * 7))
        tables["payment_schedules"] += parse_entries(name, case.instalments)
        tables["loan_payments"] += parse_entries(name, case.payments)
    return write_tables(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module", params=[reporting.loan_report, reporting.sql_report])
def report(spark, cases_folder, request) -> dict:
    return {
        row.loan_id: row for row in request.param(spark, cases_folder, AS_OF).collect()
    }


@pytest.fixture(scope="module")
def arrears(spark, cases_folder) -> dict:
    return {
        row.loan_id: row
        for row in balances.loan_arrears(spark, cases_folder, AS_OF).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_report_metrics(report, name):
    row, case = report[name], CASES[name]
    assert row.current_days_past_due == case.days_past_due
    assert (row.total_amount_expected, row.total_amount_paid) == (
        case.expected,
        case.paid,
    )
    assert (row.amount_at_risk, row.par_days) == (case.at_risk, case.par_days)


@pytest.mark.parametrize("name", CASES)
def test_arrears_amount_and_days(arrears, name):
    row, case = arrears[name], CASES[name]
    assert (row.arrears_amount, row.arrears_days) == (case.arrears, case.arrears_days)


def test_last_dates_include_future_entries_but_require_schedule(report):
    assert report["nothing due yet"].last_due_date == date(2022, 7, 15)
    assert report["future-dated payment"].last_repayment_date == date(2022, 6, 20)
    assert report["no schedule"].last_repayment_date is None


def test_report_includes_loan_with_unknown_borrower(report):
    row = report["on time"]
    assert (row.borrower_id, row.state, row.borrower_credit_score) == (
        "nobody",
        None,
        None,
    )


@pytest.mark.parametrize("query", [reporting.loan_report, reporting.sql_report])
def test_report_respects_as_of_timestamp(spark, cases_folder, query):
    df = query(spark, cases_folder, at("2022-02-11 18:00")).where(
        "loan_id = 'always early'"
    )
    (row,) = df.collect()
    assert (row.current_days_past_due, row.total_amount_expected) == (-26.25, 200)
