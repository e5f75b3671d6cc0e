"""Test queries on small loan books against hand-calculated results, as of 15 June 2022."""

from datetime import date
from decimal import Decimal

import pytest

from loanlens.queries import audits, balances, forecasts, loading, summaries
from tests.support import assert_same_rows, at, write_tables


def day(month: int, day_of_month: int = 1) -> date:
    return date(2022, month, day_of_month)


def make_loan(
    loan_id: str, borrower_id: str, release_date: date, amount: int, rate: float
) -> tuple:
    return (
        borrower_id,
        loan_id,
        release_date,
        3.0,
        rate,
        Decimal(amount),
        None,
        1.0,
        None,
    )


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    """Write three loans: A is paid late and underpaid, B is prepaid, C is unpaid and written off."""
    tables = {
        "borrowers": [
            ("B1", "Velm", "Tav", "1", "640"),
            ("B2", "Oska", "Rin", "2", "n/a"),
        ],
        "loans": [
            make_loan("A", "B1", day(3), 1000, 36.5),
            make_loan("B", "B1", day(3, 20), 100, 0.0),
            make_loan("C", " b2", day(3), 500, 73.0),
        ],
        "payment_schedules": [
            ("A", "A1", day(4), Decimal(400)),
            ("A", "A2", day(5), Decimal("399.995")),
            ("A", "A3", day(7), Decimal(400)),
            ("B", "B1", day(6, 15), Decimal(100)),
            ("C", "C1", day(3, 10), Decimal(600)),
        ],
        "loan_payments": [
            ("A", "P1", day(4, 10), Decimal(300)),
            ("A", "P2", day(5, 10), Decimal("250.004")),
            ("B", "P3", day(4, 15), Decimal(130)),
        ],
        "payment_feed": [
            (1, at("2022-06-01 09:00"), "A", "P1", "4/10/2022", "310"),
            (2, at("2022-06-01 10:00"), "A", "P2", "5/10/2022", "250.00"),
            (3, at("2022-06-02 09:00"), "A", "P4", "5/31/2022", "7"),
            (4, at("2022-06-02 23:59"), "A", "P4", "5/31/2022", "70"),
            (5, at("2022-06-03 00:00"), "B", "P1", "5/10/2022", "310"),
            (6, at("2022-06-04 09:00"), "B", "P3", "4/31/2022", "1"),
        ],
        "loan_losses": [
            (1, "C", day(5, 20), "write_off", Decimal(600)),
            (2, "C", day(6, 2), "recovery", Decimal(150)),
            (3, "C", day(6, 15), "recovery", Decimal(50)),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


CASES = {
    balances.arrears_aging: [
        ("A", 800, 550, 250, 650, 45, "31_60"),
        ("B", 0, 130, 0, 0, 0, "closed"),
        ("C", 600, 0, 600, 600, 97, "over_90"),
    ],
    balances.allocate_payments: [
        ("A", 1, 1, "P1", "A1", 300, 9),
        ("A", 2, 1, "P2", "A1", 100, 39),
        ("A", 2, 2, "P2", "A2", 150, 9),
        ("B", 1, 1, "P3", "B1", 100, -61),
        ("B", 1, 0, "P3", None, 30, None),
    ],
    # Loan A accrues 0.1% interest per day: 40 days on 1,000, then 30 on 740, then 36 on 512.20.
    balances.loan_interest_accrual: [
        ("A", 550, Decimal("62.20"), Decimal("18.44"), Decimal("512.20")),
        ("B", 130, 0, 0, -30),
        ("C", 0, 0, 106, 500),
    ],
    balances.loan_statement: [
        ("A", 1, day(4), "instalment", "A1", 400, 400),
        ("A", 2, day(4, 10), "payment", "P1", 300, 100),
        ("A", 3, day(5), "instalment", "A2", 400, 500),
        ("A", 4, day(5, 10), "payment", "P2", 250, 250),
        ("B", 1, day(4, 15), "payment", "P3", 130, -130),
        ("C", 1, day(3, 10), "instalment", "C1", 600, 600),
    ],
    balances.loan_last_activity: [
        ("A", "P2", day(5, 10), 250, "A2", day(5), 400, "A3", day(7), 400, 36),
        ("B", "P3", day(4, 15), 130, None, None, None, "B1", day(6, 15), 100, 61),
        ("C", None, None, None, "C1", day(3, 10), 600, None, None, None, None),
    ],
    audits.orphan_key_repairs: [("loans", " b2", 1, 500, 1, "B2")],
    summaries.first_payment_defaults: [
        (day(3), "600", 1, 1, 1000, 1.0),
        (day(3), "unknown", 1, 1, 500, 1.0),
    ],
    summaries.receivables_rollforward: [
        (day(3), 0, 1900, 0, 0, 1900, 0, 3, None),
        (day(4), 1900, 0, 430, 0, 1470, 0, 2, 0.0),
        (day(5), 1470, 0, 250, 600, 620, 0, 1, 600 / 1470),
        (day(6), 620, 0, 0, 0, 620, 150, 1, -150 / 620),
    ],
    summaries.write_off_recoveries: [
        (day(5), 0, 1, 600, 0, 0.0),
        (day(5), 1, 1, 600, 150, 0.25),
    ],
    summaries.collections_restatements: [
        (day(6, 1), day(4), 2, 2, 430, 440),
        (day(6, 2), day(5), 1, 2, 250, 320),
        (day(6, 3), day(4), 2, 1, 440, 130),
        (day(6, 3), day(5), 2, 3, 320, 630),
    ],
    # Not corrections: P2 is an unchanged resend, the first P4 is an insert, and P3 is rejected.
    loading.payment_corrections: [
        ("P1", 1, at("2022-06-01 09:00"), "amount_paid")
        + ("A", day(4, 10), 310, "A", day(4, 10), 300),
        (
            "P4",
            4,
            at("2022-06-02 23:59"),
            "amount_paid",
            "A",
            day(5, 31),
            70,
            "A",
            day(5, 31),
            7,
        ),
        ("P1", 5, at("2022-06-03"), "loan_id,date_paid")
        + ("B", day(5, 10), 310, "A", day(4, 10), 310),
    ],
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, book, query):
    assert_same_rows(query(spark, book), CASES[query])


def test_feed_record_matching_any_existing_row_is_not_a_correction(spark, tmp_path):
    existing_payments = [
        ("A", payment_id, day(4), Decimal(amount))
        for payment_id in ("P1", "P2")
        for amount in (1, 2)
    ]
    feed_rows = [
        (1, at("2022-06-01"), "A", "P1", "4/1/2022", "2"),
        (2, at("2022-06-01"), "B", "P2", "4/1/2022", "2"),
    ]
    data_dir = write_tables(
        tmp_path, {"loan_payments": existing_payments, "payment_feed": feed_rows}
    )
    corrections_df = loading.payment_corrections(spark, data_dir)
    changes_df = corrections_df.select("feed_id", "changed", "previous_amount_paid")
    assert_same_rows(changes_df, [(2, "loan_id", 2)])


def test_risk_by_region_returns_grand_total_row_for_empty_book(spark, empty_folder):
    expected = [("book", "ALL", "ALL", 0, 0, 0, 0, 0, 0, None, None)]
    assert_same_rows(summaries.risk_by_region(spark, empty_folder), expected)


def test_duplicates_among_same_day_payments_are_flagged_and_counted_in_review_yield(
    spark, tmp_path
):
    payments = [
        ("A", f"P{n}", day(4), Decimal(amount))
        for n, amount in enumerate([100, 100, 99])
    ]
    verdicts = [
        ("P0", "genuine"),
        ("P0", "fraud"),
        ("P0", "undecided"),
        ("P1", "genuine"),
    ]
    reviews = [
        (n, at("2022-05-01"), *verdict)
        for n, verdict in enumerate([*verdicts, ("P2", "fraud")])
    ]
    tables = {
        "loans": [make_loan("A", "B1", day(3), 300, 0.0)],
        "loan_payments": payments,
    }
    data_dir = write_tables(tmp_path, tables | {"payment_reviews": reviews})
    scored_df = forecasts.payment_anomalies(spark, data_dir)
    assert_same_rows(
        scored_df.selectExpr(
            "payment_id", "is_repeated", "main_reason = 'repeated_posting'"
        ),
        [("P0", True, True), ("P1", True, True), ("P2", False, False)],
    )
    assert_same_rows(
        forecasts.anomaly_review_yield(spark, data_dir),
        [(2, 2, 2, 1, 2 / 3, 0.5, 0.5), (0, 3, 3, 2, 1.0, 2 / 3, 1.0)],
    )
