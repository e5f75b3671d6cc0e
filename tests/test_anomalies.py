"""Tests for payment anomaly features and the shuffle cost of computing them."""

from datetime import date
from decimal import Decimal

import pytest

from loanlens.operators.ordered import HOT_KEY_ROWS_SETTING
from loanlens.queries import forecasts
from tests.large_book import NO_BROADCAST_SETTINGS, PAYMENTS
from tests.support import assert_same_rows, at, measured, write_tables


@pytest.fixture(scope="module")
def daily_payers(tmp_path_factory) -> str:
    """Write tables in which each loan has payments on 100 distinct dates."""
    entries = [
        (
            f"L{n // 100}",
            f"P{n}",
            date.fromordinal(738_000 + n % 100),
            Decimal(9 + n % 7),
        )
        for n in range(PAYMENTS)
    ]
    reviews = [(1, at("2022-06-01"), "P0", "fraud")]
    tables = {
        "payment_schedules": entries,
        "loan_payments": entries,
        "payment_reviews": reviews,
    }
    return write_tables(tmp_path_factory.mktemp("daily"), tables)


@pytest.mark.parametrize("hot_rows", ["2", "1000"])
def test_computes_days_from_nearest_due_date_and_flags_duplicates(
    spark, settings, tmp_path, hot_rows
):
    def make_entry(loan_id, entry_id, day, amount):
        return loan_id, str(entry_id), day and date(2021, 1, day), amount

    cases = [
        ("L", 1, 5, -9, False),
        ("L", 10, 5, 0, False),
        *[("L", 15, 5, 5, True)] * 2,
        ("L", 15, 6, 5, False),
        *[("L", 16, None, -4, False)] * 2,
        ("L", 25, 5, 5, False),
        *[("L", None, 5, None, True)] * 2,
        *[(None, 10, 5, None, False)] * 2,
    ]
    instalments = [("L", 10), ("L", 20), ("L", None), (None, 10)]
    tables = {
        "payment_schedules": [
            make_entry(loan_id, 0, day, 5) for loan_id, day in instalments
        ],
        "loan_payments": [
            make_entry(case[0], n, *case[1:3]) for n, case in enumerate(cases)
        ],
    }
    with settings({HOT_KEY_ROWS_SETTING: hot_rows}):
        scored_df = forecasts.payment_anomalies(spark, write_tables(tmp_path, tables))
    expected = [(str(n), *case[3:]) for n, case in enumerate(cases)]
    assert_same_rows(
        scored_df.select("payment_id", "days_from_due", "is_repeated"), expected
    )


def test_scoring_shuffles_instalments_once_and_payments_twice(
    spark, settings, daily_payers
):
    with settings(NO_BROADCAST_SETTINGS), measured(spark) as metrics:
        assert (
            len(forecasts.payment_anomalies(spark, daily_payers).toArrow()) == PAYMENTS
        )
    assert metrics["shuffled"] < 3.5 * PAYMENTS


def test_review_yield_adds_one_payment_shuffle(spark, settings, daily_payers):
    with settings(NO_BROADCAST_SETTINGS), measured(spark) as metrics:
        lowest_row = min(forecasts.anomaly_review_yield(spark, daily_payers).collect())
    assert (lowest_row.payments, lowest_row.faulty) == (PAYMENTS, 1)
    assert metrics["shuffled"] < 4.5 * PAYMENTS
