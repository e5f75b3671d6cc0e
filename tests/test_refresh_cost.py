"""Tests that the initial report refresh shuffles payments only to partition them for storage."""

from loanlens.queries import loading
from tests.large_book import NO_BROADCAST_SETTINGS, PAYMENTS, write_large_book
from tests.support import measured


def test_initial_refresh_shuffles_payments_once(spark, settings, tmp_path):
    with settings(NO_BROADCAST_SETTINGS), measured(spark) as metrics:
        report = loading.refresh_loan_report(
            spark, write_large_book(tmp_path)
        ).collect()
    assert [row.loan_id for row in report if row.refreshed] == ["L0"]
    assert sum(row.total_amount_paid for row in report) == 9 * PAYMENTS - 4
    assert metrics["shuffled"] < 1.5 * PAYMENTS
