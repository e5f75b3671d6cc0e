"""Tests that the daily close shuffles only the rows that may change, not the entire loan book."""

import pytest

from loanlens.operators import joins
from loanlens.queries import loading
from tests.large_book import NO_BROADCAST_SETTINGS, PAYMENTS, write_large_book
from tests.support import assert_same_rows, make_df, measured


def test_close_does_not_shuffle_stored_payments(spark, settings, tmp_path):
    with settings(NO_BROADCAST_SETTINGS), measured(spark) as metrics:
        loans = loading.close_business_day(spark, write_large_book(tmp_path)).collect()
    assert sum(loan.total_paid for loan in loans) == 9 * PAYMENTS - 4
    assert metrics["shuffled"] < PAYMENTS / 4


@pytest.mark.parametrize("words", [1, 2**20])
def test_batch_semi_join_and_upsert_are_exact_at_any_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", words)
    stored_rows = [(n, f"k{n // 2}") for n in range(400)] + [(0, None)]
    batch_rows = [(-1, f"k{n}") for n in range(50)] + [
        (-2, "k0"),
        (-3, "new"),
        (-4, None),
    ]
    dfs = [
        make_df(spark, rows, "value long, key string")
        for rows in (stored_rows, batch_rows)
    ]
    assert_same_rows(joins.semi_join_batch(*dfs, "key"), stored_rows[:100])
    assert_same_rows(joins.upsert_batch(*dfs, "key"), stored_rows[100:] + batch_rows)
