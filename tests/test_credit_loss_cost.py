"""Tests that loss provision optimizations reduce scans and shuffled rows without changing results."""

from datetime import date, timedelta

import numpy as np
import pytest

from loanlens.models import regression
from loanlens.plans.aging import trailing_history
from loanlens.scratch import stage
from loanlens.sources.tables import TableReader
from tests.support import make_df, measured, write_tables


def test_warm_start_converges_to_same_model_in_fewer_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.normal(size=30_000)
    labels = rng.random(len(features)) < 1 / (1 + np.exp(4 - 6 * features))
    df = make_df(
        spark, zip(features.tolist(), labels.tolist()), "x double, label boolean"
    )
    training_df = stage(df.coalesce(1), "examples")

    def fit_and_measure() -> tuple[list[float], int]:
        with measured(spark) as metrics:
            prediction = regression.fit_prediction(
                training_df, ["x"], "label", "binomial", 0.5
            )
        return training_df.select(prediction).toArrow()[0].to_pylist(), metrics["read"]

    cold_start_predictions, cold_start_rows_read = fit_and_measure()
    monkeypatch.setattr(regression, "_STARTING_ROWS", 10_000)
    warm_start_predictions, warm_start_rows_read = fit_and_measure()
    assert warm_start_predictions == pytest.approx(cold_start_predictions, abs=1e-5)
    assert warm_start_rows_read < 0.7 * cold_start_rows_read


@pytest.mark.parametrize("today", [date(2022, 6, 15), date(2022, 5, 31)])
def test_trailing_history_aggregates_payments_by_month_before_shuffle(
    spark, tmp_path, today
):
    release_date = date(2020, 1, 1)
    tables = {
        "loans": [("B", "L", release_date, *[None] * 6)],
        "loan_payments": [
            ("L", "P", release_date + timedelta(days=n), 1) for n in range(1000)
        ],
    }
    with measured(spark) as metrics:
        rows = trailing_history(
            TableReader(spark, write_tables(tmp_path, tables)).book, today
        ).collect()
    assert len(rows) == 24 + today.month
    assert all(
        row.total_paid == (row.snapshot_date - release_date).days for row in rows
    )
    assert metrics["shuffled"] < 100
