"""Tests for the ML models: accuracy on held-out data and no leakage of future data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from loanlens.jobs.backtests import backtest_default_model
from loanlens.models import regression
from loanlens.models.habits import BEHAVIOR_FEATURES
from loanlens.queries import forecasts
from loanlens.schemas import LOAN_TABLES
from tests.support import at, run_sql_definition, read_stored_rows, write_tables

DEFAULT_CUTOFF = date(2021, 12, 1)
RECOVERY_CUTOFF = date(2022, 3, 1)
LAST_SNAPSHOT = date(2022, 6, 1)


def to_indexed_pandas(result) -> pd.DataFrame:
    """Convert a Spark or Arrow result to pandas, indexed and sorted by its first column."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().set_index(table.column_names[0]).sort_index()


def get_positions_on(folder: str, snapshot_date: date) -> pd.DataFrame:
    positions = to_indexed_pandas(run_sql_definition("monthly_positions", folder))
    return positions[positions.snapshot_date == snapshot_date]


def write_modified_book(folder: str, output_folder, table_name: str, transform) -> str:
    """Write a copy of the loan book with ``transform`` applied to one table's rows."""
    tables = {name: read_stored_rows(folder, name) for name in LOAN_TABLES}
    return write_tables(
        output_folder, tables | {table_name: transform(tables[table_name])}
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_default_model_out_of_time_auc_and_calibration(spark, sample_folder, tmp_path):
    scores, metrics = backtest_default_model(
        spark, sample_folder, tmp_path, DEFAULT_CUTOFF
    )
    scores = to_indexed_pandas(scores)
    metrics = metrics.first()
    probs = scores.default_probability
    labels = scores.defaulted
    assert roc_auc(probs, labels) >= 0.8
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.03)
    brier = ((probs - labels) ** 2).mean()
    expected = (len(scores), labels.mean(), probs.mean(), roc_auc(probs, labels), brier)
    assert tuple(metrics) == pytest.approx(expected)


def test_default_model_scores_every_performing_loan(spark, odd_folder):
    scores = to_indexed_pandas(forecasts.default_risk_model(spark, odd_folder))
    at_cutoff = get_positions_on(odd_folder, DEFAULT_CUTOFF)
    performing_ids = at_cutoff.index[
        ~at_cutoff.aging_bucket.isin(["closed", "over_90"])
    ]
    final_buckets = get_positions_on(odd_folder, LAST_SNAPSHOT).aging_bucket[
        performing_ids
    ]
    assert scores.defaulted.to_dict() == (final_buckets == "over_90").to_dict() != {}
    assert scores.default_probability.between(0, 1).all()


def test_recovery_forecast(spark, folder, sample_folder):
    forecast = to_indexed_pandas(forecasts.recovery_forecast(spark, folder))
    overdue = get_positions_on(folder, RECOVERY_CUTOFF).query("arrears_amount > 0")
    paid = (
        get_positions_on(folder, LAST_SNAPSHOT).total_paid[overdue.index]
        - overdue.total_paid
    )
    recovered = (paid / overdue.arrears_amount).astype(float).clip(0, 1)
    assert forecast.arrears_amount.to_dict() == overdue.arrears_amount.to_dict()
    assert list(forecast.recovered_share) == pytest.approx(list(recovered))
    assert forecast.predicted_share.between(0, 1).all()
    if folder == sample_folder:
        assert (
            (forecast.predicted_share - recovered) ** 2
        ).mean() <= 0.35 * recovered.var(ddof=0)


@pytest.mark.parametrize(
    "query, cutoff, prediction, outcome",
    [
        (
            forecasts.default_risk_model,
            DEFAULT_CUTOFF,
            "default_probability",
            "defaulted",
        ),
        (
            forecasts.recovery_forecast,
            RECOVERY_CUTOFF,
            "predicted_share",
            "recovered_share",
        ),
    ],
)
def test_payments_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, sample_folder, tmp_path, query, cutoff, prediction, outcome
):
    def filter_before_cutoff(payments: list[tuple]) -> list[tuple]:
        return [payment for payment in payments if (payment[2] or date.min) < cutoff]

    book = write_modified_book(
        sample_folder, tmp_path, "loan_payments", filter_before_cutoff
    )
    full = to_indexed_pandas(query(spark, sample_folder))
    truncated = to_indexed_pandas(query(spark, book))
    assert list(full[prediction]) == pytest.approx(
        list(truncated[prediction]), abs=1e-6
    )
    assert list(full[outcome]) != list(truncated[outcome])


def test_segments_are_compact_and_ordered_by_delay(spark, folder, sample_folder):
    loans = to_indexed_pandas(forecasts.repayment_segments(spark, folder))
    instalments = to_indexed_pandas(run_sql_definition("instalment_settlement", folder))
    features = [
        instalments.days_late > 0,
        instalments.settled_date.fillna(date.max) < instalments.due_date,
        instalments.settled_date.isna(),
        instalments.days_late.clip(upper=90) / 90,
    ]
    points = loans[list(BEHAVIOR_FEATURES)].to_numpy()
    assert points == pytest.approx(
        pd.concat(features, axis=1).groupby(level=0).mean().to_numpy()
    )

    centroids = loans.groupby("segment").mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == loans.segment).mean() >= 0.97
    assert centroids.delay_index.idxmax() == 4
    if folder == sample_folder:
        assert (
            distances.min(axis=1).sum()
            <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_credit_scores_are_filled_for_every_borrower(spark, folder, sample_folder):
    scores = to_indexed_pandas(forecasts.impute_credit_scores(spark, folder))
    loans = to_indexed_pandas(run_sql_definition("loan_master", folder))
    observed = loans.groupby("borrower_id").credit_score.first()
    pd.testing.assert_series_equal(scores.credit_score, observed)
    assert scores.predicted_score.between(300, 850).all()
    assert list(scores.is_imputed) == list(observed.isna())
    assert list(scores.filled_score) == list(observed.fillna(scores.predicted_score))
    if folder == sample_folder:
        assert (
            np.sqrt(((scores.predicted_score - observed) ** 2).mean())
            <= 0.65 * observed.std()
        )


def test_own_credit_score_does_not_leak_into_prediction(spark, odd_folder, tmp_path):
    before = to_indexed_pandas(forecasts.impute_credit_scores(spark, odd_folder))
    borrower_id = before.credit_score.idxmax()

    def lower_score(borrowers: list[tuple]) -> list[tuple]:
        return [
            (*row[:4], "301") if row[0] == borrower_id else row for row in borrowers
        ]

    book = write_modified_book(odd_folder, tmp_path, "borrowers", lower_score)
    after = to_indexed_pandas(forecasts.impute_credit_scores(spark, book))
    delta = (after.predicted_score - before.predicted_score).abs()
    assert delta[borrower_id] < 1e-6 < delta.max()


def test_every_open_loan_gets_a_provision_within_its_balance(spark, odd_folder):
    provisions = to_indexed_pandas(forecasts.expected_credit_loss(spark, odd_folder))
    open_loans = to_indexed_pandas(
        run_sql_definition("arrears_aging", odd_folder)
    ).query("outstanding > 0")
    columns = ["aging_bucket", "outstanding"]
    pd.testing.assert_frame_equal(provisions[columns], open_loans[columns])
    for name in ("loss_given_default", "default_lifetime", "coverage_ratio"):
        assert provisions[name].between(0, 1).all()
    assert (provisions.default_within_12 <= provisions.default_lifetime).all()
    assert (provisions.query("aging_bucket == 'over_90'").default_within_12 == 1).all()


def test_prior_year_provisions_predict_actual_losses(spark, sample_folder):
    provisions = to_indexed_pandas(
        forecasts.expected_credit_loss(spark, sample_folder, at("2021-03-15 12:00"))
    )
    matured = provisions[provisions.months_left <= 12]
    unpaid = to_indexed_pandas(
        run_sql_definition("arrears_aging", sample_folder)
    ).arrears_amount[matured.index]
    loss_rate = (unpaid / matured.outstanding).astype(float)
    assert float(matured.expected_loss.sum()) == pytest.approx(
        float(unpaid.sum()), rel=0.25
    )
    assert roc_auc(matured.coverage_ratio, loss_rate > 0.25) >= 0.9


def test_every_payment_gets_an_anomaly_score(spark, odd_folder):
    scored = forecasts.payment_anomalies(spark, odd_folder).toArrow().to_pandas()
    assert len(scored) == len(read_stored_rows(odd_folder, "loan_payments"))
    assert np.isfinite(scored.anomaly_score).all()
    assert scored[scored.loan_id.isna() | scored.date_paid.isna()].needs_review.all()


def test_injected_posting_errors_are_flagged_for_review(spark, sample_folder, tmp_path):
    """The injected payments are synthetic: real ones with a shifted decimal point or wrong year."""
    payments = read_stored_rows(sample_folder, "loan_payments")
    valid = [row for row in payments if None not in row and row[3] > 0][::300]
    injected = [
        (loan, "amount", day, amount * Decimal(100)) for loan, _, day, amount in valid
    ]
    injected += [
        (loan, "year", day - timedelta(weeks=520), paid) for loan, _, day, paid in valid
    ]
    book = write_modified_book(
        sample_folder, tmp_path, "loan_payments", lambda rows: rows + injected
    )

    scored = forecasts.payment_anomalies(spark, book).toArrow().to_pandas()
    amount_errors = scored[scored.payment_id == "amount"]
    is_injected = scored.payment_id.isin(["amount", "year"])
    assert (amount_errors.main_reason == "unusual_amount").mean() >= 0.9
    assert amount_errors.needs_review.mean() >= 0.85
    assert scored[scored.payment_id == "year"].needs_review.mean() >= 0.95
    assert scored[~is_injected].needs_review.mean() <= 0.05


@pytest.mark.parametrize(
    "loans, delays, segments", [(1200, 9, 5), (3, 1, 1), (6, 3, 3)]
)
def test_segmentation_handles_low_delinquency_book(
    spark, tmp_path, loans, delays, segments
):
    """Each loan pays its first of twelve instalments a few days late, and the others on time."""
    instalments = [(n, month) for n in range(loans) for month in range(1, 13)]
    tables = {
        "payment_schedules": [
            (f"L{n}", "S", date(2021, month, 1), 9) for n, month in instalments
        ],
        "loan_payments": [
            (f"L{n}", "P", date(2021, month, 1 + (month == 1) * (n % delays)), 9)
            for n, month in instalments
        ],
    }
    result = to_indexed_pandas(
        forecasts.repayment_segments(spark, write_tables(tmp_path, tables))
    )
    assert len(result) == loans and set(result.segment) == set(range(segments))


@pytest.mark.parametrize(
    "query", [forecasts.repayment_segments, forecasts.default_risk_model]
)
def test_fit_raises_at_iteration_limit(spark, odd_folder, monkeypatch, query):
    monkeypatch.setattr(regression, "SAFETY_LIMIT", 1)
    with pytest.raises(regression.ConvergenceError):
        query(spark, odd_folder)
