"""Default, recovery and loss models trained on the loan book's monthly positions.

Each historical position is a training example with backward-looking features and a forward-looking
label. Backtests train only on positions whose outcome was known by the cutoff, so no payment dated
on or after the cutoff leaks into the model or the features it scores.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    when,
)

from loanlens.functions.clock import calendar_months_between, first_of_month
from loanlens.functions.columns import ratio
from loanlens.functions.money import cast_to_total
from loanlens.models.features import position_features, share
from loanlens.models.regression import fit_prediction
from loanlens.operators.ordered import running_sum, scan_in_order, unbounded_frame
from loanlens.plans.aging import (
    CLOSED,
    DEFAULTED,
    OPEN_BUCKETS,
    book_history,
    trailing_history,
)
from loanlens.plans.cohorts import loan_history_window
from loanlens.plans.portfolio import upcoming_instalments
from loanlens.scratch import stage
from loanlens.session import run_concurrently
from loanlens.sources.tables import LoanBook

DEFAULT_HORIZON_MONTHS = 6
RECOVERY_HORIZON_MONTHS = 3

# Workout period: a default's loss is treated as realized after this many months.
WORKOUT_MONTHS = 12
# Months from the first missed instalment to default, for a loan that stops paying.
MONTHS_TO_DEFAULT = 3


def _lead_months(col_name: str, months: int) -> Column:
    return lead(col_name, months).over(loan_history_window())


def _defaults_within_horizon() -> Column:
    """Return the default label; null if the loan is closed, defaulted or lacks a full horizon."""
    defaulted = _lead_months("aging_bucket", DEFAULT_HORIZON_MONTHS) == DEFAULTED
    return when(col("aging_bucket").isin(*OPEN_BUCKETS), defaulted)


def _prepare_training_data(
    history: DataFrame,
    labels: Mapping[str, Column],
    condition: Column,
    *extra_cols: str
) -> tuple[DataFrame, list[str]]:
    """Stage positions matching ``condition`` with features and labels; also return feature names."""
    features = position_features()
    examples = history.withColumns({**features, **labels}).where(condition)
    columns = ["loan_id", "snapshot_date", *extra_cols, *features, *labels]
    return stage(examples.select(columns), "examples"), list(features)


def _backtest(
    examples: DataFrame,
    features: list[str],
    label: str,
    cutoff: date,
    horizon_months: int,
) -> DataFrame:
    """Train on outcomes known by the cutoff and return that date's positions with a ``prediction``."""
    training_data = examples.where(
        col("snapshot_date") <= first_of_month(cutoff, -horizon_months)
    )
    prediction = fit_prediction(
        training_data, features, label, "binomial", without_examples=0.5
    )
    return examples.where(col("snapshot_date") == cutoff).withColumn(
        "prediction", prediction
    )


def default_risk_model(book: LoanBook, cutoff: date) -> DataFrame:
    """Predict the six-month probability of default for each loan performing at the cutoff.

    Default means being over 90 days overdue six months later. ``cutoff`` is truncated to the first
    of its month. ``defaulted`` is the observed outcome.
    """
    cutoff = first_of_month(cutoff)
    examples, features = _prepare_training_data(
        book_history(book, first_of_month(cutoff, DEFAULT_HORIZON_MONTHS)),
        {"defaulted": _defaults_within_horizon()},
        isnotnull("defaulted"),
    )
    return _backtest(
        examples, features, "defaulted", cutoff, DEFAULT_HORIZON_MONTHS
    ).select("loan_id", col("prediction").alias("default_probability"), "defaulted")


def default_model_quality(scored: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for the output of ``default_risk_model``.

    ROC AUC is exact, with tied pairs counting as half.
    """
    probability = col("default_probability")
    outcome = col("defaulted").cast("int")
    bad, good = col("bad"), col("good")
    counts_by_score = stage(
        scored.groupBy(lit("all").alias("population"), probability).agg(
            F.sum(outcome).alias("bad"), F.sum(1 - outcome).alias("good")
        ),
        "levels",
    )
    ranked = scan_in_order(
        counts_by_score, ["population"], [probability], good_so_far=running_sum(good)
    )
    loan_count = F.sum(bad + good)
    concordant_pairs = F.sum(bad * (col("good_so_far") - good / 2))
    squared_error = F.sum(bad * (1 - probability) ** 2 + good * probability**2)
    return ranked.agg(
        coalesce(loan_count, lit(0)).alias("loan_count"),
        ratio(F.sum(bad), loan_count).alias("default_rate"),
        ratio(F.sum((bad + good) * probability), loan_count).alias("mean_probability"),
        ratio(concordant_pairs, F.sum(bad).cast("double") * F.sum(good)).alias(
            "roc_auc"
        ),
        ratio(squared_error, loan_count).alias("brier_score"),
    )


def recovery_forecast(book: LoanBook, cutoff: date) -> DataFrame:
    """Predict the share of arrears repaid within three months for each loan overdue at the cutoff.

    ``cutoff`` is truncated to the first of its month. ``recovered_share`` is the observed outcome.
    """
    cutoff = first_of_month(cutoff)
    paid_in_horizon = _lead_months("total_paid", RECOVERY_HORIZON_MONTHS) - col(
        "total_paid"
    )
    examples, features = _prepare_training_data(
        book_history(book, first_of_month(cutoff, RECOVERY_HORIZON_MONTHS)),
        {"recovered_share": share(paid_in_horizon, col("arrears_amount"))},
        isnotnull("recovered_share"),
        "arrears_amount",
    )
    return _backtest(
        examples, features, "recovered_share", cutoff, RECOVERY_HORIZON_MONTHS
    ).select(
        "loan_id",
        "arrears_amount",
        col("prediction").alias("predicted_share"),
        "recovered_share",
    )


def _loss_given_default() -> Column:
    """Return realized loss given default (LGD) for defaulted positions past the workout period.

    LGD is the still-unpaid share of everything owed between the position's date and today.
    """

    def latest_value(col_name: str) -> Column:
        return last(col_name).over(unbounded_frame(loan_history_window()))

    is_past_workout = (col("aging_bucket") == DEFAULTED) & (
        col("months_ago") >= WORKOUT_MONTHS
    )
    return when(
        is_past_workout,
        share(
            latest_value("arrears_amount"),
            latest_value("total_due") - col("total_paid"),
        ),
    )


def _score_open_loans(book: LoanBook, today: date) -> DataFrame:
    """Return today's open loans with predicted ``default_chance`` and ``loss_given_default``."""
    is_defaulted = col("aging_bucket") == DEFAULTED
    balance_cols = [
        "aging_bucket",
        "total_due",
        "total_paid",
        "arrears_amount",
        "outstanding",
    ]
    labels = {
        "defaulted": _defaults_within_horizon(),
        "lost_share": _loss_given_default(),
        "is_new_default": is_defaulted
        & ~lag(is_defaulted, 1, False).over(loan_history_window()),
    }
    examples, features = _prepare_training_data(
        trailing_history(book, today),
        labels,
        col("aging_bucket") != CLOSED,
        *balance_cols,
    )
    # A performing loan's features at default are unknown, so it gets the average LGD.
    new_defaults = examples.where("is_new_default")
    fit = partial(fit_prediction, family="binomial")
    default_probability, predicted_lgd, mean_lgd = run_concurrently(
        examples.sparkSession,
        [
            partial(fit, examples, features, "defaulted", without_examples=0.5),
            partial(fit, examples, features, "lost_share", without_examples=1.0),
            partial(fit, new_defaults, [], "lost_share", without_examples=1.0),
        ],
    )
    return examples.where(col("snapshot_date") == today).select(
        "loan_id",
        *balance_cols,
        coalesce("priced_at", lit(0.0)).alias("interest_rate"),
        when(is_defaulted, 1.0).otherwise(default_probability).alias("default_chance"),
        when(is_defaulted, predicted_lgd)
        .otherwise(mean_lgd)
        .alias("loss_given_default"),
    )


def expected_credit_loss(book: LoanBook, today: date) -> DataFrame:
    """Compute each open loan's lifetime loss provision as the present value of expected shortfalls.

    Arrears and each upcoming instalment are weighted by the probability that the loan has stopped
    paying by their date. This extrapolates the predicted six-month default probability at a
    constant monthly hazard rate, and is 1 for a defaulted loan. The weighted exposure is multiplied
    by the LGD estimated from past defaults and discounted at the loan's own interest rate.
    """

    def cumulative_pd(months: Column | int) -> Column:
        return 1 - F.pow(1 - col("default_chance"), months / DEFAULT_HORIZON_MONTHS)

    loans = _score_open_loans(book, today)
    months = col("months_ahead")
    overdue = loans.withColumns(
        {"months_ahead": lit(0), "amount": col("arrears_amount")}
    )
    upcoming = upcoming_instalments(loans, book.schedules, today).withColumns(
        {
            "months_ahead": calendar_months_between(lit(today), "due_month"),
            "amount": col("amount_scheduled") - col("amount_prepaid"),
        }
    )
    default_probability = cumulative_pd(months + MONTHS_TO_DEFAULT)
    monthly_rate = col("interest_rate") / 100 / 12
    discount = F.pow(1 + monthly_rate, -months)
    loss = F.sum(
        col("amount") * default_probability * col("loss_given_default") * discount
    )
    return (
        overdue.unionByName(upcoming.select(overdue.columns))
        .groupBy("loan_id", "aging_bucket", "outstanding", "loss_given_default")
        .agg(
            F.max(months).alias("months_left"),
            F.max(least(default_probability, cumulative_pd(12))).alias(
                "default_within_12"
            ),
            F.max(default_probability).alias("default_lifetime"),
            least(cast_to_total(loss), "outstanding").alias("expected_loss"),
        )
        .withColumn("coverage_ratio", ratio("expected_loss", "outstanding"))
    )
