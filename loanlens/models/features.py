"""Loan features for the models. Every feature is bounded so that outliers can't dominate."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    log,
    log1p,
    when,
)

from loanlens.functions.clock import days_between
from loanlens.functions.columns import clamp, ratio
from loanlens.operators.ordered import so_far
from loanlens.plans.cohorts import loan_history_window


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio clamped to [0, 1]; null unless ``denominator`` is positive."""
    return clamp(ratio(numerator, denominator), 0.0, 1.0)


def _cast_to_double(features: Mapping[str, Column]) -> dict[str, Column]:
    return {name: value.cast("double") for name, value in features.items()}


def term_features() -> dict[str, Column]:
    """Return feature expressions for a loan's terms, based on the loan master columns."""
    rate = col("interest_rate")
    return _cast_to_double(
        {
            # A rate of 0 is far more often missing data than a real interest rate.
            "priced_at": when((rate > 0) & (rate <= 100), rate),
            "down_payment_share": share(col("down_payment"), col("loan_amount")),
            "log_amount": log(when(col("loan_amount") > 0, col("loan_amount"))),
            "log_term": log(clamp("term", 1.0, 600.0)),
        }
    )


def position_features() -> dict[str, Column]:
    """Return point-in-time features for a loan's monthly position, with no look-ahead."""
    days_overdue = col("days_overdue")
    due, paid, arrears, outstanding = (
        col(name).cast("double")
        for name in ("total_due", "total_paid", "arrears_amount", "outstanding")
    )
    not_yet_due = outstanding - arrears

    def trailing_delta(months: int, total: Column) -> Column:
        return total - lag(total, months, 0.0).over(loan_history_window())

    def coverage_ratio(numerator: Column, denominator: Column) -> Column:
        return coalesce(share(numerator, denominator), lit(1.0))

    behavior_features = {
        "score": col("credit_score"),
        "log_age": log1p(
            greatest(days_between("date_of_release", "snapshot_date"), lit(0))
        ),
        "log_overdue": log1p(days_overdue),
        **{f"overdue_over_{days}": days_overdue > days for days in (0, 15, 30, 60, 90)},
        "log_overdue_before": log1p(
            lag(days_overdue, 1, 0).over(loan_history_window())
        ),
        "log_worst_overdue": log1p(
            F.max(days_overdue).over(so_far(loan_history_window()))
        ),
        "overdue_month_share": avg((days_overdue > 0).cast("int")).over(
            so_far(loan_history_window())
        ),
        "paid_share": coverage_ratio(paid, due),
        "paid_share_month": coverage_ratio(
            trailing_delta(1, paid), trailing_delta(1, due)
        ),
        "paid_share_quarter": coverage_ratio(
            trailing_delta(3, paid), trailing_delta(3, due)
        ),
        "silent_for_month": trailing_delta(1, paid) <= 0,
        "silent_for_quarter": trailing_delta(3, paid) <= 0,
        "never_paid": paid <= 0,
        "nothing_due_yet": due <= 0,
        "quarter_covers_arrears": coverage_ratio(trailing_delta(3, paid), arrears),
        "share_to_come": share(not_yet_due, outstanding + paid),
        "quarter_to_come": coverage_ratio(not_yet_due, trailing_delta(3, due)),
        "nothing_to_come": not_yet_due <= 0,
    }
    return term_features() | _cast_to_double(behavior_features)
