"""Model queries over the loan book. Backtests use the latest cutoff with a known outcome."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import first_of_month, utc_today
from loanlens.jobs import backtests
from loanlens.models import anomalies, credit_risk, habits, markov, value_at_risk
from loanlens.plans import aging, portfolio
from loanlens.queries import AS_OF, balances
from loanlens.scratch import create_scratch_dir
from loanlens.sources.tables import TableReader


def _default_backtest(
    spark: SparkSession, folder: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    cutoff = first_of_month(utc_today(as_of), -credit_risk.DEFAULT_HORIZON_MONTHS)
    return backtests.backtest_default_model(
        spark, folder, create_scratch_dir(spark, "model"), cutoff
    )


def default_risk_model(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each performing loan's default probability as of six months ago, with its outcome."""
    scores_df, _ = _default_backtest(spark, folder, as_of)
    return scores_df


def default_model_quality(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return ranking and calibration metrics for the default risk model."""
    _, metrics_df = _default_backtest(spark, folder, as_of)
    return metrics_df


def recovery_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each overdue loan's predicted and actual three-month arrears recovery rate."""
    cutoff = first_of_month(utc_today(as_of), -credit_risk.RECOVERY_HORIZON_MONTHS)
    return credit_risk.recovery_forecast(TableReader(spark, folder).book, cutoff)


def expected_credit_loss(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each open loan's lifetime loss from its schedule and the default and loss models."""
    return credit_risk.expected_credit_loss(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def eventual_default_odds(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate one-year and lifetime default probabilities by credit band and aging bucket."""
    positions_df = aging.book_history(TableReader(spark, folder).book, utc_today(as_of))
    return markov.eventual_default_odds(positions_df)


def default_value_at_risk(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate one-year default value at risk for each state and the whole portfolio."""
    aged_df = portfolio.aged_loans(TableReader(spark, folder).book, utc_today(as_of))
    return value_at_risk.default_value_at_risk(
        aged_df, eventual_default_odds(spark, folder, as_of)
    )


def repayment_segments(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster loans into five repayment behaviour segments, from punctual to stopped."""
    return habits.repayment_segments(
        balances.instalment_settlement(spark, folder, as_of)
    )


def impute_credit_scores(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each borrower's credit score, imputing missing or invalid scores from their loans."""
    return habits.impute_credit_scores(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def payment_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each payment for amount and timing anomalies relative to its loan and similar loans."""
    tables = TableReader(spark, folder)
    today = utc_today(as_of)
    return anomalies.payment_anomalies(
        tables.loans, tables.schedules, tables.payments, today
    )


def anomaly_review_yield(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count flagged payments, and the confirmed errors among them, at each score threshold."""
    scores_df = payment_anomalies(spark, folder, as_of)
    return anomalies.anomaly_review_yield(
        scores_df, TableReader(spark, folder).payment_reviews
    )
