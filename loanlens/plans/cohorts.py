"""Cohort analysis of loan performance. ``positions`` comes from ``aging.monthly_positions``."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    min_by,
    product,
    when,
)

from loanlens.functions.clock import days_between, month_start
from loanlens.functions.columns import ratio
from loanlens.functions.money import sum_money, sum_or_zero
from loanlens.operators.ordered import preceding_frame, so_far
from loanlens.plans.aging import CLOSED, DEFAULTED


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by snapshot date."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def monthly_moves(positions: DataFrame) -> DataFrame:
    """Return the transitions (from_bucket, to_bucket) between each loan's consecutive positions."""
    return (
        positions.withColumn(
            "to_bucket", lead("aging_bucket").over(loan_history_window())
        )
        .where(col("to_bucket").isNotNull())
        .withColumnRenamed("aging_bucket", "from_bucket")
    )


def roll_rates(positions: DataFrame) -> DataFrame:
    """Compute, per month and bucket, the share of loans in each bucket the following month."""
    total_transitions = F.sum("loan_count").over(
        Window.partitionBy("from_date", "from_bucket")
    )
    return (
        monthly_moves(positions)
        .groupBy(col("snapshot_date").alias("from_date"), "from_bucket", "to_bucket")
        .agg(
            count("*").alias("loan_count"),
            sum_money("outstanding").alias("outstanding"),
        )
        .withColumn("roll_rate", col("loan_count") / total_transitions)
    )


def vintage_curves(positions: DataFrame) -> DataFrame:
    """Aggregate defaults and repayments by vintage and months on book, including cured defaults."""
    ever_defaulted = bool_or(col("aging_bucket") == DEFAULTED).over(
        so_far(loan_history_window())
    )
    return (
        positions.withColumn("ever_defaulted", ever_defaulted)
        .groupBy(month_start("date_of_release").alias("vintage"), "months_on_book")
        .agg(
            count("*").alias("loan_count"),
            sum_or_zero("loan_amount").alias("principal"),
            sum_money("total_paid").alias("total_paid"),
            sum_money("arrears_amount").alias("total_arrears"),
            count_if("ever_defaulted").alias("defaulted_loans"),
        )
        .withColumns(
            {
                "default_rate": ratio("defaulted_loans", "loan_count"),
                "payback_ratio": ratio("total_paid", "principal"),
            }
        )
    )


def first_payment_defaults(
    loans: DataFrame, settlement: DataFrame, today: date, grace_days: int = 30
) -> DataFrame:
    """Count loans whose first instalment went unpaid past ``grace_days``, by vintage and band.

    This is the earliest sign of fraud or loose underwriting. ``loans`` is the loan master; only
    loans whose first instalment fell due more than ``grace_days`` ago are included.
    """
    first_instalments = (
        settlement.where(col("cumulative_due") > 0)
        .groupBy("loan_id")
        .agg(
            F.min("due_date").alias("due_date"),
            min_by("days_late", "due_date").alias("late"),
        )
        .where(days_between("due_date", lit(today)) > grace_days)
    )
    is_default = col("late") > grace_days
    return (
        loans.where(isnotnull("date_of_release"))
        .join(first_instalments, "loan_id")
        .groupBy(month_start("date_of_release").alias("vintage"), "credit_band")
        .agg(
            count("*").alias("loan_count"),
            count_if(is_default).alias("defaulted_loans"),
            sum_or_zero(when(is_default, col("loan_amount"))).alias(
                "defaulted_principal"
            ),
        )
        .withColumn("default_rate", ratio("defaulted_loans", "loan_count"))
    )


def default_survival(positions: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier default-free survival by credit band and months on book.

    A loan is at risk until it first defaults, closes or reaches its last snapshot. The last two
    cases are right-censored: it is unknown whether the loan would have defaulted.
    """
    bucket = col("aging_bucket")
    is_terminal = bucket.isin(DEFAULTED, CLOSED)
    at_risk = positions.withColumns(
        {
            "earlier_ends": count_if(is_terminal).over(
                preceding_frame(loan_history_window())
            ),
            "exits": is_terminal
            | lead("snapshot_date").over(loan_history_window()).isNull(),
        }
    ).where(col("earlier_ends") == 0)
    cumulative_window = so_far(
        Window.partitionBy("credit_band").orderBy("months_on_book")
    )
    conditional_survival = 1 - col("defaulted") / col("loans_at_risk")
    return (
        at_risk.groupBy("credit_band", "months_on_book")
        .agg(
            count("*").alias("loans_at_risk"),
            count_if(bucket == DEFAULTED).alias("defaulted"),
            count_if(col("exits") & (bucket != DEFAULTED)).alias("censored"),
        )
        .withColumn("survival", product(conditional_survival).over(cumulative_window))
    )
