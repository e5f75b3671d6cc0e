"""Instalments and payments in a common schema, the input to every per-loan metric.

The data can be heavily skewed by loan, so per-loan windows never run directly over these entries.
They run over daily aggregates, where a loan's row count is bounded by its date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from loanlens.functions.money import sum_or_zero, to_cents


def instalment_entries(schedules: DataFrame) -> DataFrame:
    """Return instalments as (loan_id, is_payment, entry_id, day, amount), rounded to cents."""
    return schedules.select(
        "loan_id",
        lit(False).alias("is_payment"),
        col("schedule_id").alias("entry_id"),
        col("expected_payment_date").alias("day"),
        to_cents("expected_payment_amount").alias("amount"),
    )


def payment_entries(payments: DataFrame) -> DataFrame:
    """Return payments as (loan_id, is_payment, entry_id, day, amount), rounded to cents."""
    return payments.select(
        "loan_id",
        lit(True).alias("is_payment"),
        col("payment_id").alias("entry_id"),
        col("date_paid").alias("day"),
        to_cents("amount_paid").alias("amount"),
    )


def all_entries(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Union instalments and payments so that they share a single shuffle."""
    return instalment_entries(schedules).unionByName(payment_entries(payments))


def balance_delta() -> Column:
    """Return an entry's effect on the balance: its amount, negated for payments."""
    return when(col("is_payment"), -col("amount")).otherwise(col("amount"))


def filter_before_date(entries: DataFrame, today: date) -> DataFrame:
    """Keep entries dated strictly before ``today``. Entries with a null date are dropped."""
    return entries.where(col("day") < today)


def daily_amounts(entries: DataFrame) -> DataFrame:
    """Sum the amounts due and paid per loan and day, as (loan_id, is_payment, day, amount).

    Entries with a null ``loan_id`` are dropped, and null amounts are treated as 0.
    """
    return (
        entries.where(col("loan_id").isNotNull())
        .groupBy("loan_id", "is_payment", "day")
        .agg(sum_or_zero("amount").alias("amount"))
    )
