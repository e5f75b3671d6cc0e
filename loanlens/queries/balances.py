"""Queries for current and historical loan balances: arrears, aging, settlement and interest."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.jobs import histories
from loanlens.plans import aging, arrears, interest, settlement, statements
from loanlens.queries import AS_OF
from loanlens.scratch import create_scratch_dir
from loanlens.sources.tables import TableReader


def arrears_timeline(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's daily arrears balance as date intervals."""
    tables = TableReader(spark, folder)
    return arrears.arrears_timeline(tables.schedules, tables.payments, utc_today(as_of))


def loan_arrears(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's current arrears and total days in arrears."""
    return arrears.loan_arrears(
        TableReader(spark, folder).loans, arrears_timeline(spark, folder, as_of)
    )


def arrears_episodes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's continuous periods in arrears, with their duration and peak amount."""
    return arrears.arrears_episodes(
        arrears_timeline(spark, folder, as_of), utc_today(as_of)
    )


def daily_portfolio_arrears(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily portfolio arrears, with counts of loans entering and leaving arrears."""
    return arrears.daily_portfolio_arrears(
        arrears_timeline(spark, folder, as_of), utc_today(as_of)
    )


def arrears_aging(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's arrears, outstanding balance and aging by its oldest unpaid instalment."""
    tables = TableReader(spark, folder)
    return aging.arrears_aging(
        tables.loans, tables.schedules, tables.payments, utc_today(as_of)
    )


def arrears_changes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find loans whose aging bucket has changed in the last week."""
    tables = TableReader(spark, folder)
    today = utc_today(as_of)
    last_week = today - timedelta(weeks=1)
    return aging.arrears_changes(
        tables.loans, tables.schedules, tables.payments, last_week, today
    )


def monthly_positions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return start-of-month snapshots of each loan's balances and aging since its release."""
    output_dir = create_scratch_dir(spark, "positions")
    return histories.store_monthly_positions(spark, folder, output_dir, as_of)


def loan_statement(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List each loan's past instalments and payments with a running balance."""
    tables = TableReader(spark, folder)
    return statements.loan_statement(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def loan_last_activity(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's latest payment, latest due instalment and next instalment."""
    tables = TableReader(spark, folder)
    return statements.loan_last_activity(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def allocate_payments(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Allocate each payment to instalments, oldest first (FIFO)."""
    tables = TableReader(spark, folder)
    return settlement.allocate_payments(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def instalment_settlement(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the settlement date and days late for each loan and due date."""
    tables = TableReader(spark, folder)
    return settlement.instalment_settlement(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def loan_effective_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's effective annual yield from its principal and dated instalments."""
    tables = TableReader(spark, folder)
    return interest.loan_effective_yield(tables.loans, tables.schedules)


def loan_interest_accrual(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Split each loan's payments into interest and principal, with both outstanding balances."""
    tables = TableReader(spark, folder)
    return interest.loan_interest_accrual(
        tables.loans, tables.payments, utc_today(as_of)
    )
