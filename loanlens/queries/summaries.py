"""Portfolio summaries by region, borrower, credit band, vintage and month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.plans import (
    accounts,
    aging,
    borrowers,
    cohorts,
    estimates,
    master,
    portfolio,
)
from loanlens.queries import AS_OF, balances
from loanlens.sources.tables import TableReader


def _monthly_positions(tables: TableReader, as_of: datetime) -> DataFrame:
    loans_df = master.deduplicate_loans(tables.loans)
    return aging.monthly_positions(
        loans_df, tables.schedules, tables.payments, utc_today(as_of)
    )


def roll_rates(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute month-over-month loan transition rates between aging buckets."""
    return cohorts.roll_rates(_monthly_positions(TableReader(spark, folder), as_of))


def vintage_curves(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute default and repayment curves by loan release month."""
    return cohorts.vintage_curves(_monthly_positions(TableReader(spark, folder), as_of))


def first_payment_defaults(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the first payment default rate (over 30 days past due) by vintage and credit band."""
    tables = TableReader(spark, folder)
    loans_df = master.loan_master(tables.borrowers, tables.loans)
    settlement_df = balances.instalment_settlement(spark, folder, as_of)
    return cohorts.first_payment_defaults(loans_df, settlement_df, utc_today(as_of))


def default_survival(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the default-free survival probability by loan age and credit band."""
    positions_df = aging.book_history(TableReader(spark, folder).book, utc_today(as_of))
    return cohorts.default_survival(positions_df)


def risk_by_region(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate portfolio at risk by city, by state and overall."""
    return portfolio.risk_by_region(TableReader(spark, folder).book, utc_today(as_of))


def risk_by_credit_band(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group reported PAR days, amount at risk and days past due by credit band and release year."""
    return portfolio.risk_by_credit_band(TableReader(spark, folder).book, as_of)


def borrower_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each borrower's total exposure across loans and their most overdue loan."""
    return portfolio.borrower_exposure(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def top_arrears_by_state(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each state's top 20 loans by arrears as a collections worklist."""
    return portfolio.top_arrears_by_state(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def monthly_collections(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate amounts due and collected by state and month."""
    return portfolio.monthly_collections(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def collections_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily restatements of monthly collections from late-arriving or corrected payments."""
    tables = TableReader(spark, folder)
    return accounts.collections_restatements(tables.payments, tables.payment_feed)


def receivables_rollforward(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll the balance forward by month with new loans, collections, write-offs and net losses."""
    tables = TableReader(spark, folder)
    return accounts.receivables_rollforward(
        tables.loans, tables.schedules, tables.payments, tables.losses, utc_today(as_of)
    )


def write_off_recoveries(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute cumulative monthly recoveries for each month's write-offs."""
    return accounts.write_off_recoveries(
        TableReader(spark, folder).losses, utc_today(as_of)
    )


def future_cash_flows(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate future instalments, net of prepayments, by month and current aging bucket."""
    tables = TableReader(spark, folder)
    today = utc_today(as_of)
    return portfolio.future_cash_flows(
        tables.loans, tables.schedules, tables.payments, today
    )


def exposure_concentration(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the borrower concentration of each state's outstanding balance."""
    return portfolio.exposure_concentration(
        TableReader(spark, folder).book, utc_today(as_of)
    )


def linked_borrower_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of borrowers connected by joint loans, with the total lent to each group."""
    return borrowers.linked_borrower_groups(TableReader(spark, folder).loans)


def approx_lateness_quantiles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of settlement delay for each month's instalments."""
    return estimates.approx_lateness_quantiles(
        balances.instalment_settlement(spark, folder, as_of)
    )


def approx_paying_loans(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct paying loan counts per day and over trailing 30- and 90-day windows."""
    return estimates.approx_paying_loans(
        TableReader(spark, folder).payments, utc_today(as_of)
    )


def approx_busiest_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter loans, such as pooled accounts, by share of each month's payment rows."""
    return estimates.approx_busiest_loans(TableReader(spark, folder).payments)
