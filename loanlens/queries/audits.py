"""Data quality queries for the loan book's keys, values and reported risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.plans import master, pairing, quality
from loanlens.queries import AS_OF
from loanlens.sources.tables import TableReader


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null primary keys in the four loan tables."""
    return quality.check_primary_keys(TableReader(spark, folder).book)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan keys in loans, instalments and payments, with the total amount for each."""
    return quality.check_foreign_keys(TableReader(spark, folder).book)


def orphan_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a correction for each orphan borrower or loan id, where a unique match exists."""
    return quality.orphan_key_repairs(TableReader(spark, folder).book)


def loan_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loan with cleaned borrower details and row counts before deduplication."""
    tables = TableReader(spark, folder)
    return master.loan_master(tables.borrowers, tables.loans)


def loan_book_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row, null, blank and distinct counts and skew per column of the four loan tables."""
    return quality.loan_book_profile(TableReader(spark, folder).book)


def loan_consistency_audit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find inconsistencies between each loan's dates, schedule and payments."""
    tables = TableReader(spark, folder)
    today = utc_today(as_of)
    return quality.loan_consistency_audit(
        tables.loans, tables.schedules, tables.payments, today
    )


def duplicate_payment_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that may have been posted twice under different ids."""
    tables = TableReader(spark, folder)
    return quality.duplicate_payment_suspects(tables.schedules, tables.payments)


def par_rule_coverage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count due instalments by month and PAR rule, including those that match no rule."""
    tables = TableReader(spark, folder)
    return pairing.par_rule_coverage(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def risk_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Identify where the report omits, understates or overstates a loan's actual arrears."""
    tables = TableReader(spark, folder)
    return quality.risk_reconciliation(
        tables.loans, tables.schedules, tables.payments, as_of
    )
