"""Queries that read, validate and merge landed files and the payment feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.jobs import close, histories, ingest, payments, schedules
from loanlens.plans import feed, intake, rescheduling
from loanlens.queries import AS_OF
from loanlens.scratch import create_scratch_dir
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import TableReader


def ingest_loan_book(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files into the four loan tables and return each table's control totals."""
    landing = LandingZone.table(folder, "source_files")
    return ingest.ingest_loan_book(spark, landing, create_scratch_dir(spark, "book"))


def source_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed file's validity, share id, row count and, if a duplicate, its original."""
    return intake.source_file_audit(TableReader(spark, folder).source_files)


def landed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each landed file into untyped cells according to its declared file type."""
    return intake.landed_cells(TableReader(spark, folder).source_files)


def load_borrower_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed borrower sheets, preserving raw cell values."""
    return ingest.read_landed_table(
        spark, LandingZone.table(folder, "source_files"), "borrowers"
    )


def load_loan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed rows from the landed loan files, mapping columns by position."""
    return ingest.read_landed_table(
        spark, LandingZone.table(folder, "source_files"), "loans"
    )


def load_schedule_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed instalments from the first worksheet of each landed workbook."""
    landing = LandingZone.table(folder, "source_files")
    return ingest.read_landed_table(spark, landing, "payment_schedules")


def load_payment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed rows from the landed payment files. Dates must be month/day/year or blank."""
    return ingest.read_landed_table(
        spark, LandingZone.table(folder, "source_files"), "loan_payments"
    )


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined records with their rejection reasons, so senders can correct them."""
    landing = LandingZone.table(folder, "source_files")
    rejected_df = ingest.quarantine_rows(
        spark, landing, create_scratch_dir(spark, "quarantine")
    )
    return rejected_df.drop("record_num", "cells")


def infer_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each landed CSV file to detect schema drift."""
    return intake.infer_csv_schemas(TableReader(spark, folder).source_files)


def validate_payment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all feed records with typed columns and a rejection reason for invalid records."""
    landing = LandingZone.table(folder, "payment_feed")
    return payments.split_payment_feed(
        spark, landing, create_scratch_dir(spark, "feed")
    )


def payment_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed records that changed a payment's loan, date or amount, with the prior values."""
    tables = TableReader(spark, folder)
    return feed.payment_corrections(tables.payments, tables.payment_feed)


def upsert_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored payments after upserting new and corrected feed records by payment id."""
    landing = LandingZone.table(folder, "payment_feed")
    merged_df = payments.upsert_payments(
        spark, folder, landing, create_scratch_dir(spark, "payments")
    )
    return merged_df.drop("received_at")


def refresh_loan_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally refresh a stored risk report, recomputing only loans affected by the feed."""
    landing = LandingZone.table(folder, "payment_feed")
    target = create_scratch_dir(spark, "report")
    return payments.refresh_loan_report(spark, folder, landing, target, as_of)


def replace_loan_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored schedules after replacing each loan's schedule from its latest workbook."""
    landing = LandingZone.table(folder, "source_files")
    target = create_scratch_dir(spark, "schedules")
    return schedules.replace_loan_schedules(spark, folder, landing, target).drop(
        "landed_at"
    )


def schedule_restructurings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivered schedule with the stored one and flag those that ease the terms."""
    tables = TableReader(spark, folder)
    return rescheduling.schedule_restructurings(tables.schedules, tables.source_files)


def borrower_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a versioned history of borrower addresses and scores from stored and landed sheets."""
    landing = LandingZone.table(folder, "source_files")
    target = create_scratch_dir(spark, "history")
    return histories.store_borrower_history(spark, folder, landing, target)


def close_business_day(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge all files, payments and rates, then return each loan's arrears and their USD value."""
    target = create_scratch_dir(spark, "book")
    output = create_scratch_dir(spark, "export")
    day = utc_today(as_of)
    return close.close_business_day(
        spark, LandingZone(folder), folder, target, output, day
    )
