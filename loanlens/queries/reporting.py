"""Queries for the loan risk report and its intermediate results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.jobs import reports
from loanlens.plans import ledgers, pairing, report
from loanlens.queries import AS_OF
from loanlens.scratch import create_scratch_dir
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import TableReader


def loan_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each loan with its borrower, days past due, totals, amount at risk and PAR days."""
    return reports.export_loan_report(
        spark, folder, create_scratch_dir(spark, "export"), as_of
    )


def loan_report_export(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the report as CSV partitioned by state and return control totals from the files."""
    return reports.export_report_by_state(
        spark, folder, create_scratch_dir(spark, "export"), as_of
    )


def sql_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the risk report from the SQL file bundled with the library."""
    output = create_scratch_dir(spark, "export")
    return reports.export_sql_report(
        spark, reports.RISK_REPORT_SQL_FILE, folder, output, as_of
    )


def loan_report_from_files(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest the landed files, then export and return the risk report in a single run."""
    target = create_scratch_dir(spark, "book")
    output = create_scratch_dir(spark, "export")
    landing = LandingZone.table(folder, "source_files")
    return reports.report_from_files(spark, landing, target, output, as_of)


def schedule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Number each loan's instalments in ascending and descending order and add a running total."""
    return ledgers.schedule_ledger(TableReader(spark, folder).schedules)


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Number each loan's payments in ascending and descending order and add a running total."""
    return ledgers.payment_ledger(TableReader(spark, folder).payments)


def days_past_due(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each scheduled loan's last due date, last payment date and reported days past due."""
    tables = TableReader(spark, folder)
    return report.days_past_due(tables.schedules, tables.payments, as_of)


def match_instalments(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each due instalment to the loan's payment with the same sequence number."""
    tables = TableReader(spark, folder)
    return pairing.match_instalments(
        tables.schedules, tables.payments, utc_today(as_of)
    )


def instalment_risk(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each due instalment's amount at risk and PAR days under the four payment rules."""
    tables = TableReader(spark, folder)
    return pairing.instalment_risk(tables.schedules, tables.payments, utc_today(as_of))


def loan_par_days(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum PAR days over each loan's due instalments."""
    tables = TableReader(spark, folder)
    return report.loan_par_days(tables.schedules, tables.payments, as_of)


def loan_amount_at_risk(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each loan's amount at risk as of its last due instalment."""
    tables = TableReader(spark, folder)
    return report.loan_amount_at_risk(tables.schedules, tables.payments, as_of)


def loan_totals(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each loan's total billed and total paid before the ``as_of`` date."""
    tables = TableReader(spark, folder)
    return report.loan_totals(tables.schedules, tables.payments, utc_today(as_of))
