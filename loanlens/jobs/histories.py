"""Jobs that build the history tables for borrowers and loan positions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import first_of_month, utc_today
from loanlens.plans.aging import monthly_positions
from loanlens.plans.borrowers import HISTORY_SCHEMA, borrower_history
from loanlens.plans.intake import load_rows
from loanlens.plans.master import deduplicate_loans
from loanlens.schemas import LONG, DATE, MONEY_TOTAL, STRING, build_schema
from loanlens.scratch import scratch_scope
from loanlens.sinks.tables import PartitionedTable, Partitioning, Table
from loanlens.sources.landing import LandingZone, read_landed_files
from loanlens.sources.tables import TableReader, table_path

POSITIONS = build_schema(
    loan_id=STRING,
    snapshot_date=DATE,
    months_on_book=LONG,
    total_due=MONEY_TOTAL,
    total_paid=MONEY_TOTAL,
    arrears_amount=MONEY_TOTAL,
    outstanding=MONEY_TOTAL,
    days_overdue=LONG,
    aging_bucket=STRING,
)


@scratch_scope()
def store_borrower_history(
    spark: SparkSession, tables: str, landing: LandingZone, target: str
) -> DataFrame:
    """Rebuild the borrower history in ``target`` from the stored table and all sheets landed since.

    A full rebuild puts late-arriving sheets in chronological order, and duplicate sheets add no
    new versions. Returns the table read back from storage.
    """
    incoming_df = load_rows(read_landed_files(spark, landing), "borrowers")
    table = Table(spark, table_path(target, "borrower_history"), HISTORY_SCHEMA)
    table.overwrite(borrower_history(TableReader(spark, tables).borrowers, incoming_df))
    return table.read()


def store_monthly_positions(
    spark: SparkSession,
    tables: str,
    target: str,
    as_of: datetime | None = None,
    month: date | None = None,
) -> DataFrame:
    """Backfill each loan's position on the first day of every month up to ``as_of``.

    If ``month`` is set, only that month's partition is recomputed and overwritten. Returns the
    full table read back from storage.
    """
    reader = TableReader(spark, tables)
    book = (deduplicate_loans(reader.loans), reader.schedules, reader.payments)
    table = PartitionedTable(
        spark,
        table_path(target, "monthly_positions"),
        POSITIONS,
        Partitioning.by_day("snapshot", "snapshot_date"),
    ).open()
    if month is None:
        table.overwrite(monthly_positions(*book, utc_today(as_of)))
    else:
        month_start = first_of_month(month)
        table.replace_partitions(
            [month_start.isoformat()],
            monthly_positions(*book, month_start, since=month_start),
        )
    return table.read()
