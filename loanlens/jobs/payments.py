"""Upsert the payment feed into the payments table and incrementally refresh the loan report.

The jobs write their tables to a ``target`` directory. The source loan book is never modified.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from loanlens.functions.clock import to_utc_datetime
from loanlens.operators.frames import conform, union_all
from loanlens.operators.joins import semi_join, semi_join_batch, upsert_batch
from loanlens.plans import feed as feed_plans
from loanlens.plans.report import REPORT_SCHEMA, loan_report
from loanlens.schemas import (
    LONG,
    BOOLEAN,
    TIMESTAMP,
    LOAN_PAYMENTS,
    STRING,
    extend_schema,
    build_schema,
)
from loanlens.scratch import scratch_scope, stage
from loanlens.session import run_concurrently
from loanlens.sinks.keyed import KeyedTable
from loanlens.sinks.tables import Table
from loanlens.sources.landing import LandingZone, landed_feed
from loanlens.sources.tables import LoanBook, TableReader, table_path

MERGED_PAYMENTS = extend_schema(
    LOAN_PAYMENTS, change_kind=STRING, feed_id=LONG, received_at=TIMESTAMP
)
REFRESHED_REPORT = extend_schema(REPORT_SCHEMA, refreshed=BOOLEAN)


def _quarantine(spark: SparkSession, feed: DataFrame, target: str) -> Table:
    table = Table(
        spark, table_path(target, "rejected_feed"), feed_plans.REJECTED_SCHEMA
    )
    table.overwrite(feed_plans.rejected_records(feed))
    return table


def split_payment_feed(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Write accepted feed records with typed columns and quarantine rejected ones in raw form.

    Returns all records read back from storage, cast where possible, with their ``reject_reason``.
    """
    feed = landed_feed(spark, landing)
    accepted = Table(
        spark, table_path(target, "accepted_feed"), feed_plans.ACCEPTED_SCHEMA
    )
    _, rejected = run_concurrently(
        spark,
        [
            partial(accepted.overwrite, feed_plans.accepted_records(feed)),
            partial(_quarantine, spark, feed, target),
        ],
    )
    return union_all([accepted.read(), feed_plans.validate_feed(rejected.read())])


class PaymentChanges(NamedTuple):
    """New payment versions and the existing rows they replace."""

    rows: DataFrame
    replaced: DataFrame


class MergedPayments:
    """The loan book's payments with the feed upserted by payment ID.

    ``change_kind`` records a row's status against the original payments: kept, updated or inserted.
    """

    def __init__(self, original_df: DataFrame, target: str):
        path = table_path(target, "loan_payments")
        self._table = KeyedTable(
            original_df.sparkSession, path, MERGED_PAYMENTS, "payment_id"
        ).open()
        defaults = {
            "change_kind": lit("kept"),
            "feed_id": lit(None),
            "received_at": lit(None),
        }
        self._original = conform(original_df.withColumns(defaults), MERGED_PAYMENTS)

    def read(self) -> DataFrame:
        """Return the current payments, or the original ones before the first merge."""
        return self._original if self._table.is_new() else self._table.read()

    def _rows_of(self, keys_df: DataFrame) -> DataFrame:
        if self._table.is_new():
            return semi_join_batch(self._original, keys_df, "payment_id")
        return self._table.find(keys_df)

    def changes_from(self, feed: DataFrame) -> PaymentChanges:
        """Return the latest feed versions that are newer than the stored rows, for ``apply``."""
        latest_df = stage(feed_plans.current_versions(feed), "versions")
        existing_df = stage(self._rows_of(latest_df), "stored")
        version_key = struct("received_at", "feed_id")
        existing_versions_df = existing_df.groupBy("payment_id").agg(
            F.max(version_key).alias("stored_receipt"),
            bool_or(col("change_kind") != "inserted").alias("is_original"),
        )
        change_kind = when(col("is_original"), "updated").otherwise("inserted")
        upserts_df = stage(
            latest_df.join(existing_versions_df, "payment_id", "left")
            .where(isnull("stored_receipt") | (version_key > col("stored_receipt")))
            .withColumn("change_kind", change_kind)
            .transform(conform, MERGED_PAYMENTS),
            "changes",
        )
        return PaymentChanges(
            upserts_df, semi_join(existing_df, upserts_df, "payment_id")
        )

    def apply(self, changes: PaymentChanges) -> None:
        """Upsert each new version, replacing all rows with the same payment ID."""
        if self._table.is_new():
            merged_df = upsert_batch(self._original, changes.rows, "payment_id")
            self._table.seed(merged_df, sized_like=self._original)
        else:
            self._table.merge(changes.rows)


def _filter_book_by_loans(loan_ids_df: DataFrame, book: LoanBook) -> LoanBook:
    """Filter the loan book to the rows needed to report on the loans in ``loan_ids_df``."""
    loans_df = semi_join(book.loans, loan_ids_df, "loan_id")
    return LoanBook(
        semi_join(book.borrowers, loans_df, "borrower_id"),
        loans_df,
        semi_join_batch(book.schedules, loan_ids_df, "loan_id"),
        semi_join_batch(book.payments, loan_ids_df, "loan_id"),
    )


class StoredReport:
    """The persisted risk report on the merged payments, with a table that tracks stale loans.

    A merge overwrites a payment's previous loan ID, so affected loans are marked stale before the
    merge and stay marked until their rows are replaced. An interrupted run resumes from that table.
    """

    def __init__(self, spark: SparkSession, target: str):
        path = table_path(target, "loan_report")
        self._table = KeyedTable(spark, path, REFRESHED_REPORT, "loan_id")
        self._stale_loans = Table(
            spark, table_path(target, "stale_loans"), build_schema(loan_id=STRING)
        )

    def open(self, book: LoanBook, as_of: datetime | None) -> None:
        """Seed the report from ``book``. If it already exists, any given ``as_of`` must match."""
        if self._table.open().is_new():
            as_of = to_utc_datetime(as_of)
            report_df = loan_report(book, as_of).withColumn("refreshed", lit(False))
            self._table.seed(report_df, sized_like=book.loans, label=as_of.isoformat())
        elif as_of is not None and to_utc_datetime(as_of) != self._as_of():
            raise ValueError(f"{self._table.path} is the report as of {self._as_of()}.")

    def mark_stale(self, changes: PaymentChanges) -> None:
        """Mark the loans affected by ``changes`` as stale, if the report exists."""
        if not self._table.is_new():
            affected_df = changes.rows.unionByName(changes.replaced)
            self._stale_loans.append(affected_df.select("loan_id").distinct())

    def refresh(self, book: LoanBook) -> DataFrame:
        """Recompute the stale loans from ``book`` and return the full report."""
        stale_df = self._stale_loans.open().read()
        if not stale_df.isEmpty():
            report_df = loan_report(
                _filter_book_by_loans(stale_df, book), self._as_of()
            )
            self._table.merge(report_df.withColumn("refreshed", lit(True)))
            self._stale_loans.clear()
        return self._table.read()

    def _as_of(self) -> datetime:
        return datetime.fromisoformat(self._table.label)


@scratch_scope()
def upsert_payments(
    spark: SparkSession, tables: str, landing: LandingZone, target: str
) -> DataFrame:
    """Upsert the feed into the payments table in ``target``, which is seeded from ``tables``.

    A payment's latest accepted record replaces all its existing rows and may reassign it to another
    loan. Replaying records is idempotent. Returns the table read back from storage.
    """
    feed = landed_feed(spark, landing)
    payments = MergedPayments(TableReader(spark, tables).payments, target)
    _, changes = run_concurrently(
        spark,
        [
            partial(_quarantine, spark, feed, target),
            partial(payments.changes_from, feed),
        ],
    )
    StoredReport(spark, target).mark_stale(changes)
    payments.apply(changes)
    return payments.read()


@scratch_scope()
def refresh_loan_report(
    spark: SparkSession,
    tables: str,
    landing: LandingZone,
    target: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the feed as in ``upsert_payments`` and recompute only the affected loans.

    The report in ``target`` is seeded before the feed is applied and retains its original
    ``as_of``. A reassigned payment affects both its old and new loan. Returns the full report
    read back from storage, with recomputed rows flagged as ``refreshed``.
    """
    book = TableReader(spark, tables).book
    feed = landed_feed(spark, landing)
    payments = MergedPayments(book.payments, target)
    report = StoredReport(spark, target)
    *_, changes = run_concurrently(
        spark,
        [
            partial(report.open, book._replace(payments=payments.read()), as_of),
            partial(_quarantine, spark, feed, target),
            partial(payments.changes_from, feed),
        ],
    )
    report.mark_stale(changes)
    payments.apply(changes)
    return report.refresh(book._replace(payments=payments.read()))
