"""Streaming jobs for the payment feed: current payments, loan balances and hourly traffic."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from loanlens.functions.clock import utc_date, utc_today
from loanlens.functions.money import clamp_non_negative, sum_or_zero
from loanlens.operators.frames import empty_dataframe, union_all
from loanlens.operators.joins import upsert_by_key
from loanlens.plans import feed as feed_plans
from loanlens.plans.entries import (
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.schemas import (
    LONG,
    DATE,
    BOOLEAN,
    TIMESTAMP,
    LOAN_PAYMENTS,
    MONEY,
    MONEY_TOTAL,
    STRING,
    build_schema,
)
from loanlens.scratch import scratch_scope, stage
from loanlens.session import create_isolated_session
from loanlens.sinks.keyed import KeyedTable
from loanlens.sinks.tables import BatchTable, PartitionedTable, Partitioning
from loanlens.sources.landing import LandingZone, landed_feed
from loanlens.sources.tables import TableReader, table_path
from loanlens.streaming.runner import process_available_batches

# In both tables ``batch_id`` is the last batch applied to a row. Replaying that batch skips the row.
CURRENT_PAYMENTS = build_schema(
    payment_id=STRING,
    feed_id=LONG,
    received_at=TIMESTAMP,
    loan_id=STRING,
    date_paid=DATE,
    amount_paid=MONEY,
    deliveries=LONG,
    first_received_at=TIMESTAMP,
    batch_id=LONG,
)
LOAN_BALANCES = build_schema(
    loan_id=STRING,
    total_due=MONEY_TOTAL,
    paid_before=MONEY_TOTAL,
    total_paid=MONEY_TOTAL,
    arrears_amount=MONEY_TOTAL,
    cured=BOOLEAN,
    in_feed=BOOLEAN,
    batch_id=LONG,
)
HOURLY_TRAFFIC = build_schema(
    window_start=TIMESTAMP,
    rows_received=LONG,
    rows_rejected=LONG,
    rows_backdated=LONG,
    rows_future=LONG,
    amount_received=MONEY_TOTAL,
)

# A few partitions suffice: the state is one row per hour, and tasks pre-aggregate before the shuffle.
_MONITOR_STATE_PARTITIONS = 4


class _PaymentFeedStore:
    """Stores the latest version of each feed payment and quarantines rejected records."""

    def __init__(self, spark: SparkSession, target: str, name: str):
        path = table_path(target, name)
        self.table = KeyedTable(spark, path, CURRENT_PAYMENTS, "payment_id").open()
        self._quarantine = BatchTable(
            spark, table_path(target, f"{name}_rejected"), feed_plans.REJECTED_SCHEMA
        )

    def changes_from(self, feed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a batch, each with its previous row, if any, in ``stored``."""
        incoming_df = stage(feed_plans.current_versions(feed_df), "versions")
        stored_struct = struct(
            feed_plans.version_struct().alias("version"),
            "deliveries",
            "first_received_at",
            "batch_id",
        )
        stored_df = self.table.find(incoming_df).select(
            "payment_id", stored_struct.alias("stored")
        )
        delivery_count = col("deliveries") + coalesce("stored.deliveries", lit(0))
        return stage(
            incoming_df.join(stored_df, "payment_id", "left")
            .where(~col("stored.batch_id").eqNullSafe(batch_id))
            .withColumn(
                "newest", greatest(feed_plans.version_struct(), "stored.version")
            )
            .select(
                "payment_id",
                "newest.*",
                delivery_count.alias("deliveries"),
                least("first_received_at", "stored.first_received_at").alias(
                    "first_received_at"
                ),
                lit(batch_id).alias("batch_id"),
                "stored",
            ),
            "changes",
        )

    def apply(self, changes_df: DataFrame, feed_df: DataFrame, batch_id: int) -> None:
        self._quarantine.write_batch(feed_plans.rejected_records(feed_df), batch_id)
        self.table.merge(changes_df)


def stream_payment_upsert(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Upsert the latest accepted version of each feed payment and return the table.

    A late-arriving older version never overwrites a newer one, but still counts in ``deliveries``.
    """
    payment_store = _PaymentFeedStore(spark, target, "current_payments")

    def handle_batch(feed_df: DataFrame, batch_id: int) -> None:
        payment_store.apply(
            payment_store.changes_from(feed_df, batch_id), feed_df, batch_id
        )

    process_available_batches(
        landed_feed(spark, landing, streaming=True),
        handle_batch,
        target,
        "payment_upsert",
    )
    return payment_store.table.read().drop("batch_id")


def _aggregate_balances(*dfs: DataFrame) -> DataFrame:
    """Aggregate balances per loan from inputs with ``loan_id`` and a subset of ``LOAN_BALANCES``."""
    arrears = clamp_non_negative(col("total_due") - col("total_paid"))
    was_in_arrears = col("total_due") > col("paid_before")
    return (
        union_all([empty_dataframe(dfs[0].sparkSession, LOAN_BALANCES), *dfs])
        .where(isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("total_due", "paid_before", "total_paid")
            ],
            bool_or(col("in_feed").eqNullSafe(True)).alias("in_feed"),
            F.max("batch_id").alias("batch_id"),
        )
        .withColumns(
            {"arrears_amount": arrears, "cured": was_in_arrears & (arrears == 0)}
        )
    )


def _to_balance_deltas(entries_df: DataFrame, sign: int, *total_cols: str) -> DataFrame:
    return entries_df.select(
        "loan_id", *[(col("amount") * sign).alias(name) for name in total_cols]
    )


class _BalanceSnapshot:
    """Stores per-loan totals as of the start of a day, and booked payments keyed by payment id."""

    def __init__(self, book_reader: TableReader, target: str, today: date):
        def open_table(name: str, schema: StructType, key_col: str) -> KeyedTable:
            return KeyedTable(
                book_reader.spark, table_path(target, name), schema, key_col
            ).open()

        self._book = book_reader
        self._booked = open_table("booked_payments", LOAN_PAYMENTS, "payment_id")
        self.table = open_table("loan_balances", LOAN_BALANCES, "loan_id")
        self._booked.seed(book_reader.payments, sized_like=book_reader.payments)
        if self.table.is_new():
            due_df = instalment_entries(book_reader.schedules)
            paid_df = payment_entries(book_reader.payments)
            opening_balances_df = _aggregate_balances(
                _to_balance_deltas(filter_before_date(due_df, today), 1, "total_due"),
                _to_balance_deltas(
                    filter_before_date(paid_df, today), 1, "paid_before", "total_paid"
                ),
            )
            self.table.merge(stage(opening_balances_df, "balances"), today.isoformat())

    @property
    def _day(self) -> date:
        return date.fromisoformat(self.table.label)

    def take_in(self, feed_df: DataFrame, changes_df: DataFrame, batch_id: int) -> None:
        """Apply each payment's new version to the balances and reverse its previous version.

        The previous version is the stored feed record or, on first delivery, its loan book rows.
        """

        def to_paid_deltas(payments_df: DataFrame, sign: int) -> DataFrame:
            return _to_balance_deltas(
                filter_before_date(payment_entries(payments_df), self._day),
                sign,
                "total_paid",
            )

        deltas_df = _aggregate_balances(
            to_paid_deltas(changes_df, 1),
            to_paid_deltas(changes_df.select("payment_id", "stored.version.*"), -1),
            to_paid_deltas(self._booked.find(changes_df.where(isnull("stored"))), -1),
            feed_plans.accepted_records(feed_df).select(
                "loan_id", lit(True).alias("in_feed")
            ),
        )
        deltas_df = stage(deltas_df.withColumn("batch_id", lit(batch_id)), "movements")
        stored_df = self.table.find(deltas_df)
        already_applied_df = stored_df.where(col("batch_id") == batch_id).select(
            "loan_id"
        )
        self.table.merge(
            _aggregate_balances(
                stored_df, deltas_df.join(already_applied_df, "loan_id", "left_anti")
            )
        )

    def roll_to(self, today: date, feed_payments_df: DataFrame) -> None:
        """Roll the snapshot forward or back to ``today``, adding or reversing the entries in between."""
        start_date, end_date = sorted((self._day, today))
        if start_date == end_date:
            return

        def to_period_deltas(entries_df: DataFrame, total_col: str) -> DataFrame:
            period_df = filter_before_date(entries_df, end_date).where(
                col("day") >= start_date
            )
            return _to_balance_deltas(
                period_df, 1 if today == end_date else -1, total_col
            )

        booked_df = self._book.payments
        deltas_df = _aggregate_balances(
            to_period_deltas(instalment_entries(self._book.schedules), "total_due"),
            to_period_deltas(payment_entries(booked_df), "paid_before"),
            to_period_deltas(
                payment_entries(
                    upsert_by_key(booked_df, feed_payments_df, "payment_id")
                ),
                "total_paid",
            ),
        )
        deltas_df = stage(deltas_df, "movements")
        self.table.merge(
            _aggregate_balances(self.table.find(deltas_df), deltas_df),
            today.isoformat(),
        )


@scratch_scope()
def stream_loan_arrears(
    spark: SparkSession,
    tables: str,
    landing: LandingZone,
    target: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Incrementally update arrears as the feed adds to and corrects the loan book in ``tables``.

    The first run aggregates the full book, which must not change afterwards. Each batch reads only
    the buckets of the payments and loans it references, and a run on a different date applies only
    the days in between. Returns the balances of loans seen in the feed, where ``cured`` marks those
    whose arrears the feed has cleared.
    """
    today = utc_today(as_of)
    payment_store = _PaymentFeedStore(spark, target, "balance_payments")
    balances = _BalanceSnapshot(TableReader(spark, tables), target, today)

    def handle_batch(feed_df: DataFrame, batch_id: int) -> None:
        changes_df = payment_store.changes_from(feed_df, batch_id)
        # Update balances first: once the new versions are stored, a replay can't read the old ones.
        balances.take_in(feed_df, changes_df, batch_id)
        payment_store.apply(changes_df, feed_df, batch_id)

    process_available_batches(
        landed_feed(spark, landing, streaming=True),
        handle_batch,
        target,
        "loan_arrears",
    )
    balances.roll_to(today, payment_store.table.read())
    return balances.table.read().where("in_feed").drop("in_feed", "batch_id")


def stream_feed_monitor(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Update and return the feed's volume, rejection and backdating metrics per hour of receipt.

    A late-arriving record is counted in its original hourly window, whose row is then overwritten.
    """
    by_month = Partitioning.by_month("month", utc_date("window_start"))
    traffic_table = PartitionedTable(
        spark, table_path(target, "feed_traffic"), HOURLY_TRAFFIC, by_month
    )
    traffic_table.open()

    def handle_batch(updated_hours_df: DataFrame, batch_id: int) -> None:
        traffic_table.merge(stage(updated_hours_df, "hours"), "window_start")

    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(_MONITOR_STATE_PARTITIONS)}
    )
    traffic_df = feed_plans.hourly_traffic(
        landed_feed(session, landing, streaming=True)
    )
    process_available_batches(
        traffic_df, handle_batch, target, "feed_monitor", output_mode="update"
    )
    return traffic_table.read()
