"""Streaming jobs for FX provider responses: rate history, rate move alerts and USD valuation."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, struct
from pyspark.sql.types import StructType

from loanlens.functions.clock import utc_date
from loanlens.jobs.rates import RateHistory, read_closing_quotes
from loanlens.operators.frames import union_all
from loanlens.operators.joins import upsert_by_key
from loanlens.plans.feed import accepted_records
from loanlens.plans.fx_quotes import (
    CURRENCIES,
    QUOTE_FIELDS,
    deduplicate_quotes,
    usable_quotes,
)
from loanlens.plans.fx_series import fx_move_alerts
from loanlens.plans.valuation import BOOK_CURRENCY, valued_on_receipt
from loanlens.schemas import (
    LONG,
    TIMESTAMP,
    MONEY,
    DOUBLE,
    STRING,
    extend_schema,
    build_schema,
)
from loanlens.scratch import stage
from loanlens.session import run_concurrently
from loanlens.sinks.keyed import KeyedTable
from loanlens.sinks.tables import PartitionedTable, Partitioning, Table
from loanlens.sources.landing import LandingZone, landed_feed, landed_responses
from loanlens.sources.tables import table_path
from loanlens.streaming.runner import process_available_batches

# Quotes are append-only. Readers deduplicate by currency and timestamp, so replays are safe.
QUOTES = build_schema(currency_to=STRING, rate_timestamp=TIMESTAMP, rate=DOUBLE)
ALERTS = extend_schema(
    QUOTES, previous_timestamp=TIMESTAMP, previous_rate=DOUBLE, ratio=DOUBLE
)

_RECEIVED_PAYMENTS = build_schema(
    feed_id=LONG, payment_id=STRING, received_at=TIMESTAMP, amount_paid=MONEY
)
VALUED_PAYMENTS = extend_schema(
    _RECEIVED_PAYMENTS,
    rate_timestamp=TIMESTAMP,
    usd_to_currency_rate=DOUBLE,
    amount_usd=DOUBLE,
)


def _open_daily_partitioned_table(
    spark: SparkSession, target: str, name: str, schema: StructType, timestamp_col: str
) -> PartitionedTable:
    by_day = Partitioning.by_day("day", utc_date(timestamp_col))
    return PartitionedTable(spark, table_path(target, name), schema, by_day).open()


def _is_on_days(timestamp_col: Column | str, days: Collection[str]) -> Column:
    return utc_date(timestamp_col).cast("string").isin(sorted(days))


def _shift_days(days: Collection[str], offset_days: int) -> set[str]:
    return {
        (date.fromisoformat(day) + timedelta(days=offset_days)).isoformat()
        for day in days
    }


def stream_rate_refresh(
    spark: SparkSession,
    landing: LandingZone,
    target: str,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] = QUOTE_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Apply newly landed responses to the rate history in ``target`` and return the history.

    Intended to run after each poll. A later snapshot of a day supersedes an earlier one. With
    ``strict``, a batch containing a failed poll fails every run until it is run without ``strict``.
    """
    history = RateHistory(spark, target)

    def handle_batch(responses_df: DataFrame, batch_id: int) -> None:
        history.replace_days(
            read_closing_quotes(responses_df, currencies, fields, strict)
        )

    process_available_batches(
        landed_responses(spark, landing, streaming=True),
        handle_batch,
        target,
        "rate_refresh",
    )
    return history.read()


def _get_daily_closes(quotes_df: DataFrame) -> DataFrame:
    """Return the latest quote per currency and UTC day."""
    return (
        quotes_df.groupBy("currency_to", utc_date("rate_timestamp"))
        .agg(F.max(struct("rate_timestamp", "rate")).alias("close"))
        .select("currency_to", "close.*")
    )


def _get_next_closes(closes_df: DataFrame, days: Collection[str]) -> DataFrame:
    """Return the closes whose previous close for the same currency falls on one of ``days``."""
    currency_window = Window.partitionBy("currency_to").orderBy("rate_timestamp")
    with_previous_df = closes_df.withColumn(
        "previous", lag("rate_timestamp").over(currency_window)
    )
    return with_previous_df.where(_is_on_days("previous", days))


def stream_fx_move_alerts(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Update and return the table of quotes that moved sharply since the previous poll.

    Quotes are ordered by event time, so a late response may add or retract alerts on its own day
    and on the next quoted day. Only those days are recomputed; other days supply just their close.
    """
    quotes_table = _open_daily_partitioned_table(
        spark, target, "alert_quotes", QUOTES, "rate_timestamp"
    )
    closes_table = Table(spark, table_path(target, "alert_closes"), QUOTES)
    alerts_table = _open_daily_partitioned_table(
        spark, target, "rate_alerts", ALERTS, "rate_timestamp"
    )

    def handle_batch(responses_df: DataFrame, batch_id: int) -> None:
        new_quotes_df = stage(usable_quotes(responses_df), "quotes")
        affected_days, *_ = run_concurrently(
            spark,
            [
                partial(quotes_table.partitions_of, new_quotes_df),
                partial(quotes_table.append, new_quotes_df),
                partial(closes_table.append, _get_daily_closes(new_quotes_df)),
            ],
        )
        all_closes_df = _get_daily_closes(closes_table.read())
        affected_days |= quotes_table.partitions_of(
            _get_next_closes(all_closes_df, affected_days)
        )
        series_df = stage(
            deduplicate_quotes(
                quotes_table.read(affected_days).unionByName(all_closes_df)
            ),
            "series",
        )
        alerts_df = fx_move_alerts(series_df).where(
            _is_on_days("rate_timestamp", affected_days)
        )
        alerts_table.replace_partitions(affected_days, alerts_df)

    process_available_batches(
        landed_responses(spark, landing, streaming=True),
        handle_batch,
        target,
        "rate_alerts",
    )
    return alerts_table.read()


def _get_revaluation_candidates(
    valued_df: DataFrame, new_quotes_df: DataFrame
) -> DataFrame:
    """Return payments received at or after the earliest new quote whose rate may be stale.

    A rate may be stale if it is missing or no newer than the latest new quote.
    """
    min_ts, max_ts = (
        new_quotes_df.agg(agg_fn("rate_timestamp")).scalar()
        for agg_fn in (F.min, F.max)
    )
    may_be_stale = isnull("rate_timestamp") | (col("rate_timestamp") <= max_ts)
    return valued_df.where((col("received_at") >= min_ts) & may_be_stale)


def stream_payments_usd(
    spark: SparkSession,
    feed_landing: LandingZone,
    response_landing: LandingZone,
    target: str,
) -> DataFrame:
    """Update and return the table of accepted feed records, valued in USD as of their receipt.

    A quote applies even if it arrives after the payment. Quotes are valid for 24 hours, so each
    batch also rechecks stored payments from each quote's day and the following day, and writes
    only the rows that change.
    """
    quotes_table = _open_daily_partitioned_table(
        spark, target, "valuation_quotes", QUOTES, "rate_timestamp"
    )
    path = table_path(target, "valued_payments")
    valued_table = KeyedTable(
        spark, path, VALUED_PAYMENTS, "feed_id", day_of="received_at"
    ).open()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_payment = isnotnull("feed_id")
        new_quotes_df = stage(
            usable_quotes(batch_df.where(~is_payment), [BOOK_CURRENCY]), "quotes"
        )
        new_payments_df = accepted_records(batch_df.where(is_payment)).select(
            _RECEIVED_PAYMENTS.names
        )
        new_payments_df = stage(new_payments_df, "received")
        receipt_ts = col("received_at").alias("rate_timestamp")
        quote_days, payment_days, _ = run_concurrently(
            spark,
            [
                partial(quotes_table.partitions_of, new_quotes_df),
                partial(quotes_table.partitions_of, new_payments_df.select(receipt_ts)),
                partial(quotes_table.append, new_quotes_df),
            ],
        )
        revaluation_days = quote_days | _shift_days(quote_days, 1)
        stored_df = _get_revaluation_candidates(
            valued_table.read(revaluation_days), new_quotes_df
        )
        payments_df = upsert_by_key(
            stored_df.select(_RECEIVED_PAYMENTS.names), new_payments_df, "feed_id"
        )
        affected_days = payment_days | revaluation_days
        candidate_quotes_df = deduplicate_quotes(
            quotes_table.read(affected_days | _shift_days(affected_days, -1))
        )
        valued_table.merge(
            stage(
                valued_on_receipt(payments_df, candidate_quotes_df).subtract(stored_df),
                "valued",
            )
        )

    combined_df = union_all(
        [
            landed_feed(spark, feed_landing, streaming=True),
            landed_responses(spark, response_landing, streaming=True),
        ]
    )
    process_available_batches(combined_df, handle_batch, target, "valued_payments")
    return valued_table.read()
