"""Validation, deduplication and auditing of the raw feed of new, resent and corrected payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from loanlens.functions.clock import days_between, utc_date, utc_hour_start
from loanlens.functions.columns import with_pushdown_barrier
from loanlens.functions.money import sum_or_zero, to_cents
from loanlens.functions.notation import (
    blank_to_null,
    is_blank,
    parse_money,
    parse_us_date,
)
from loanlens.operators.frames import column_or_default
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import lag_value, scan_in_order
from loanlens.schemas import (
    LONG,
    DATE,
    TIMESTAMP,
    MONEY,
    PAYMENT_FEED,
    STRING,
    extend_schema,
    build_schema,
)
from loanlens.scratch import stage

ACCEPTED_SCHEMA = build_schema(
    feed_id=LONG,
    received_at=TIMESTAMP,
    loan_id=STRING,
    payment_id=STRING,
    date_paid=DATE,
    amount_paid=MONEY,
)
REJECTED_SCHEMA = extend_schema(
    PAYMENT_FEED, reject_reason=STRING, unreadable_line=STRING
)

_TRACKED_COLUMNS = ("loan_id", "date_paid", "amount_paid")

# A payment that arrives more than this many days after its date counts as backdated.
BACKDATED_AFTER_DAYS = 3


def _parse_and_validate(feed: DataFrame) -> DataFrame:
    """Add a ``typed`` struct (parsed date and amount) and a ``reject_reason`` to raw records."""
    parsed_fields = struct(
        parse_us_date("date_paid").alias("date_paid"),
        parse_money("amount_paid").alias("amount_paid"),
    )
    reject_reason = (
        when(isnotnull("unreadable_line"), "unreadable")
        .when(is_blank("payment_id"), "no_payment_id")
        .when(is_blank("loan_id"), "no_loan_id")
        .when(isnull("typed.date_paid") & ~is_blank("date_paid"), "bad_date")
        .when(isnull("typed.amount_paid") & ~is_blank("amount_paid"), "bad_amount")
    )
    return (
        feed.withColumn(
            "unreadable_line",
            column_or_default(feed, "unreadable_line", None).cast(STRING),
        )
        .withColumn("typed", with_pushdown_barrier(parsed_fields))
        .withColumn("reject_reason", reject_reason)
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse every record where possible and add a ``reject_reason``, which is null if accepted.

    A record is rejected for an unreadable line, a blank id or a malformed date or amount. Blank
    dates and amounts, reversals, future dates, unknown loans and duplicate ids are accepted.
    """
    return _parse_and_validate(feed).select(
        "feed_id",
        "received_at",
        blank_to_null("loan_id").alias("loan_id"),
        blank_to_null("payment_id").alias("payment_id"),
        "typed.date_paid",
        "typed.amount_paid",
        "reject_reason",
    )


def accepted_records(feed: DataFrame) -> DataFrame:
    """Return the parsed records that pass validation, in ``ACCEPTED_SCHEMA``."""
    return (
        validate_feed(feed).where(isnull("reject_reason")).select(ACCEPTED_SCHEMA.names)
    )


def rejected_records(feed: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with the reason, in ``REJECTED_SCHEMA``."""
    return (
        _parse_and_validate(feed)
        .where(isnotnull("reject_reason"))
        .select(REJECTED_SCHEMA.names)
    )


def version_struct() -> Column:
    """Return an accepted record as a struct that sorts by ``received_at``, then ``feed_id``."""
    return struct("received_at", "feed_id", *_TRACKED_COLUMNS)


def current_versions(feed: DataFrame) -> DataFrame:
    """Return each payment's latest accepted record, delivery count and first receipt time."""
    return (
        accepted_records(feed)
        .groupBy("payment_id")
        .agg(
            F.max(version_struct()).alias("newest"),
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("payment_id", "newest.*", "deliveries", "first_received_at")
    )


def _changed_columns(previous: Column) -> Column:
    """Return the names of the tracked columns that differ from the ``previous`` version."""
    return array_compact(
        array(
            [
                when(~col(name).eqNullSafe(previous[name]), name)
                for name in _TRACKED_COLUMNS
            ]
        )
    )


def payment_corrections(payments: DataFrame, feed: DataFrame) -> DataFrame:
    """Return an audit trail of accepted records that differ from the payment's previous version.

    A merge keeps only the latest version, so this preserves the overwritten values. A payment's
    first feed record is compared with its stored row, rounded to cents; if there are several, the
    one with the fewest changed columns is used. New payments and unchanged resends are excluded.
    """
    records = scan_in_order(
        stage(accepted_records(feed), "accepted"),
        ["payment_id"],
        ["received_at", "feed_id"],
        before=lag_value(struct(*_TRACKED_COLUMNS)),
    )
    records = stage(records, "versions")
    stored = payments.withColumn("amount_paid", to_cents("amount_paid")).select(
        "payment_id", struct(*_TRACKED_COLUMNS).alias("before")
    )
    previous = col("before")
    closest_match = F.min(struct(array_size(_changed_columns(previous)), previous))[
        "before"
    ]
    first_versions = (
        lookup_join(
            stored,
            records.where(previous.isNull()).drop("before"),
            "payment_id",
            "inner",
        )
        .groupBy(ACCEPTED_SCHEMA.names)
        .agg(closest_match.alias("before"))
    )
    return (
        records.where(previous.isNotNull())
        .unionByName(first_versions)
        .select(
            "payment_id",
            "feed_id",
            "received_at",
            array_join(_changed_columns(previous), ",").alias("changed"),
            *_TRACKED_COLUMNS,
            *[previous[name].alias(f"previous_{name}") for name in _TRACKED_COLUMNS],
        )
        .where(col("changed") != "")
    )


def hourly_traffic(feed: DataFrame) -> DataFrame:
    """Aggregate row counts and accepted amounts per UTC hour of receipt, in batch or streaming."""
    is_accepted = isnull("reject_reason")
    arrival_lag_days = days_between("date_paid", utc_date("received_at"))
    is_backdated = arrival_lag_days > BACKDATED_AFTER_DAYS
    return (
        validate_feed(feed)
        .groupBy(utc_hour_start("received_at").alias("window_start"))
        .agg(
            count("*").alias("rows_received"),
            count("reject_reason").alias("rows_rejected"),
            count_if(is_accepted & is_backdated).alias("rows_backdated"),
            count_if(is_accepted & (arrival_lag_days < 0)).alias("rows_future"),
            sum_or_zero(when(is_accepted, col("amount_paid"))).alias("amount_received"),
        )
    )
