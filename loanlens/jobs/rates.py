"""Jobs that maintain the exchange rate tables. Each returns its table read back from storage."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline_outer, isnotnull

from loanlens.functions.clock import utc_date, utc_today
from loanlens.operators.frames import ensure_parallelism, union_all
from loanlens.plans.fx_quotes import (
    CURRENCIES,
    QUOTE_FIELDS,
    ClosingQuotes,
    closing_quotes,
    is_on_days,
    validate_polls,
    latest_snapshot,
    upsert_daily_snapshots,
)
from loanlens.schemas import RATES
from loanlens.scratch import scratch_scope, stage
from loanlens.sinks.tables import PartitionedTable, Partitioning, Table, store
from loanlens.sources.landing import LandingZone, landed_responses
from loanlens.sources.tables import TableReader, table_path

logger = logging.getLogger(__name__)


class FailedPollError(ValueError):
    """Raised in strict mode when a response has no list of quotes or has unexpected fields."""


def _rate_date() -> Column:
    return utc_date("rate_timestamp")


def _format_month(day: date) -> str:
    return f"{day.year}-{day.month:02}"


def _raise_on_failed_polls(polls_df: DataFrame) -> None:
    if (
        failed := polls_df.where(isnotnull("failure"))
        .select("response_id", "failure")
        .first()
    ):
        raise FailedPollError(f"Response {failed.response_id}: {failed.failure}")


def read_closing_quotes(
    responses_df: DataFrame,
    currencies: Sequence[str],
    fields: Sequence[str],
    strict: bool,
) -> ClosingQuotes:
    """Run ``closing_quotes``, warning of empty polls. ``strict`` validates every poll first."""
    if strict:
        _raise_on_failed_polls(validate_polls(responses_df, currencies, fields))
    quotes = closing_quotes(responses_df, currencies, fields)
    if quotes.fruitless:
        logger.warning(
            "%d of the responses that were read had no wanted quote.", quotes.fruitless
        )
    return quotes


class RateHistory:
    """The ``rates`` table in a target directory, created if it does not exist.

    Each day has only a few rows, so the table is partitioned by month rather than by day. An
    existing table with a different layout is repartitioned by month, preserving its rows.
    """

    def __init__(self, spark: SparkSession, target: str):
        partitioning = Partitioning.by_month("rate_month", _rate_date())
        table = PartitionedTable(
            spark, table_path(target, "rates"), RATES, partitioning
        )
        self._table = table.adopt(derived=["rate_date"])

    def read(self) -> DataFrame:
        """Return all rows, adding the UTC date as ``rate_date``."""
        return self._table.read().withColumn("rate_date", _rate_date())

    def seed(self, rates_df: DataFrame) -> None:
        """Seed a new table from existing rates. Does nothing if the table is already in use."""
        self._table.seed(rates_df)

    def replace_days(self, quotes: ClosingQuotes) -> None:
        """Keep only the latest snapshot, existing or incoming, for each day in ``quotes``.

        Outdated responses, duplicate responses and empty batches therefore have no effect.
        """
        months = set(map(_format_month, quotes.days))
        self._table.replace_partitions(
            months, upsert_daily_snapshots(self._table.read(months), quotes)
        )

    def delete_day(self, day: date) -> None:
        """Delete the rows for one UTC day, if any."""
        months = {_format_month(day)} & self._table.partitions()
        self._table.replace_partitions(
            months, self._table.read(months).where(~is_on_days([day]))
        )


def import_rates(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Seed the rate history in ``target`` from ``tables``, unless it is already in use."""
    history = RateHistory(spark, target)
    history.seed(TableReader(spark, tables).rates)
    return history.read()


@scratch_scope()
def refresh_rates(
    spark: SparkSession,
    landing: LandingZone,
    target: str,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] = QUOTE_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Upsert each day's latest snapshot from the landed responses, leaving other days unchanged.

    With ``strict``, a failed poll aborts the run before anything is written.
    """
    quotes = read_closing_quotes(
        landed_responses(spark, landing), currencies, fields, strict
    )
    history = RateHistory(spark, target)
    history.replace_days(quotes)
    return history.read()


def delete_rates_of_day(
    spark: SparkSession, target: str, day: date | None = None
) -> DataFrame:
    """Delete one UTC day (today by default) from the rate history in ``target``."""
    history = RateHistory(spark, target)
    history.delete_day(day or utc_today())
    return history.read()


@scratch_scope()
def overwrite_current_rates(
    spark: SparkSession,
    landing: LandingZone,
    target: str,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] = QUOTE_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``current_rates`` table with the latest landed snapshot that has quotes."""
    quotes = read_closing_quotes(
        landed_responses(spark, landing), currencies, fields, strict
    )
    table = Table(spark, table_path(target, "current_rates"), RATES)
    table.overwrite(latest_snapshot(quotes.rows))
    return table.read()


@scratch_scope()
def take_in_polls(
    spark: SparkSession,
    landing: LandingZone,
    target: str,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest each poll's quotes for ``currencies``, regardless of the provider's field names.

    Unless ``fields`` is given, the three fields are read by position: currency, USD per unit and
    units per USD. Failed polls are quarantined in ``failed_polls`` with their payloads, and their
    count is logged. With ``strict``, they abort the run and ``poll_quotes`` is left unchanged.
    Returns the union of both stored tables; a poll without quotes has one row with a null quote.
    """
    responses_df = ensure_parallelism(landed_responses(spark, landing))
    polls_df = stage(validate_polls(responses_df, currencies, fields), "polls")
    has_failed = isnotnull("failure")
    failed_df = store(
        polls_df.where(has_failed).drop("quotes"), table_path(target, "failed_polls")
    )
    if failed_count := failed_df.count():
        logger.warning("%d polls failed and were quarantined.", failed_count)
    if strict:
        _raise_on_failed_polls(failed_df)
    quotes_df = polls_df.where(~has_failed).select(
        "response_id", "fetched_at", inline_outer("quotes")
    )
    return union_all(
        [failed_df, store(quotes_df, table_path(target, "poll_quotes"))]
    ).select(
        "response_id",
        "fetched_at",
        "failure",
        "currency_to",
        "currency_to_usd_rate",
        "usd_to_currency_rate",
    )
