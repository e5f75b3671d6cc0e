"""Queries for exchange rate ingestion, validation and analysis, and USD portfolio valuation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import utc_today
from loanlens.jobs import rates
from loanlens.operators.frames import ensure_parallelism
from loanlens.plans import fx_quality, fx_quotes, fx_series, valuation
from loanlens.queries import AS_OF
from loanlens.scratch import create_scratch_dir
from loanlens.sources.landing import LandingZone, landed_responses
from loanlens.sources.tables import TableReader


def fx_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider's quotes to and from USD for the seven tracked currencies."""
    responses_df = landed_responses(spark, LandingZone.table(folder, "fx_responses"))
    return fx_quotes.fx_snapshot(ensure_parallelism(responses_df))


def fx_provider_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's tracked quotes with normalised field names, or its failure reason."""
    landing = LandingZone.table(folder, "fx_responses")
    return rates.take_in_polls(spark, landing, create_scratch_dir(spark, "polls"))


def fx_replace_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rates after overwriting each day with its latest landed snapshot."""
    target = create_scratch_dir(spark, "rates")
    rates.import_rates(spark, folder, target)
    return rates.refresh_rates(spark, LandingZone.table(folder, "fx_responses"), target)


def fx_overwrite_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current rates table after overwriting it with the latest snapshot."""
    landing = LandingZone.table(folder, "fx_responses")
    return rates.overwrite_current_rates(
        spark, landing, create_scratch_dir(spark, "rates")
    )


def fx_delete_day(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored rates after deleting the rows for the ``as_of`` date."""
    target = create_scratch_dir(spark, "rates")
    rates.import_rates(spark, folder, target)
    return rates.delete_rates_of_day(spark, target, utc_today(as_of))


def fx_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit responses for parse errors, missing currencies, bad rates and mismatched inverses."""
    return fx_quality.fx_response_audit(TableReader(spark, folder).fx_responses)


def fx_missed_polls(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the scheduled 01:00 and 23:00 polls with no valid quote for a currency."""
    return fx_quality.fx_missed_polls(TableReader(spark, folder).fx_responses, as_of)


def fx_history_audit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the days with missing, duplicate, incomplete or invalid stored rates."""
    return fx_quality.fx_history_audit(
        TableReader(spark, folder).rates, utc_today(as_of)
    )


def fx_rate_calendar(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one USD rate per currency and calendar day, forward-filling gaps."""
    return fx_series.fx_rate_calendar(
        TableReader(spark, folder).rates, utc_today(as_of)
    )


def fx_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all polls into daily open, high, low, close and median rates per currency."""
    return fx_series.fx_daily_bars(
        fx_quotes.usable_quotes(TableReader(spark, folder).fx_responses)
    )


def fx_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cross rates between local currencies from quotes with the same timestamp."""
    return fx_series.fx_cross_rates(
        fx_quotes.usable_quotes(TableReader(spark, folder).fx_responses)
    )


def fx_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's rolling 30-day volatility and drawdown from its peak."""
    return fx_series.fx_volatility(fx_daily_bars(spark, folder))


def fx_rate_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extrapolate each currency's trend against USD over the next 30 days."""
    return fx_series.fx_rate_forecast(fx_daily_bars(spark, folder), utc_today(as_of))


def payments_in_usd(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert each stored payment to USD at the rate in effect on its payment date."""
    tables = TableReader(spark, folder)
    return valuation.payments_in_usd(tables.payments, tables.rates, utc_today(as_of))


def loan_fx_revaluation(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Value each loan's repayments and balance in USD at both actual and release-date rates."""
    tables = TableReader(spark, folder)
    return valuation.loan_fx_revaluation(
        tables.loans, tables.schedules, tables.payments, tables.rates, utc_today(as_of)
    )
