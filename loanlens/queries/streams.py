"""Queries that run each streaming job over all landed data, starting from an empty target."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.queries import AS_OF
from loanlens.scratch import create_scratch_dir
from loanlens.sources.landing import LandingZone
from loanlens.streaming import files, payments, rates


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each distinct landed file into the loan tables once and return control totals."""
    landing = LandingZone.table(folder, "source_files")
    summary_df = files.stream_file_ingest(
        spark, landing, create_scratch_dir(spark, "book")
    )
    return summary_df.select(
        "table_name", "files_loaded", "rows_loaded", "distinct_keys", "total_amount"
    )


def stream_payment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each payment in the feed, with its delivery count."""
    landing = LandingZone.table(folder, "payment_feed")
    return payments.stream_payment_upsert(
        spark, landing, create_scratch_dir(spark, "payments")
    )


def stream_loan_arrears(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return arrears for loans in the feed after applying payments, reversals and corrections."""
    landing = LandingZone.table(folder, "payment_feed")
    target = create_scratch_dir(spark, "balances")
    return payments.stream_loan_arrears(spark, folder, landing, target, as_of)


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume, rejection and backdating metrics for the payment feed."""
    landing = LandingZone.table(folder, "payment_feed")
    return payments.stream_feed_monitor(
        spark, landing, create_scratch_dir(spark, "traffic")
    )


def fx_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a rate history from the response stream, keeping each day's latest snapshot."""
    landing = LandingZone.table(folder, "fx_responses")
    return rates.stream_rate_refresh(spark, landing, create_scratch_dir(spark, "rates"))


def stream_fx_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quotes that moved by more than 2 percent since the currency's previous poll."""
    landing = LandingZone.table(folder, "fx_responses")
    return rates.stream_fx_move_alerts(
        spark, landing, create_scratch_dir(spark, "alerts")
    )


def stream_payments_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each accepted feed record to USD at the latest rate quoted before it was received."""
    feed = LandingZone.table(folder, "payment_feed")
    responses = LandingZone.table(folder, "fx_responses")
    return rates.stream_payments_usd(
        spark, feed, responses, create_scratch_dir(spark, "valued")
    )
