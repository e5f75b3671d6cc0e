"""Exchange rate time series. ``quotes`` is the output of ``plans.fx_quotes.usable_quotes``."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    exp,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    unix_date,
)

from loanlens.functions.clock import DAYS_PER_YEAR, days_between, date_range, utc_date
from loanlens.functions.columns import is_positive_finite
from loanlens.operators.ordered import (
    key_row_count,
    median_by_position,
    position,
    lag_value,
    scan_in_order,
    so_far,
)
from loanlens.plans.fx_quotes import BASE_CURRENCY
from loanlens.scratch import stage

# An alert is raised when a rate's ratio to the previous poll falls outside these bounds.
NORMAL_RATIO_BOUNDS = (0.98, 1.02)


def fx_rate_calendar(rates: DataFrame, today: date) -> DataFrame:
    """Return each currency's daily USD rate from its first valid rate through today.

    Each day uses its last valid rate. Days without one are forward-filled, and ``age_days``
    gives the age of the rate used.
    """
    tomorrow = lit(today + timedelta(days=1))
    next_quoted = lead("quoted_on").over(
        Window.partitionBy("currency_to").orderBy("quoted_on")
    )
    return (
        rates.withColumn("quoted_on", utc_date("rate_timestamp"))
        .where((col("currency_from") == BASE_CURRENCY) & isnotnull("currency_to"))
        .where(is_positive_finite("usd_to_currency_rate") & (col("quoted_on") <= today))
        .groupBy("currency_to", "quoted_on")
        .agg(F.max(struct("rate_timestamp", "usd_to_currency_rate")).alias("last"))
        .withColumn("replaced_on", coalesce(next_quoted, tomorrow))
        .withColumn("rate_date", explode(date_range("quoted_on", "replaced_on")))
        .select(
            "currency_to",
            "rate_date",
            "last.*",
            days_between("quoted_on", "rate_date").alias("age_days"),
        )
    )


def fx_daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and exact median rate per currency and UTC day."""
    keys = ["currency_to", "rate_date"]
    staged = stage(quotes.withColumn("rate_date", utc_date("rate_timestamp")), "quotes")
    return (
        scan_in_order(staged, keys, ["rate"], place=position(), quotes=key_row_count())
        .groupBy(keys)
        .agg(
            count("*").alias("quote_count"),
            min_by("rate", "rate_timestamp").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            max_by("rate", "rate_timestamp").alias("close_rate"),
            median_by_position("rate", "place", "quotes").alias("median_rate"),
        )
    )


def fx_cross_rates(quotes: DataFrame) -> DataFrame:
    """Compute cross rates via USD for every ordered pair of local currencies per timestamp.

    A timestamp has at most one quote per requested currency, so seven currencies produce at most
    42 rows.
    """
    return (
        quotes.groupBy("rate_timestamp")
        .agg(collect_list(struct("currency_to", "rate")).alias("snapshot"))
        .withColumn("sold", explode("snapshot"))
        .withColumn("bought", explode("snapshot"))
        .where(col("sold.currency_to") != col("bought.currency_to"))
        .select(
            "rate_timestamp",
            col("sold.currency_to").alias("currency_from"),
            "bought.currency_to",
            (col("bought.rate") / col("sold.rate")).alias("cross_rate"),
        )
    )


def fx_volatility(bars: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute annualized volatility of the daily medians and depreciation from the running peak.

    Volatility uses log returns over a rolling window of ``window_days`` calendar days, including
    the current row's day.
    """
    rate = col("median_rate")
    log_return = log("day_ratio")
    currency_window = Window.partitionBy("currency_to").orderBy("day_number")
    rolling_window = currency_window.rangeBetween(1 - window_days, Window.currentRow)
    return (
        bars.withColumn("day_number", unix_date("rate_date"))
        .withColumn("day_ratio", rate / lag(rate).over(currency_window))
        .select(
            "currency_to",
            "rate_date",
            "median_rate",
            "day_ratio",
            count(log_return).over(rolling_window).alias("return_count"),
            (
                stddev_samp(log_return).over(rolling_window) * math.sqrt(DAYS_PER_YEAR)
            ).alias("volatility"),
            (rate / F.min(rate).over(so_far(currency_window))).alias("weakening_ratio"),
        )
    )


def fx_rate_forecast(bars: DataFrame, today: date, horizon_days: int = 30) -> DataFrame:
    """Forecast rates after today from a least-squares fit of each currency's log daily median."""
    log_rate = log("median_rate")
    day_offset = days_between(lit(today), "rate_date")
    return (
        bars.groupBy("currency_to")
        .agg(
            regr_intercept(log_rate, day_offset).alias("log_rate_today"),
            regr_slope(log_rate, day_offset).alias("slope"),
            count("*").alias("fitted_days"),
        )
        .where(col("fitted_days") >= 2)
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "currency_to",
            date_add(lit(today), "days_ahead").alias("forecast_date"),
            exp(col("log_rate_today") + col("slope") * col("days_ahead")).alias(
                "forecast_rate"
            ),
            exp("slope").alias("daily_factor"),
            "fitted_days",
        )
    )


def fx_move_alerts(quotes: DataFrame) -> DataFrame:
    """Return quotes that moved abnormally from the currency's previous quote, however old it is.

    ``quotes`` is scanned several times, so stage it if it is expensive to compute.
    """
    quote = struct("rate_timestamp", "rate")
    return (
        scan_in_order(
            quotes, ["currency_to"], ["rate_timestamp"], before=lag_value(quote)
        )
        .select(
            "currency_to",
            "rate_timestamp",
            "rate",
            col("before.rate_timestamp").alias("previous_timestamp"),
            col("before.rate").alias("previous_rate"),
            (col("rate") / col("before.rate")).alias("ratio"),
        )
        .where(~col("ratio").between(*NORMAL_RATIO_BOUNDS))
    )
