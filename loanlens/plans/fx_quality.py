"""Data quality checks for FX provider responses and the stored rate history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    lit,
    log,
    median,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from loanlens.functions.clock import SECONDS_PER_HOUR, utc_date, to_utc_datetime
from loanlens.functions.columns import is_positive_finite
from loanlens.operators.frames import ensure_parallelism
from loanlens.operators.joins import lookup_join
from loanlens.plans.fx_quotes import (
    BASE_CURRENCY,
    CURRENCIES,
    fx_snapshot,
    rate_columns,
    with_quote_list,
)

# The UTC hours at which a poll is scheduled.
POLL_HOURS = (1, 23)

# Maximum deviation from 1 allowed for the product of a quote's two rates.
INVERSE_TOLERANCE = 0.001

# Number of quoted days on each side of a date in the rolling median window.
NEIGHBOURING_DAYS = 5
# A rate is flagged as swapped if its inverse is this many times closer to that median (log scale).
SWAP_FACTOR = 4


def _is_usable(quote: Column) -> Column:
    rate = quote.usd_to_currency_rate
    inverse_rate = quote.currency_to_usd_rate
    return is_positive_finite(rate) & is_positive_finite(inverse_rate)


def _is_inverse_mismatch(quote: Column) -> Column:
    rate_product = quote.usd_to_currency_rate * quote.currency_to_usd_rate
    return _is_usable(quote) & (F.abs(rate_product - 1) > INVERSE_TOLERANCE)


def fx_response_audit(
    responses: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Report whether each response is parseable and complete, and count its invalid quotes."""

    def size(items: Column | str) -> Column:
        return array_size(items).cast("long")

    requested_quotes = F.filter(
        "quote_list", lambda quote: quote.currency.isin(*currencies)
    )
    quotes = transform(requested_quotes, lambda quote: struct(*rate_columns(quote)))
    quoted_currencies = array_distinct("quotes.currency_to")
    missing = array_except(lit(sorted(currencies)), quoted_currencies)
    status = (
        when(~col("is_readable"), "unreadable")
        .when(size("quotes") == 0, "no_quotes")
        .when(size(missing) > 0, "incomplete")
        .otherwise("complete")
    )
    audit_cols = {
        "status": status,
        "missing_currencies": array_join(missing, ","),
        "repeated_quotes": size("quotes") - size(quoted_currencies),
        "bad_quotes": size("quotes") - size(F.filter("quotes", _is_usable)),
        "inverse_mismatches": size(F.filter("quotes", _is_inverse_mismatch)),
    }
    # Duplicate responses have identical audit results, so shuffle those instead of the payloads.
    return (
        with_quote_list(ensure_parallelism(responses))
        .withColumn("quotes", coalesce(quotes, array()))
        .withColumns(audit_cols)
        .groupBy("response_id", "fetched_at", *audit_cols)
        .agg(count("*").alias("copies"))
        .select("response_id", "fetched_at", "copies", *audit_cols)
    )


def fx_missed_polls(
    responses: DataFrame,
    as_of: datetime,
    currencies: Sequence[str] = CURRENCIES,
    poll_hours: Sequence[int] = POLL_HOURS,
) -> DataFrame:
    """Return, per currency, the scheduled poll hours that ended without a usable quote.

    Checks start on the date of the first response. The ``responses`` column is 0 if the poll never
    ran, and positive if it ran but returned no usable quote.
    """

    def epoch_hour(timestamp: Column | str) -> Column:
        return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)

    hour = col("hour")
    is_poll_hour = pmod(hour, lit(24)).isin(*poll_hours)
    last_full_hour = lit(
        int(to_utc_datetime(as_of).timestamp()) // SECONDS_PER_HOUR - 1
    )
    scheduled_polls = (
        responses.agg(
            (unix_date(utc_date(F.min("fetched_at"))) * 24).alias("first_hour")
        )
        .where(col("first_hour") <= last_full_hour)
        .select(explode(sequence("first_hour", last_full_hour)).alias("hour"))
        .where(is_poll_hour)
    )
    poll_responses = responses.withColumn("hour", epoch_hour("fetched_at")).where(
        is_poll_hour
    )
    response_counts = poll_responses.groupBy("hour").agg(
        count_distinct("response_id").alias("responses")
    )
    successful_polls = (
        fx_snapshot(poll_responses, currencies)
        .where(is_positive_finite("usd_to_currency_rate"))
        .select(epoch_hour("rate_timestamp").alias("hour"), "currency_to")
        .distinct()
    )
    return (
        scheduled_polls.withColumn("currency_to", explode(lit(list(currencies))))
        .join(successful_polls, ["hour", "currency_to"], "left_anti")
        .join(response_counts, "hour", "left")
        .select(
            timestamp_seconds(hour.cast("long") * SECONDS_PER_HOUR).alias("slot_start"),
            "currency_to",
            coalesce("responses", lit(0)).alias("responses"),
        )
    )


def _rolling_median_rates(rates: DataFrame) -> DataFrame:
    """Compute a centred rolling median of the daily median rates, per currency and quoted day."""
    rolling_window = (
        Window.partitionBy("currency_to")
        .orderBy("rate_date")
        .rowsBetween(-NEIGHBOURING_DAYS, NEIGHBOURING_DAYS)
    )
    rolling_median = get("around", shiftright(array_size("around"), 1))
    return (
        rates.where(is_positive_finite("usd_to_currency_rate"))
        .groupBy("currency_to", "rate_date")
        .agg(median("usd_to_currency_rate").alias("rate"))
        .withColumn("around", sort_array(collect_list("rate").over(rolling_window)))
        .select("currency_to", "rate_date", rolling_median.alias("usual_rate"))
    )


def _is_swapped() -> Column:
    """Detect swapped rates using the rolling median, since their product is still 1."""
    log_rate = log("usd_to_currency_rate")
    log_median = log("usual_rate")
    is_inverse_closer = SWAP_FACTOR * F.abs(log_rate + log_median) < F.abs(
        log_rate - log_median
    )
    return is_positive_finite("usd_to_currency_rate") & is_inverse_closer


def fx_history_audit(
    rates: DataFrame, today: date, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return the dates that do not have exactly one snapshot with one valid row per currency.

    Every date from the first stored one through ``today`` is checked, including dates with no
    rows. A row is invalid if a rate is unusable, its rates are swapped or not reciprocal, or its
    base currency is not USD.
    """
    quote = struct("usd_to_currency_rate", "currency_to_usd_rate")
    requested_currency = when(col("currency_to").isin(*currencies), col("currency_to"))
    failure_conditions = {
        "bad_quotes": ~_is_usable(quote),
        "inverse_mismatches": _is_inverse_mismatch(quote),
        "swapped_quotes": _is_swapped(),
        "other_bases": ~col("currency_from").eqNullSafe(BASE_CURRENCY),
    }
    with_date = rates.withColumn("rate_date", utc_date("rate_timestamp"))
    with_median = lookup_join(
        with_date, _rolling_median_rates(with_date), ["currency_to", "rate_date"]
    )
    daily_stats = with_median.groupBy("rate_date").agg(
        count("*").alias("stored_rows"),
        (F.min("rate_timestamp") < F.max("rate_timestamp")).alias("several_snapshots"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        collect_set(requested_currency).alias("quoted"),
    )
    date_spine = (
        rates.agg(utc_date(F.min("rate_timestamp")).alias("first_day"))
        .where(col("first_day") <= today)
        .select(explode(sequence("first_day", lit(today))).alias("rate_date"))
    )
    missing = array_except(lit(sorted(currencies)), coalesce("quoted", array()))
    is_complete = (col("stored_rows") == len(currencies)) & (
        col("missing_currencies") == ""
    )
    failure_count = sum(map(col, failure_conditions))
    return (
        date_spine.join(daily_stats, "rate_date", "left")
        .fillna(0)
        .fillna(False)
        .withColumn("missing_currencies", array_join(missing, ","))
        .where(~is_complete | col("several_snapshots") | (failure_count > 0))
        .drop("quoted")
    )
