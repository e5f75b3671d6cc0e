"""Parse FX rate provider responses into quotes.

Each payload is a JSON object whose ``to`` array has one element per currency::

    {"to": [{"currency": "NGN", "units_per_usd": 400.0, "usd_per_unit": 0.0025}]}
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    explode_outer,
    floor,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    md5,
    rank,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)

from loanlens.functions.clock import utc_date
from loanlens.functions.columns import with_pushdown_barrier, is_positive_finite
from loanlens.operators.frames import ensure_parallelism
from loanlens.schemas import RATES
from loanlens.scratch import stage

BASE_CURRENCY = "USD"
# The local currencies of Nigeria, Ghana, Kenya, Uganda, Morocco, Ivory Coast and Egypt.
CURRENCIES = ("NGN", "GHS", "KES", "UGX", "MAD", "XOF", "EGP")

# The provider's field names for the currency code, USD per unit and units per USD.
QUOTE_FIELDS = ("currency", "usd_per_unit", "units_per_usd")

NO_QUOTE_LIST = "no_quote_list"
WRONG_FIELDS = "wrong_fields"


def _quote_list_type(fields: Sequence[str]) -> str:
    code, to_usd, from_usd = (f"`{name.replace('`', '``')}`" for name in fields)
    return f"array<struct<{code}: string, {to_usd}: variant, {from_usd}: variant>>"


def _parse_payload(responses: DataFrame, list_type: str) -> DataFrame:
    """Add ``is_readable`` (the payload is exactly one valid JSON object) and ``quote_list``.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array with a final sentinel, which is reached only if nothing trails the
    payload. The sentinel is the payload's own hash, so the payload can't forge it. Parsing as a
    variant prevents one malformed element from invalidating the others.
    """

    def extract(path: str, data_type: str) -> Column:
        return try_variant_get("_listed", path, data_type)

    # JSON allows duplicate keys (the last value wins). This can only be enabled per session.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = md5("payload")
    parsed = try_parse_json(concat(lit("["), "payload", lit(',"'), sentinel, lit('"]')))
    is_object = (
        extract("$[1]", "string").eqNullSafe(sentinel)
        & extract("$[0]", "struct<>").isNotNull()
    )
    return (
        responses.withColumn("_listed", with_pushdown_barrier(parsed))
        .withColumn("is_readable", is_object)
        .withColumn(
            "quote_list", when(col("is_readable"), extract("$[0].to", list_type))
        )
        .drop("_listed")
    )


def with_quote_list(
    responses: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Add ``is_readable`` and ``quote_list``, with ``fields`` renamed to ``QUOTE_FIELDS``."""
    parsed = _parse_payload(responses, _quote_list_type(fields))
    return parsed.withColumn(
        "quote_list", col("quote_list").cast(_quote_list_type(QUOTE_FIELDS))
    )


def _json_number(value: Column) -> Column:
    """Convert a JSON number to a double. Strings and booleans return null instead of being cast."""
    overflowed = when(schema_of_variant(value) == "DOUBLE", value.try_cast("double"))
    return coalesce(to_json(value).try_cast("double"), overflowed)


def rate_columns(quote: Column) -> list[Column]:
    """Map a ``quote_list`` element to the columns of the rates table."""
    return [
        _json_number(quote.units_per_usd).alias("usd_to_currency_rate"),
        _json_number(quote.usd_per_unit).alias("currency_to_usd_rate"),
        quote.currency.alias("currency_to"),
    ]


def _rate_row_columns() -> list[Column]:
    return [
        col("fetched_at").alias("rate_timestamp"),
        lit(BASE_CURRENCY).alias("currency_from"),
        *rate_columns(col("quote")),
    ]


def fx_snapshot(
    responses: DataFrame,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] = QUOTE_FIELDS,
) -> DataFrame:
    """Return one rate row per response and quote in ``currencies``. Supports streaming input.

    Rates in both directions are passed through without validation. Unparseable responses
    produce no rows.
    """
    return (
        with_quote_list(responses, fields)
        .select("response_id", "fetched_at", explode_outer("quote_list").alias("quote"))
        .where(col("quote.currency").isin(*currencies))
        .select("response_id", *_rate_row_columns())
    )


def _first_quote_field_names() -> Column:
    """Return the first quote's distinct keys in source order, which a variant doesn't preserve."""
    first_quote = get_json_object(from_json("payload", "`to` string")["to"], "$[0]")
    return array_distinct(json_object_keys(first_quote))


def validate_polls(
    responses: DataFrame, currencies: Sequence[str], fields: Sequence[str] | None
) -> DataFrame:
    """Return one row per poll, with ``quotes`` if valid or ``failure`` and ``payload`` if not.

    If ``fields`` is None, the three field names are inferred from each poll's first quote, in
    ``QUOTE_FIELDS`` order. A poll fails if it has no quote list, or if the first element is not an
    object with those three fields, the first of them a string. Duplicate polls are dropped.
    """
    field_names = col("names")
    first_quote = get("quote_list", 0)

    def get_field(quote: Column, index: int) -> Column:
        return try_element_at(quote, get(field_names, index))

    def to_struct(quote: Column) -> Column:
        code, *rates = (get_field(quote, index) for index in range(3))
        named_values = zip(QUOTE_FIELDS, [code.try_cast("string"), *rates])
        return struct(*[value.alias(name) for name, value in named_values])

    has_fields = (
        (array_size(field_names) == 3)
        & (array_size(array_except(field_names, map_keys(first_quote))) == 0)
        & (schema_of_variant(get_field(first_quote, 0)) == "STRING")
    )
    failure = when(isnull("quote_list"), NO_QUOTE_LIST).when(
        ~has_fields.eqNullSafe(True), WRONG_FIELDS
    )
    requested = F.filter(
        transform("quote_list", to_struct),
        lambda quote: quote.currency.isin(*currencies),
    )
    quotes = transform(requested, lambda quote: struct(*rate_columns(quote)))
    return (
        _parse_payload(responses, "array<map<string, variant>>")
        .withColumn(
            "names", _first_quote_field_names() if fields is None else lit(list(fields))
        )
        .withColumn("failure", failure)
        .select(
            "response_id",
            "fetched_at",
            "failure",
            when(isnotnull("failure"), col("payload")).alias("payload"),
            when(isnull("failure"), quotes).alias("quotes"),
        )
        .distinct()
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate on (currency_to, rate_timestamp), keeping the highest ``rate``."""
    return quotes.groupBy("currency_to", "rate_timestamp").agg(
        F.max("rate").alias("rate")
    )


def usable_quotes(
    responses: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return one finite, positive ``rate`` (units per USD) per currency and timestamp."""
    return deduplicate_quotes(
        fx_snapshot(ensure_parallelism(responses), currencies)
        .withColumnRenamed("usd_to_currency_rate", "rate")
        .where(is_positive_finite("rate"))
    )


def latest_snapshot_per_day(rates: DataFrame) -> DataFrame:
    """Return the distinct rate rows at the latest timestamp of each UTC day."""
    latest_first = Window.partitionBy(utc_date("rate_timestamp")).orderBy(
        desc("rate_timestamp")
    )
    ranked = rates.withColumn("rank", rank().over(latest_first))
    return ranked.where(col("rank") == 1).select(RATES.names).distinct()


class ClosingQuotes(NamedTuple):
    """Staged rate ``rows`` that include the latest snapshot for each of the ``days`` with quotes.

    ``fruitless`` is the number of parsed responses with no quote for a requested currency.
    """

    rows: DataFrame
    days: list[date]
    fruitless: int


def closing_quotes(
    responses: DataFrame,
    currencies: Sequence[str] = CURRENCIES,
    fields: Sequence[str] = QUOTE_FIELDS,
) -> ClosingQuotes:
    """Parse and stage the closing quotes for each day.

    Parsing is expensive, so only each day's last minute with responses is parsed, falling back to
    the rest of the day if that minute has no quotes. The driver collects one row per calendar day.
    """

    def parse_responses(condition: Column) -> ClosingQuotes:
        requested = F.filter(
            "quote_list", lambda quote: quote.currency.isin(*currencies)
        )
        parsed = with_quote_list(responses.where(condition), fields)
        rows = parsed.withColumn("quote", explode_outer(requested)).select(
            _rate_row_columns()
        )
        rows = stage(rows, "quotes")
        is_quote = isnotnull("currency_to")
        counts = dict(
            rows.groupBy(when(is_quote, utc_date("rate_timestamp"))).count().collect()
        )
        empty_count = counts.pop(None, 0)
        return ClosingQuotes(rows.where(is_quote), list(counts), empty_count)

    day = utc_date("fetched_at")
    minute = floor(unix_seconds("fetched_at") / 60)
    last_minute_by_day = dict(responses.groupBy(day).agg(F.max(minute)).collect())
    is_closing = minute.isin(list(last_minute_by_day.values()))
    closing = parse_responses(is_closing)
    if not (missing_days := last_minute_by_day.keys() - closing.days):
        return closing
    rows, days, empty_count = parse_responses(
        day.isin(list(missing_days)) & ~is_closing
    )
    return ClosingQuotes(
        closing.rows.union(rows), closing.days + days, closing.fruitless + empty_count
    )


def is_on_days(days: list[date]) -> Column:
    """Check whether a rate row's UTC date is in ``days``. Never returns null."""
    return isnotnull("rate_timestamp") & utc_date("rate_timestamp").isin(days)


def upsert_daily_snapshots(rates: DataFrame, quotes: ClosingQuotes) -> DataFrame:
    """Upsert into ``rates``, keeping each affected day's latest snapshot, whether stored or new."""
    latest = latest_snapshot_per_day(
        quotes.rows.unionByName(rates.where(is_on_days(quotes.days)))
    )
    return rates.where(~is_on_days(quotes.days)).unionByName(latest)


def latest_snapshot(rates: DataFrame) -> DataFrame:
    """Return the distinct rate rows at the latest timestamp. Scans ``rates`` twice."""
    max_timestamp = rates.agg(F.max("rate_timestamp")).scalar()
    return (
        rates.where(col("rate_timestamp") == max_timestamp)
        .select(RATES.names)
        .distinct()
    )
