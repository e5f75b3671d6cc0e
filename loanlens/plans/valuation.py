"""USD valuation of payments and loan balances."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from loanlens.functions.money import to_cents
from loanlens.operators.frames import union_all
from loanlens.operators.ordered import last_non_null, scan_in_order
from loanlens.plans.aging import with_aging
from loanlens.plans.entries import daily_amounts, filter_before_date, payment_entries
from loanlens.plans.fx_series import fx_rate_calendar
from loanlens.plans.master import deduplicate_loans
from loanlens.scratch import stage

BOOK_CURRENCY = "NGN"

# Maximum age of a quote used to value a payment on receipt.
MAX_QUOTE_AGE = timedelta(hours=24)


def _daily_rates(rates: DataFrame, today: date, currency: str) -> DataFrame:
    calendar = fx_rate_calendar(rates.where(col("currency_to") == currency), today)
    return calendar.select("rate_date", "usd_to_currency_rate", "age_days")


def _join_daily_rate(rows: DataFrame, day: str, calendar: DataFrame) -> DataFrame:
    """Left join a currency's rate calendar, which has one row per day and is safe to broadcast."""
    join_condition = col(day) == col("rate_date")
    return rows.join(broadcast(calendar), join_condition, "left").drop("rate_date")


def _to_usd(amount_col: str, rate: Column) -> Column:
    return col(amount_col).cast("double") / rate


def payments_in_usd(
    payments: DataFrame, rates: DataFrame, today: date, currency: str = BOOK_CURRENCY
) -> DataFrame:
    """Convert payments to USD at the payment date's rate. Rows with no rate are kept with nulls."""
    calendar = _daily_rates(rates, today, currency)
    return (
        payments.withColumn("amount_paid", to_cents("amount_paid"))
        .transform(_join_daily_rate, "date_paid", calendar)
        .withColumn("amount_usd", _to_usd("amount_paid", col("usd_to_currency_rate")))
    )


def loan_fx_revaluation(
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    today: date,
    currency: str = BOOK_CURRENCY,
) -> DataFrame:
    """Convert each loan's repayments and balance to USD at actual rates and at its release rate.

    ``paid_usd`` is null if any of the loan's payment dates has no rate, to avoid understating it.
    """
    calendar = _daily_rates(rates, today, currency)
    rate = col("usd_to_currency_rate")
    current_rate = calendar.agg(max_by(rate, "rate_date")).scalar()
    usd_payment_totals = (
        daily_amounts(filter_before_date(payment_entries(payments), today))
        .transform(_join_daily_rate, "day", calendar)
        .groupBy("loan_id")
        .agg(
            F.sum(_to_usd("amount", rate)).alias("paid_usd"),
            bool_or(rate.isNull()).alias("lacks_a_rate"),
        )
    )
    paid_usd = when(col("lacks_a_rate"), None).otherwise(coalesce("paid_usd", lit(0.0)))
    return (
        with_aging(deduplicate_loans(loans), schedules, payments, today)
        .join(usd_payment_totals, "loan_id", "left")
        .transform(_join_daily_rate, "date_of_release", calendar)
        .select(
            "loan_id",
            "total_paid",
            "outstanding",
            rate.alias("release_rate"),
            _to_usd("loan_amount", rate).alias("principal_usd"),
            _to_usd("total_paid", rate).alias("paid_usd_at_release"),
            paid_usd.alias("paid_usd"),
            _to_usd("outstanding", rate).alias("outstanding_usd_at_release"),
            _to_usd("outstanding", current_rate).alias("outstanding_usd"),
        )
    )


def valued_on_receipt(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert feed payments to USD at the latest quote in the 24 hours up to ``received_at``.

    ``quotes`` must be valid quotes for the book's currency. This as-of join unions them with the
    payments and forward-fills the latest quote in time order, avoiding pairwise comparisons.
    """
    events = union_all(
        [
            payments.withColumn("instant", col("received_at")),
            quotes.select(
                col("rate_timestamp").alias("instant"),
                struct("rate_timestamp", "rate").alias("quote"),
            ),
        ]
    )
    events = stage(events.withColumn("currency", lit(BOOK_CURRENCY)), "events")
    quotes_first_order = ["instant", isnull("quote"), "quote"]
    is_fresh = unix_micros("received_at") - unix_micros(
        "last_quote.rate_timestamp"
    ) <= (MAX_QUOTE_AGE // timedelta(microseconds=1))
    return (
        scan_in_order(
            events, ["currency"], quotes_first_order, last_quote=last_non_null("quote")
        )
        .where(isnull("quote"))
        .withColumn("quote", when(is_fresh, col("last_quote")))
        .select(
            *payments.columns,
            "quote.rate_timestamp",
            col("quote.rate").alias("usd_to_currency_rate"),
            _to_usd("amount_paid", col("quote.rate")).alias("amount_usd"),
        )
    )
