"""FIFO payment allocation by amount: each payment settles the oldest open instalments first."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from loanlens.functions.clock import days_between
from loanlens.functions.money import cast_to_total
from loanlens.operators.ordered import (
    Scan,
    position,
    route_by_key_size,
    running_sum,
    so_far,
)
from loanlens.operators.spans import overlay_spans
from loanlens.plans.entries import (
    all_entries,
    daily_amounts,
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.plans.ledgers import LEDGER_ORDER
from loanlens.schemas import MONEY


def _allocate(entries: DataFrame, scan: Scan) -> DataFrame:
    is_payment = col("is_payment")
    entry = struct("seq", "entry_id", "day")
    numbered_entries = scan(
        entries,
        ["loan_id", "is_payment"],
        LEDGER_ORDER,
        seq=position(),
        end=running_sum("amount"),
    )
    spans = numbered_entries.select(
        "loan_id",
        "end",
        when(~is_payment, entry).alias("instalment"),
        when(is_payment, entry).alias("payment"),
    )
    return (
        overlay_spans(spans, "loan_id", "instalment", "payment", scan)
        .where(col("payment").isNotNull() & (col("start") < col("end")))
        .select(
            "loan_id",
            col("payment.seq").alias("payment_seq"),
            coalesce("instalment.seq", lit(0)).alias("instalment_seq"),
            col("payment.entry_id").alias("payment_id"),
            col("instalment.entry_id").alias("schedule_id"),
            (col("end") - col("start")).cast(MONEY).alias("allocated_amount"),
            days_between("instalment.day", "payment.day").alias("days_late"),
        )
    )


def allocate_payments(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Allocate payments made before today to past and future instalments, one row per allocation.

    Only entries with a date, a loan id and a positive amount are included. Any excess over the full
    schedule gets a row with ``instalment_seq`` 0, so a payment's allocations sum to its amount.
    """
    entries = (
        instalment_entries(schedules)
        .unionByName(filter_before_date(payment_entries(payments), today))
        .where(
            col("loan_id").isNotNull() & col("day").isNotNull() & (col("amount") > 0)
        )
    )
    return route_by_key_size(entries, ["loan_id"], _allocate)


def instalment_settlement(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Find when each loan's past due dates were first paid in full, using end-of-day totals.

    A later reversal does not reopen a settled due date. ``days_late`` is counted up to today for
    unsettled due dates, and is never negative.
    """
    is_payment = col("is_payment")
    cumulative = col("cumulative")
    date_window = Window.partitionBy("loan_id", "is_payment").orderBy("day")
    # Sorting by descending cumulative amount puts a due date after all payment days that cover it.
    amount_window = Window.partitionBy("loan_id").orderBy(
        cumulative.desc(), is_payment.desc()
    )
    first_covered_date = F.min(when(is_payment, col("day"))).over(so_far(amount_window))
    days_unpaid = days_between("day", coalesce("settled_date", lit(today)))
    return (
        daily_amounts(filter_before_date(all_entries(schedules, payments), today))
        .repartition("loan_id")
        .withColumn(
            "cumulative", cast_to_total(F.sum("amount").over(so_far(date_window)))
        )
        .withColumn(
            "settled_date",
            when(cumulative > 0, first_covered_date).otherwise(col("day")),
        )
        .where(~is_payment)
        .select(
            "loan_id",
            col("day").alias("due_date"),
            col("amount").alias("amount_due"),
            cumulative.alias("cumulative_due"),
            "settled_date",
            greatest(days_unpaid, lit(0)).alias("days_late"),
        )
    )
