"""Per-loan instalment and payment ledgers with row numbers and running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from loanlens.functions.money import cast_to_total
from loanlens.operators.frames import union_all
from loanlens.operators.ordered import (
    Scan,
    key_row_count,
    key_total,
    last_non_null,
    position,
    route_by_key_size,
    running_sum,
)
from loanlens.plans.entries import instalment_entries, payment_entries

# Break same-day ties by id, then amount, so numbering never depends on input order.
LEDGER_ORDER = ("day", "entry_id", "amount")


def _closing_total(amount: Column) -> Column:
    cumulative_window = (
        Window.partitionBy("loan_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cast_to_total(F.sum(amount).over(cumulative_window))


def _build_regular_key_ledger(entries: DataFrame, scan: Scan) -> DataFrame:
    numbered = scan(
        entries, ["loan_id"], LEDGER_ORDER, number=position(), loan_rows=key_row_count()
    )
    return numbered.withColumn("closing_total", _closing_total(col("amount")))


def _build_hot_key_ledger(entries: DataFrame, scan: Scan) -> DataFrame:
    """Build the ledger for hot keys, where one day's entries may span multiple slices.

    A header row with the day's closing total is sorted before its entries and forward-filled.
    """
    day_headers = entries.groupBy("loan_id", "day").agg(
        struct(_closing_total(F.sum("amount")).alias("closing_total")).alias("heading")
    )
    is_entry = isnull("heading").cast("int")
    day, *tie_breakers = LEDGER_ORDER
    numbered = scan(
        union_all([entries, day_headers]),
        ["loan_id"],
        [day, is_entry, *tie_breakers],
        number=running_sum(is_entry),
        loan_rows=key_total(is_entry),
        day_heading=last_non_null("heading"),
    )
    return numbered.where(is_entry == 1).select(
        *entries.columns, "number", "loan_rows", "day_heading.closing_total"
    )


def _build_ledger(entries: DataFrame) -> DataFrame:
    ledger = route_by_key_size(
        entries.drop("is_payment"),
        ["loan_id"],
        _build_regular_key_ledger,
        _build_hot_key_ledger,
    )
    return ledger.withColumn("row_num", col("loan_rows") + 1 - col("number"))


def schedule_ledger(schedules: DataFrame) -> DataFrame:
    """Return each instalment with its sequence number in the loan and the running total expected.

    ``schedule_num`` counts from the first instalment (null dates first) and ``row_num`` from the
    last. Instalments on the same day share that day's closing total. Rows with a null ``loan_id``
    form a separate ledger.
    """
    return _build_ledger(instalment_entries(schedules)).select(
        "loan_id",
        col("entry_id").alias("schedule_id"),
        col("day").alias("scheduled_date"),
        col("amount").alias("scheduled_amount"),
        "row_num",
        col("number").alias("schedule_num"),
        col("closing_total").alias("running_total_expected"),
    )


def payment_ledger(payments: DataFrame) -> DataFrame:
    """Return each payment with its sequence number in the loan and the running total paid.

    Numbering and totals follow ``schedule_ledger``, so ``row_num`` 1 is a loan's latest payment.
    """
    return _build_ledger(payment_entries(payments)).select(
        "loan_id",
        col("entry_id").alias("payment_id"),
        col("day").alias("date_paid"),
        col("amount").alias("amount_paid"),
        "row_num",
        col("number").alias("payment_num"),
        col("closing_total").alias("running_total_paid"),
    )
