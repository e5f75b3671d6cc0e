"""Pair each loan's n-th instalment with its n-th payment and apply the PAR rules to the pairs.

Payments have no join key to instalments, so the risk report pairs them by position. It only needs
each pair's two dates and two closing totals, which are the same for all rows on a given day, so
rows are never numbered individually. Each day is represented as a span of row numbers, and
overlaying due-date spans with payment-date spans produces *runs*: consecutive pairs that share both
dates. A loan's run count is bounded by its number of days, regardless of its row count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    struct,
    when,
)

from loanlens.functions.clock import days_between, month_start
from loanlens.functions.money import cast_to_total
from loanlens.operators.ordered import so_far
from loanlens.operators.spans import explode_ranges, overlay_spans
from loanlens.plans.entries import all_entries

PAIR_COLUMNS = (
    "loan_id",
    "schedule_num",
    "scheduled_date",
    "running_total_expected",
    "payment_num",
    "date_paid",
    "running_total_paid",
    "prev_date_paid",
)


def _day_spans(schedules: DataFrame, payments: DataFrame, today: date) -> DataFrame:
    """Build one span of row numbers per loan and due date, and per loan and payment date."""
    is_payment = col("is_payment")
    day = col("day")
    # Instalments that aren't due yet are never paired, so they share one span.
    span_day = when(~is_payment & (day > today), today).otherwise(day)
    date_window = Window.partitionBy("loan_id", "is_payment").orderBy("day")
    span = struct(
        (col("end") - col("rows")).alias("start"), "day", "day_before", "closing_total"
    )
    return (
        all_entries(schedules, payments.where(col("loan_id").isNotNull()))
        .groupBy("loan_id", "is_payment", span_day.alias("span_day"))
        .agg(
            F.max("day").alias("day"),
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
        )
        .repartition("loan_id")
        .withColumns(
            {
                "end": F.sum("rows").over(so_far(date_window)),
                "closing_total": cast_to_total(
                    F.sum("amount").over(so_far(date_window))
                ),
                "day_before": lag("day").over(date_window),
            }
        )
        .select(
            "loan_id",
            "is_payment",
            "day",
            "amount",
            "end",
            when(~is_payment, span).alias("due"),
            when(is_payment, span).alias("paid"),
        )
    )


def _day_of_preceding_row(span: str) -> Column:
    """Return the date of the instalment or payment immediately preceding a run."""
    is_span_start = col("start") == col(f"{span}.start")
    return when(is_span_start, col(f"{span}.day_before")).otherwise(col(f"{span}.day"))


def paired_runs(schedules: DataFrame, payments: DataFrame, today: date) -> DataFrame:
    """Return one row per day span, with the run of pairs that ends at the span's end.

    ``is_payment``, ``day`` and ``amount`` describe the span itself. The run covers row numbers in
    ``(start, end]``, and ``is_due`` is true if it contains instalments due before today.
    ``prev_date_paid`` applies to the run's first pair; for the others it equals ``date_paid``.
    """
    follows_due_instalment = _day_of_preceding_row("due").isNotNull()
    is_due = (col("due.day") < today) & (col("start") < col("end"))
    return overlay_spans(
        _day_spans(schedules, payments, today), "loan_id", "due", "paid"
    ).select(
        "loan_id",
        "is_payment",
        "day",
        "amount",
        "start",
        "end",
        is_due.alias("is_due"),
        col("due.day").alias("scheduled_date"),
        col("due.closing_total").alias("running_total_expected"),
        col("paid").isNotNull().alias("is_matched"),
        col("paid.day").alias("date_paid"),
        col("paid.closing_total").alias("running_total_paid"),
        when(follows_due_instalment, _day_of_preceding_row("paid")).alias(
            "prev_date_paid"
        ),
    )


def amount_risk() -> Column:
    """Return a pair's running total expected minus its running total paid; negative if overpaid."""
    return cast_to_total(col("running_total_expected") - col("running_total_paid"))


def par_rule() -> Column:
    """Return the number of the first PAR rule that matches a pair, or null if none does.

    1. There is no previous payment.
    2. Paid in full on the due date.
    3. Paid in full after the due date, on a different day from the previous payment.
    4. Paid in full on the same day as the previous payment, as part of a lump sum.
    """
    date_paid = col("date_paid")
    due_date = col("scheduled_date")
    prev_date_paid = col("prev_date_paid")
    timing_rule = (
        when(date_paid == due_date, 2)
        .when(date_paid == prev_date_paid, 4)
        .when(date_paid > due_date, 3)
    )
    is_paid_in_full = col("running_total_paid") >= col("running_total_expected")
    return when(prev_date_paid.isNull(), 1).when(is_paid_in_full, timing_rule)


def par_days() -> Column:
    """Return a pair's PAR days: its delay under rules 1 to 3, 0 under rule 4, and otherwise null.

    Only the first pair of a run can have a delay, and a loan's first dated payment always starts
    a run. The first pairs alone therefore determine a loan's total, including whether it is null.
    """
    rule = par_rule()
    return when(rule < 4, days_between("scheduled_date", "date_paid")).when(
        rule == 4, 0
    )


def instalment_risk(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return each instalment due before today with its payment, amount at risk and PAR days.

    ``final_schedule_num`` counts back from the loan's last due instalment.
    """
    schedule_num = col("schedule_num")
    runs = (
        paired_runs(schedules, payments, today)
        .where("is_due")
        .withColumn("last_due_num", F.max("end").over(Window.partitionBy("loan_id")))
    )
    prev_date_paid = when(schedule_num == col("start") + 1, col("prev_date_paid"))
    return (
        explode_ranges(runs, "loan_id", "schedule_num")
        .withColumns(
            {
                "payment_num": when(col("is_matched"), schedule_num),
                "prev_date_paid": prev_date_paid.otherwise(col("date_paid")),
            }
        )
        .select(
            *PAIR_COLUMNS,
            amount_risk().alias("amount_risk"),
            par_days().alias("par_days"),
            (col("last_due_num") + 1 - schedule_num).alias("final_schedule_num"),
        )
    )


def match_instalments(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Match each instalment due before today to the loan's payment with the same number, if any."""
    return instalment_risk(schedules, payments, today).select(*PAIR_COLUMNS)


def par_rule_coverage(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Count due instalments per month by matching PAR rule, or by the reason no rule matches."""
    # Split each run into its first pair and the remaining pairs, which follow a same-day payment.
    first_and_rest = array(
        struct("prev_date_paid", lit(1).cast("long").alias("pairs")),
        struct(
            col("date_paid").alias("prev_date_paid"),
            (col("end") - col("start") - 1).alias("pairs"),
        ),
    )
    outcome = (
        when(~col("is_matched"), "unmatched")
        .when(par_rule().isNotNull(), concat(lit("rule_"), par_rule()))
        .when(amount_risk() > 0, "short")
        .when(col("date_paid") < col("scheduled_date"), "early")
        .otherwise("other")
    )
    return (
        paired_runs(schedules, payments, today)
        .where("is_due")
        .withColumn("kind", explode(first_and_rest))
        .where(col("kind.pairs") > 0)
        .withColumn("prev_date_paid", col("kind.prev_date_paid"))
        .groupBy(
            month_start("scheduled_date").alias("due_month"), outcome.alias("outcome")
        )
        .agg(
            F.sum("kind.pairs").alias("instalments"),
            count_distinct("loan_id").alias("loan_count"),
            F.sum(par_days()).alias("par_days"),
        )
    )
