"""Daily arrears per loan: the cumulative amount due minus the cumulative amount paid.

Only rows dated before ``today`` are included, so an earlier ``today`` gives a point-in-time view.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from loanlens.functions.clock import days_between, date_range
from loanlens.functions.money import cast_to_total, clamp_non_negative, coalesce_zero
from loanlens.operators.ordered import so_far
from loanlens.plans.entries import all_entries, filter_before_date, balance_delta
from loanlens.plans.master import distinct_loan_ids


def _loan_interval_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("from_date")


def _previous_arrears() -> Column:
    return lag("arrears_amount", default=0).over(_loan_interval_window())


def arrears_timeline(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return each loan's arrears as intervals between consecutive instalment or payment dates.

    ``to_date`` is exclusive, and the last interval ends at ``today``. A loan in credit shows 0,
    and its credit carries forward to later instalments.
    """
    interval_window = _loan_interval_window()
    return (
        filter_before_date(all_entries(schedules, payments), today)
        .where(col("loan_id").isNotNull())
        .groupBy("loan_id", col("day").alias("from_date"))
        .agg(F.sum(balance_delta()).alias("change"))
        .select(
            "loan_id",
            "from_date",
            coalesce(lead("from_date").over(interval_window), lit(today)).alias(
                "to_date"
            ),
            clamp_non_negative(F.sum("change").over(so_far(interval_window))).alias(
                "arrears_amount"
            ),
        )
    )


def loan_arrears(loans: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the current arrears and total days in arrears for each distinct loan in ``loans``."""
    days_in_arrears = when(
        col("arrears_amount") > 0, days_between("from_date", "to_date")
    )
    per_loan = timeline.groupBy("loan_id").agg(
        max_by("arrears_amount", "from_date").alias("arrears_amount"),
        F.sum(days_in_arrears).alias("arrears_days"),
    )
    return (
        distinct_loan_ids(loans)
        .join(per_loan, "loan_id", "left")
        .select(
            "loan_id",
            coalesce_zero("arrears_amount").alias("arrears_amount"),
            coalesce("arrears_days", lit(0)).alias("arrears_days"),
        )
    )


def arrears_episodes(timeline: DataFrame, today: date) -> DataFrame:
    """Return each loan's contiguous periods in arrears, with their duration and earliest peak."""
    in_arrears = col("arrears_amount") > 0
    peak_sort_key = struct(-col("arrears_amount"), "from_date")
    return (
        timeline.withColumn("opens_episode", in_arrears & (_previous_arrears() == 0))
        .where(in_arrears)
        .withColumn(
            "episode_num",
            count_if("opens_episode").over(so_far(_loan_interval_window())),
        )
        .groupBy("loan_id", "episode_num")
        .agg(
            F.min("from_date").alias("start_date"),
            F.max("to_date").alias("end_date"),
            days_between(F.min("from_date"), F.max("to_date")).alias("episode_days"),
            F.max("arrears_amount").alias("peak_amount"),
            min_by("from_date", peak_sort_key).alias("peak_date"),
            (F.max("to_date") == today).alias("is_open"),
        )
    )


def daily_portfolio_arrears(timeline: DataFrame, today: date) -> DataFrame:
    """Return portfolio arrears per calendar day, with counts of loans entering and leaving arrears.

    Per-loan intervals are not exploded into days. Each contributes a delta on its start date, and
    the running sum is taken over at most one row per day, regardless of portfolio size.
    """
    in_arrears = col("arrears_amount") > 0
    was_in_arrears = col("owed_before") > 0
    daily_deltas = (
        timeline.withColumn("owed_before", _previous_arrears())
        .groupBy("from_date")
        .agg(
            F.sum(col("arrears_amount") - col("owed_before")).alias("change"),
            count_if(in_arrears & ~was_in_arrears).alias("entered"),
            count_if(was_in_arrears & ~in_arrears).alias("cured"),
        )
    )
    date_window = Window.orderBy("from_date")
    running_totals = daily_deltas.withColumns(
        {
            "to_date": coalesce(lead("from_date").over(date_window), lit(today)),
            "total_arrears": cast_to_total(F.sum("change").over(so_far(date_window))),
            "loans_in_arrears": F.sum(col("entered") - col("cured")).over(
                so_far(date_window)
            ),
        }
    )
    had_activity = col("book_date") == col("from_date")
    return running_totals.withColumn(
        "book_date", explode(date_range("from_date", "to_date"))
    ).select(
        "book_date",
        "total_arrears",
        "loans_in_arrears",
        when(had_activity, col("entered")).otherwise(0).alias("loans_entered"),
        when(had_activity, col("cured")).otherwise(0).alias("loans_cured"),
    )
