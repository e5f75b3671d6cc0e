"""Approximate metrics from mergeable sketches, where exact results would need a full shuffle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from loanlens.functions.clock import month_start
from loanlens.operators.frequent import frequent_items

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8 percent.
REGISTER_BITS = 14


def approx_lateness_quantiles(settlement: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days late for each due month."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "days_late", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return settlement.groupBy(month_start("due_date").alias("due_month")).agg(
        count("*").alias("due_count"),
        count_if(isnull("settled_date")).alias("unsettled_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def _widen_sketch_window(
    daily_sketches: DataFrame, window_days: int, factor: int
) -> DataFrame:
    """Merge rolling sketches of ``window_days`` days into windows ``factor`` times as long.

    Adds the distinct count for the wider window and preserves each day's existing counts.
    """
    count_cols = [
        name for name in daily_sketches.columns if name not in ("date_paid", "sketch")
    ]
    offsets = sequence(lit(0), lit(window_days * (factor - 1)), lit(window_days))
    return (
        daily_sketches.withColumn("shift", explode(offsets))
        .groupBy(date_add("date_paid", "shift").alias("date_paid"))
        .agg(
            hll_union_agg("sketch").alias("sketch"),
            *[
                F.max(when(col("shift") == 0, col(name))).alias(name)
                for name in count_cols
            ],
        )
        .withColumn(f"loans_{window_days * factor}d", hll_sketch_estimate("sketch"))
    )


def approx_paying_loans(payments: DataFrame, today: date) -> DataFrame:
    """Estimate distinct paying loans per past payment date over trailing 1, 30 and 90 days.

    Payments are scanned once to build a sketch per day. Longer windows merge shorter ones.
    """
    daily_sketches = (
        payments.where(isnotnull("loan_id") & (col("amount_paid") > 0))
        .where(col("date_paid") < today)
        .groupBy("date_paid")
        .agg(
            count("*").alias("payment_rows"),
            # Hash first: the sketch ignores empty strings, which are valid ids here.
            hll_sketch_agg(xxhash64("loan_id"), REGISTER_BITS).alias("sketch"),
        )
        .withColumn("loans_1d", hll_sketch_estimate("sketch"))
    )
    for window_days, factor in ((1, 5), (5, 6), (30, 3)):
        daily_sketches = _widen_sketch_window(daily_sketches, window_days, factor)
    return daily_sketches.where(isnotnull("payment_rows")).select(
        "date_paid", "payment_rows", "loans_1d", "loans_30d", "loans_90d"
    )


def approx_busiest_loans(payments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find loans with at least ``min_share`` of a month's payment rows, such as pooled accounts.

    The result may include false positives down to half that share.
    """
    payments_with_month = payments.withColumn("month_start", month_start("date_paid"))
    heavy_hitters = frequent_items(
        payments_with_month, "month_start", "loan_id", min_share
    )
    return heavy_hitters.withColumnRenamed("group_rows", "month_rows")
