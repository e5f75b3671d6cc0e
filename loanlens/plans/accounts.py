"""Accounting reports: monthly receivables roll-forward, restatements and write-off recoveries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from loanlens.functions.clock import (
    calendar_months_between,
    first_of_month,
    month_start,
    utc_date,
)
from loanlens.functions.columns import ratio
from loanlens.functions.money import cast_to_total, coalesce_zero, sum_or_zero, to_cents
from loanlens.operators.frames import union_all
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import preceding_frame, so_far
from loanlens.plans.entries import (
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.plans.feed import accepted_records, version_struct
from loanlens.plans.master import deduplicate_loans
from loanlens.scratch import stage

_FLOWS = ("originated", "collected", "written_off", "recovered")


def _loss_entries(losses: DataFrame, today: date) -> DataFrame:
    """Return write-offs and recoveries before today as (loan_id, day, written_off, recovered)."""

    def get_amount_for_type(entry_type: str) -> Column:
        return when(col("entry_type") == entry_type, col("amount"))

    entries = losses.select(
        "loan_id",
        col("entry_date").alias("day"),
        get_amount_for_type("write_off").alias("written_off"),
        get_amount_for_type("recovery").alias("recovered"),
    )
    return filter_before_date(entries, today)


def _explode_months(first_month: Column | str, today: date) -> Column:
    return explode(
        sequence(first_month, lit(first_of_month(today)), expr("INTERVAL 1 MONTH"))
    )


def receivables_rollforward(
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    losses: DataFrame,
    today: date,
) -> DataFrame:
    """Roll the receivables balance forward monthly with originations, collections and write-offs.

    A loan's full schedule is recognized in its release month, as is any earlier activity.
    Recoveries are reported but don't affect the balance. Only loans released, and payments and
    losses dated, before ``today`` are included.
    """
    flow_sums = [sum_or_zero(name).alias(name) for name in _FLOWS]
    net_change = col("originated") - col("collected") - col("written_off")
    released = deduplicate_loans(loans).where(col("date_of_release") < today)
    released = released.select(
        "loan_id", month_start("date_of_release").alias("release_month")
    )
    instalments = instalment_entries(schedules).where(isnotnull("day"))
    receipts = filter_before_date(payment_entries(payments), today)
    flows = [
        instalments.select("loan_id", col("amount").alias("originated")),
        receipts.select("loan_id", "day", col("amount").alias("collected")),
        _loss_entries(losses, today),
    ]
    balance = F.sum(net_change).over(
        so_far(Window.partitionBy("loan_id").orderBy("own_month"))
    )
    is_open = balance > 0
    was_open = balance > net_change
    loan_months = (
        union_all(flows)
        .groupBy("loan_id", month_start("day").alias("own_month"))
        .agg(*flow_sums)
        .join(released, "loan_id")
        .withColumn("month_start", greatest("own_month", "release_month"))
        .withColumn("opened", is_open.cast("int") - was_open.cast("int"))
    )
    calendar = released.agg(F.min("release_month").alias("first")).select(
        _explode_months("first", today).alias("month_start"), lit(0).alias("opened")
    )
    # There is one row per calendar month, so an unpartitioned window is safe.
    month_window = Window.orderBy("month_start")
    return (
        union_all([loan_months, calendar])
        .groupBy("month_start")
        .agg(*flow_sums, F.sum("opened").alias("opened"))
        .withColumn(
            "opening_balance",
            coalesce_zero(F.sum(net_change).over(preceding_frame(month_window))),
        )
        .select(
            "month_start",
            "opening_balance",
            "originated",
            "collected",
            "written_off",
            cast_to_total(col("opening_balance") + net_change).alias("closing_balance"),
            "recovered",
            F.sum("opened").over(so_far(month_window)).alias("open_loans"),
            ratio(expr("written_off - recovered"), "opening_balance").alias(
                "net_loss_rate"
            ),
        )
    )


def collections_restatements(payments: DataFrame, feed: DataFrame) -> DataFrame:
    """Return a month's payment count and total before and after each day the feed changed them.

    A payment's latest version per day is posted on that day and reversed on the day of its next
    version. Its stored rows are reversed on the day of its first version. The totals as of a day
    are running sums of these deltas, which avoids building daily snapshots.
    """

    def build_deltas(df: DataFrame, known_date_col: str, sign: int) -> DataFrame:
        return df.select(
            col(known_date_col).alias("known_date"),
            month_start("date_paid").alias("paid_month"),
            lit(sign).alias("payments"),
            (to_cents("amount_paid") * sign).alias("collected"),
        )

    version_window = Window.partitionBy("payment_id").orderBy("known_on")
    versions = stage(
        accepted_records(feed)
        .groupBy("payment_id", utc_date("received_at").alias("known_on"))
        .agg(F.max(version_struct()).alias("last"))
        .select("payment_id", "known_on", "last.date_paid", "last.amount_paid")
        .withColumn("replaced_on", lead("known_on").over(version_window)),
        "versions",
    )
    first_seen = versions.groupBy("payment_id").agg(
        F.min("known_on").alias("replaced_on")
    )
    deltas = [
        build_deltas(
            payments.withColumn("known_on", lit(None).cast("date")), "known_on", 1
        ),
        build_deltas(
            lookup_join(payments, first_seen, "payment_id", "inner"), "replaced_on", -1
        ),
        build_deltas(versions, "known_on", 1),
        build_deltas(versions.where(isnotnull("replaced_on")), "replaced_on", -1),
    ]
    as_of_window = so_far(Window.partitionBy("paid_month").orderBy("known_date"))
    count = F.sum("payments").over(as_of_window)
    total = F.sum("collected").over(as_of_window)
    return (
        union_all(deltas)
        .where(isnotnull("paid_month"))
        .groupBy("known_date", "paid_month")
        .agg(
            F.sum("payments").alias("payments"),
            sum_or_zero("collected").alias("collected"),
        )
        .where("payments != 0 OR collected != 0")
        .select(
            "known_date",
            "paid_month",
            (count - col("payments")).alias("payments_before"),
            count.alias("payments_after"),
            cast_to_total(total - col("collected")).alias("collected_before"),
            cast_to_total(total).alias("collected_after"),
        )
        .where(isnotnull("known_date"))
    )


def write_off_recoveries(losses: DataFrame, today: date) -> DataFrame:
    """Return the monthly cumulative recovery rate for each cohort, by month of first write-off.

    Loans whose total write-off is not positive are excluded. A recovery dated before the
    write-off is attributed to the write-off month.
    """
    entries = _loss_entries(losses, today).where(isnotnull("loan_id"))
    written_off = (
        entries.where(isnotnull("written_off"))
        .groupBy("loan_id")
        .agg(
            month_start(F.min("day")).alias("write_off_month"),
            sum_or_zero("written_off").alias("loss"),
        )
        .where("loss > 0")
    )
    recoveries = (
        lookup_join(entries, written_off, "loan_id", "inner")
        .withColumn("month", greatest(month_start("day"), "write_off_month"))
        .groupBy("write_off_month", "month")
        .agg(F.sum("recovered").alias("recovered"))
    )
    cohort_window = so_far(Window.partitionBy("write_off_month").orderBy("month"))
    return (
        written_off.groupBy("write_off_month")
        .agg(F.count("*").alias("loan_count"), sum_or_zero("loss").alias("written_off"))
        .withColumn("month", _explode_months("write_off_month", today))
        .join(recoveries, ["write_off_month", "month"], "left")
        .withColumn("recovered", coalesce_zero(F.sum("recovered").over(cohort_window)))
        .select(
            "write_off_month",
            calendar_months_between("write_off_month", "month").alias("months_after"),
            "loan_count",
            "written_off",
            "recovered",
            ratio("recovered", "written_off").alias("recovery_rate"),
        )
    )
