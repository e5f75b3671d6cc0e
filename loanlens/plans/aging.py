"""Loan positions as of a snapshot date: balances and aging by oldest unpaid instalment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from loanlens.functions.clock import (
    calendar_months_between,
    days_between,
    first_of_month,
    month_start,
)
from loanlens.functions.money import cast_to_total, clamp_non_negative, coalesce_zero
from loanlens.operators.frames import partition_by, union_all
from loanlens.operators.ordered import so_far, unbounded_frame
from loanlens.plans.entries import (
    daily_amounts,
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.plans.master import distinct_loan_ids, loan_master
from loanlens.sources.tables import LoanBook

CLOSED = "closed"
DEFAULTED = "over_90"
# Aging buckets for open, non-defaulted loans, mapped to their maximum days overdue (inclusive).
OPEN_BUCKETS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}
BUCKETS_BEST_FIRST = (CLOSED, *OPEN_BUCKETS, DEFAULTED)

POSITION_COLUMNS = (
    "total_due",
    "total_paid",
    "arrears_amount",
    "outstanding",
    "days_overdue",
    "aging_bucket",
)


def _aging_bucket() -> Column:
    bucket = when(col("outstanding") == 0, CLOSED)
    for name, max_days in OPEN_BUCKETS.items():
        bucket = bucket.when(col("days_overdue") <= max_days, name)
    return bucket.otherwise(DEFAULTED)


def _compute_positions(
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    snapshot_dates: Column,
    last_snapshot: date,
    period_start: Column,
) -> DataFrame:
    """Return one row per loan and snapshot date, with ``POSITION_COLUMNS`` appended.

    Snapshot rows are unioned with the loan's daily totals and passed through two windows. The
    first, ordered by date, computes running totals. The second, ordered by amount, finds the
    earliest due date whose cumulative instalments exceed the total paid. This stays correct when
    reversals make the totals non-monotonic.

    Only the snapshot period of a payment matters, so payments are pre-aggregated by
    ``period_start``. Likewise, instalments on or after ``last_snapshot`` are summed into one row.
    """
    loans = partition_by(loans, "loan_id")
    snapshots = loans.withColumn("snapshot_date", explode(snapshot_dates))
    instalments = (
        instalment_entries(schedules)
        .where(col("day").isNotNull())
        .withColumn("day", least("day", lit(last_snapshot)))
    )
    period_payments = filter_before_date(
        payment_entries(payments), last_snapshot
    ).withColumn("day", period_start)
    # The union preserves its inputs' shared partitioning, so snapshot rows are never shuffled.
    events = union_all(
        [
            snapshots.withColumn("day", col("snapshot_date")),
            partition_by(
                daily_amounts(instalments.unionByName(period_payments)), "loan_id"
            ),
        ]
    )

    is_payment = col("is_payment")
    amount = col("amount")
    is_snapshot = is_payment.isNull()
    is_due = ~is_payment
    snapshots_first = is_payment.asc_nulls_first()
    date_window = Window.partitionBy("loan_id").orderBy("day", snapshots_first)
    amount_window = Window.partitionBy("loan_id").orderBy(
        desc("level"), snapshots_first
    )
    totals = events.withColumns(
        {
            "total_due": coalesce_zero(
                F.sum(when(is_due, amount)).over(so_far(date_window))
            ),
            "total_paid": coalesce_zero(
                F.sum(when(is_payment, amount)).over(so_far(date_window))
            ),
            "total_scheduled": coalesce_zero(
                F.sum(when(is_due, amount)).over(unbounded_frame(date_window))
            ),
        }
    )
    aged_snapshots = (
        totals.where(is_snapshot | is_due)
        .withColumn(
            "level", when(is_due, col("total_due")).otherwise(col("total_paid"))
        )
        .withColumn(
            "oldest_unpaid", F.min(when(is_due, col("day"))).over(so_far(amount_window))
        )
        .where(is_snapshot)
    )

    arrears = clamp_non_negative(col("total_due") - col("total_paid"))
    remaining_balance = col("total_scheduled") - col("total_paid")
    days_overdue = when(arrears > 0, days_between("oldest_unpaid", "snapshot_date"))
    return (
        aged_snapshots.withColumns(
            {
                "arrears_amount": arrears,
                "outstanding": cast_to_total(greatest(remaining_balance, arrears)),
                "days_overdue": greatest(days_overdue, lit(0)),
            }
        )
        .withColumn("aging_bucket", _aging_bucket())
        .select(*snapshots.columns, *POSITION_COLUMNS)
    )


def positions_on(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each loan's start-of-day position for a few ``dates``, keyed by ``snapshot_date``.

    ``loans`` must have one row per loan; its columns are preserved.
    """
    candidate_starts = [when(col("day") >= day, day) for day in dates]
    period_start = greatest(date_sub(lit(min(dates)), 1), *candidate_starts)
    return _compute_positions(
        loans, schedules, payments, lit(sorted(set(dates))), max(dates), period_start
    )


def with_aging(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Add ``POSITION_COLUMNS`` as of ``today`` to a DataFrame with one row per loan."""
    return positions_on(loans, schedules, payments, [today]).drop("snapshot_date")


def arrears_aging(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return the position of each distinct loan in ``loans`` as of ``today``.

    ``arrears_amount`` is the unpaid amount past due; ``outstanding`` also includes future
    instalments. Payments settle the oldest instalments first (FIFO), and ``days_overdue`` is the
    age of the oldest instalment not fully paid. Rows with a null date are ignored.
    """
    return with_aging(distinct_loan_ids(loans), schedules, payments, today)


def monthly_positions(
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    today: date,
    since: date | None = None,
) -> DataFrame:
    """Return each loan's position at every month start after its release, up to ``today``.

    ``months_on_book`` is 1 at a loan's first snapshot. Snapshots before ``since`` are excluded.
    ``loans`` must have one row per loan; its columns are preserved.
    """
    last_snapshot = first_of_month(today)
    release_month = month_start("date_of_release")
    snapshot_dates = sequence(
        add_months(release_month, 1), lit(last_snapshot), expr("INTERVAL 1 MONTH")
    )
    if since is not None:
        snapshot_dates = F.filter(
            snapshot_dates, lambda snapshot_date: snapshot_date >= since
        )
    released = loans.where(col("date_of_release") < last_snapshot)
    return _compute_positions(
        released, schedules, payments, snapshot_dates, last_snapshot, month_start("day")
    ).withColumn(
        "months_on_book", calendar_months_between("date_of_release", "snapshot_date")
    )


def book_history(book: LoanBook, today: date) -> DataFrame:
    """Return ``monthly_positions`` with all loan master columns."""
    loans = loan_master(book.borrowers, book.loans)
    return monthly_positions(loans, book.schedules, book.payments, today)


def trailing_history(book: LoanBook, today: date) -> DataFrame:
    """Like ``book_history``, but with snapshots at monthly steps from ``today`` back to release."""
    loans = loan_master(book.borrowers, book.loans)
    earliest_date = least("date_of_release", lit(today))
    snapshot_dates = sequence(lit(today), earliest_date, expr("INTERVAL -1 MONTH"))
    month_offset = calendar_months_between(lit(today), "day").cast("int")
    same_month, previous_month = (
        add_months(lit(today), month_offset - lag) for lag in (0, 1)
    )
    period_start = when(same_month <= col("day"), same_month).otherwise(previous_month)
    return _compute_positions(
        loans, book.schedules, book.payments, snapshot_dates, today, period_start
    ).withColumn("months_ago", calendar_months_between("snapshot_date", lit(today)))


def arrears_changes(
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    baseline_date: date,
    today: date,
) -> DataFrame:
    """Return the loans whose aging bucket changed between ``baseline_date`` and ``today``."""

    def baseline_value(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("loan_id").orderBy("snapshot_date"))

    def bucket_rank(bucket_col: str) -> Column:
        return array_position(lit(list(BUCKETS_BEST_FIRST)), col(bucket_col))

    movement = when(
        bucket_rank("bucket_now") > bucket_rank("bucket_before"), "worse"
    ).otherwise("better")
    return (
        positions_on(
            distinct_loan_ids(loans), schedules, payments, [baseline_date, today]
        )
        .select(
            "loan_id",
            baseline_value("aging_bucket").alias("bucket_before"),
            col("aging_bucket").alias("bucket_now"),
            baseline_value("arrears_amount").alias("arrears_before"),
            col("arrears_amount").alias("arrears_now"),
            cast_to_total(col("total_paid") - baseline_value("total_paid")).alias(
                "paid_between"
            ),
        )
        .where(col("bucket_before") != col("bucket_now"))
        .withColumn("movement", movement)
    )
