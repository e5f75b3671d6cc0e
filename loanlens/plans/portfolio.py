"""Portfolio aggregates by region, borrower, credit band and month. Each loan is counted once."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    lit,
    median,
    min_by,
    row_number,
    struct,
    when,
    year,
)

from loanlens.functions.clock import month_start
from loanlens.functions.columns import ratio
from loanlens.functions.money import (
    cast_to_total,
    clamp_non_negative,
    sum_money,
    sum_or_zero,
)
from loanlens.functions.notation import UNKNOWN
from loanlens.operators.frames import union_all
from loanlens.operators.ordered import (
    key_total,
    position,
    running_sum,
    scan_in_order,
    so_far,
)
from loanlens.plans.aging import arrears_aging, with_aging
from loanlens.plans.entries import all_entries, filter_before_date, instalment_entries
from loanlens.plans.master import loan_master, deduplicate_loans
from loanlens.plans.report import loan_metrics
from loanlens.scratch import stage
from loanlens.sources.tables import LoanBook


def aged_loans(book: LoanBook, today: date) -> DataFrame:
    """Return the loan master with each loan's balances and aging as of today."""
    return with_aging(
        loan_master(book.borrowers, book.loans), book.schedules, book.payments, today
    )


def risk_by_region(book: LoanBook, today: date) -> DataFrame:
    """Roll up balances and portfolio at risk (PAR30, PAR90) by city, state and the whole book.

    The grand total row is returned even if the book has no loans.
    """

    def sum_outstanding_over(days: int) -> Column:
        return sum_or_zero(when(col("days_overdue") > days, col("outstanding")))

    level = (
        when(isnull("state"), "book").when(isnull("city"), "state").otherwise("city")
    )
    counts = {"loan_count": count("*"), "open_loans": count_if(col("outstanding") > 0)}
    sums = {
        "outstanding": sum_or_zero("outstanding"),
        "arrears_amount": sum_or_zero("arrears_amount"),
        "outstanding_over_30": sum_outstanding_over(30),
        "outstanding_over_90": sum_outstanding_over(90),
    }
    agg_exprs = [expr.alias(name) for name, expr in (counts | sums).items()]
    loans = aged_loans(book, today)
    regions = (
        union_all(
            [
                loans.rollup("state", "city").agg(*agg_exprs),
                loans.limit(0).agg(*agg_exprs),
            ]
        )
        .groupBy("state", "city")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            *[sum_money(name).alias(name) for name in sums],
        )
    )
    return regions.select(
        level.alias("region_level"),
        "*",
        ratio("outstanding_over_30", "outstanding").alias("par30_ratio"),
        ratio("outstanding_over_90", "outstanding").alias("par90_ratio"),
    ).fillna("ALL", ["state", "city"])


def risk_by_credit_band(book: LoanBook, as_of: datetime) -> DataFrame:
    """Aggregate the risk report's metrics by credit band and release year (0 if unknown).

    The median is exact. PAR days are integers, so it is computed from value frequencies.
    """
    at_risk = col("amount_at_risk")
    release_year = coalesce(year("date_of_release"), lit(0)).cast("long")
    return (
        loan_master(book.borrowers, book.loans)
        .join(loan_metrics(book.schedules, book.payments, as_of), "loan_id", "left")
        .groupBy("credit_band", release_year.alias("release_year"))
        .agg(
            count("*").alias("loan_count"),
            count_if(col("current_days_past_due") > 0).alias("loans_past_due"),
            count_if(at_risk.isNull()).alias("loans_without_risk"),
            sum_or_zero(when(at_risk > 0, at_risk)).alias("total_amount_at_risk"),
            avg("par_days").alias("mean_par_days"),
            median("par_days").alias("median_par_days"),
            F.max("par_days").alias("max_par_days"),
        )
    )


def borrower_exposure(book: LoanBook, today: date) -> DataFrame:
    """Return each borrower's total exposure and most overdue loan.

    Includes borrowers without loans and borrower ids that appear only in the loans table.
    """
    loans = with_aging(
        deduplicate_loans(book.loans), book.schedules, book.payments, today
    )
    known_borrowers = book.borrowers.select("borrower_id", lit(True).alias("is_listed"))
    overdue_sort_key = struct(-col("days_overdue"), -col("arrears_amount"), "loan_id")
    most_overdue_loan = F.min(when(col("days_overdue") > 0, overdue_sort_key))
    return (
        union_all([loans, known_borrowers])
        .where(col("borrower_id") != "")
        .groupBy("borrower_id")
        .agg(
            (count("is_listed") > 0).alias("is_listed"),
            count("loan_id").alias("loan_count"),
            count_if(col("outstanding") > 0).alias("open_loans"),
            sum_or_zero("loan_amount").alias("principal"),
            sum_or_zero("total_paid").alias("total_paid"),
            sum_or_zero("outstanding").alias("outstanding"),
            sum_or_zero("arrears_amount").alias("arrears_amount"),
            coalesce(F.max("days_overdue"), lit(0)).alias("max_days_overdue"),
            most_overdue_loan["loan_id"].alias("worst_loan_id"),
        )
    )


def top_arrears_by_state(book: LoanBook, today: date, top_n: int = 20) -> DataFrame:
    """Return the top N loans by arrears in each state, with their share of the state's total."""
    loans_in_arrears = stage(
        aged_loans(book, today)
        .where(col("arrears_amount") > 0)
        .select("state", "loan_id", "borrower_id", "arrears_amount", "days_overdue"),
        "owing",
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("arrears_amount"), desc("days_overdue"), "loan_id"
    )
    state_totals = loans_in_arrears.groupBy("state").agg(
        F.sum("arrears_amount").alias("state_arrears")
    )
    # Spark applies the rank filter map-side, so each task shuffles only its top rows per state.
    return (
        loans_in_arrears.withColumn("rank_in_state", row_number().over(rank_window))
        .where(col("rank_in_state") <= top_n)
        .join(state_totals, "state")
        .select(
            "state",
            col("rank_in_state").cast("long"),
            "loan_id",
            "borrower_id",
            "arrears_amount",
            "days_overdue",
            ratio("arrears_amount", "state_arrears").alias("share_of_state"),
        )
    )


def exposure_concentration(book: LoanBook, today: date) -> DataFrame:
    """Measure how concentrated each state's outstanding balance is in its largest borrowers."""
    exposures = stage(
        aged_loans(book, today)
        .where(col("borrower_id").isNotNull() & (col("outstanding") > 0))
        .groupBy("state", "borrower_id")
        .agg(sum_money("outstanding").alias("exposure")),
        "exposures",
    )
    ranked = scan_in_order(
        exposures,
        ["state"],
        [-col("exposure"), "borrower_id"],
        rank=position(),
        held_so_far=running_sum("exposure"),
        state_total=key_total("exposure"),
    )
    rank = col("rank")
    share = ratio("exposure", "state_total")
    reaches_half_of_total = col("held_so_far") * 2 >= col("state_total")
    return ranked.groupBy("state").agg(
        count("*").alias("borrower_count"),
        sum_money("exposure").alias("outstanding"),
        min_by("borrower_id", rank).alias("largest_borrower_id"),
        F.max(share).alias("largest_share"),
        ratio(F.sum(when(rank <= 10, col("exposure"))), F.sum("exposure")).alias(
            "top10_share"
        ),
        F.sum(share * share).alias("herfindahl_index"),
        F.min(when(reaches_half_of_total, rank)).alias("borrowers_for_half"),
    )


def monthly_collections(book: LoanBook, today: date) -> DataFrame:
    """Aggregate the amounts due and collected before today by state and month.

    Entries without a matching loan are grouped under the unknown state, so totals stay complete.
    """
    is_payment = col("is_payment")
    amount = col("amount")
    monthly_loan_totals = (
        filter_before_date(all_entries(book.schedules, book.payments), today)
        .groupBy("loan_id", month_start("day").alias("month_start"))
        .agg(
            F.sum(when(~is_payment, amount)).alias("due"),
            F.sum(when(is_payment, amount)).alias("collected"),
            F.sum(when(is_payment & (amount < 0), -amount)).alias("reversed"),
        )
    )
    loan_states = loan_master(book.borrowers, book.loans).select("loan_id", "state")
    cumulative_window = so_far(Window.partitionBy("state").orderBy("month_start"))
    shortfall = col("amount_due") - col("amount_collected")
    return (
        monthly_loan_totals.join(loan_states, "loan_id", "left")
        .groupBy(coalesce("state", lit(UNKNOWN)).alias("state"), "month_start")
        .agg(
            sum_or_zero("due").alias("amount_due"),
            sum_or_zero("collected").alias("amount_collected"),
            sum_or_zero("reversed").alias("amount_reversed"),
        )
        .withColumns(
            {
                "collection_rate": ratio("amount_collected", "amount_due"),
                "cumulative_shortfall": cast_to_total(
                    F.sum(shortfall).over(cumulative_window)
                ),
            }
        )
    )


def upcoming_instalments(
    loan_aging: DataFrame, schedules: DataFrame, today: date
) -> DataFrame:
    """Aggregate positive instalments due today or later by aged loan and ``due_month``.

    A loan's overpayment is applied to its upcoming months in chronological order.
    ``amount_prepaid`` is the portion of a month's ``amount_scheduled`` that it covers.
    """
    monthly_instalments = (
        instalment_entries(schedules)
        .where((col("day") >= today) & (col("amount") > 0))
        .groupBy("loan_id", month_start("day").alias("due_month"))
        .agg(
            count("*").alias("instalments"),
            sum_money("amount").alias("amount_scheduled"),
        )
    )
    scheduled = col("amount_scheduled")
    cumulative_window = so_far(Window.partitionBy("loan_id").orderBy("due_month"))
    prior_scheduled = (
        cast_to_total(F.sum(scheduled).over(cumulative_window)) - scheduled
    )
    remaining_credit = col("total_paid") - col("total_due") - prior_scheduled
    return loan_aging.join(monthly_instalments, "loan_id").withColumn(
        "amount_prepaid", least(clamp_non_negative(remaining_credit), scheduled)
    )


def future_cash_flows(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Aggregate upcoming instalments, net of prepayments, by month and current aging bucket."""
    loan_aging = arrears_aging(loans, schedules, payments, today)
    return (
        upcoming_instalments(loan_aging, schedules, today)
        .groupBy("due_month", "aging_bucket")
        .agg(
            count("*").alias("loan_count"),
            F.sum("instalments").alias("instalments"),
            sum_money("amount_scheduled").alias("amount_scheduled"),
            sum_money("amount_prepaid").alias("amount_prepaid"),
            sum_money(col("amount_scheduled") - col("amount_prepaid")).alias(
                "amount_expected"
            ),
        )
    )
