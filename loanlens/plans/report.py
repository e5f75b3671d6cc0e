"""The loan risk report and its per-loan metrics.

The metrics reproduce the lender's existing report exactly, including its limitations: a loan with
no payments shows 0 days past due and no amount at risk. ``plans.arrears`` computes the actual
arrears, and ``plans.quality.risk_reconciliation`` compares the two.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    max_by,
    when,
)

from loanlens.functions.clock import fractional_days_since, utc_today
from loanlens.functions.money import sum_money
from loanlens.functions.notation import normalize_place_name
from loanlens.operators.joins import skew_safe_left_join, lookup_join
from loanlens.plans.entries import (
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.plans.pairing import amount_risk, paired_runs, par_days
from loanlens.schemas import (
    LONG,
    DATE,
    MONEY,
    MONEY_TOTAL,
    DOUBLE,
    STRING,
    build_schema,
)
from loanlens.sources.tables import LoanBook

REPORT_SCHEMA = build_schema(
    loan_id=STRING,
    borrower_id=STRING,
    borrower_credit_score=STRING,
    date_of_release=DATE,
    term=DOUBLE,
    loan_amount=MONEY,
    down_payment=MONEY,
    state=STRING,
    city=STRING,
    zip_code=STRING,
    payment_frequency=DOUBLE,
    maturity_date=DATE,
    last_due_date=DATE,
    last_repayment_date=DATE,
    current_days_past_due=DOUBLE,
    total_amount_expected=MONEY_TOTAL,
    total_amount_paid=MONEY_TOTAL,
    amount_at_risk=MONEY_TOTAL,
    par_days=LONG,
)


def _current_days_past_due(as_of: datetime) -> Column:
    last_paid_before_due = col("last_repayment_date") < col("last_due_date")
    return when(
        last_paid_before_due, fractional_days_since("last_due_date", as_of)
    ).otherwise(0.0)


def days_past_due(
    schedules: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each scheduled loan's last due date, last payment date and current days past due.

    Days are counted from the loan's final due date to ``as_of`` if its last payment precedes that
    date, and are 0 otherwise. The value is fractional, is negative if the due date is in the
    future, and ignores amounts.
    """
    last_due = schedules.groupBy("loan_id").agg(
        F.max("expected_payment_date").alias("last_due_date")
    )
    last_paid = payments.groupBy("loan_id").agg(
        F.max("date_paid").alias("last_repayment_date")
    )
    return last_due.join(last_paid, "loan_id", "left").withColumn(
        "current_days_past_due", _current_days_past_due(as_of)
    )


def loan_totals(schedules: DataFrame, payments: DataFrame, today: date) -> DataFrame:
    """Sum the amounts expected and paid before today for each loan with a due instalment."""

    def sum_by_loan(entries: DataFrame, alias: str) -> DataFrame:
        return (
            filter_before_date(entries, today)
            .groupBy("loan_id")
            .agg(sum_money("amount").alias(alias))
        )

    expected = sum_by_loan(instalment_entries(schedules), "total_amount_expected")
    paid = sum_by_loan(payment_entries(payments), "total_amount_paid")
    return expected.join(paid, "loan_id", "left")


def loan_metrics(
    schedules: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute all seven report metrics for each scheduled loan in one pass over each table.

    ``par_days`` is the sum of the due instalments' PAR days. ``amount_at_risk`` comes from the last
    due instalment, so it is null if no payment has the same sequence number. ``has_due`` indicates
    whether any instalment was due before today.
    """
    today = utc_today(as_of)
    is_payment = col("is_payment")
    is_due = col("is_due")
    day = col("day")
    past_amount = when(day < today, col("amount"))
    return (
        paired_runs(schedules, payments, today)
        .groupBy("loan_id")
        .agg(
            bool_or(~is_payment).alias("is_scheduled"),
            bool_or(is_due).alias("has_due"),
            F.max(when(~is_payment, day)).alias("last_due_date"),
            F.max(when(is_payment, day)).alias("last_repayment_date"),
            sum_money(when(~is_payment, past_amount)).alias("total_amount_expected"),
            sum_money(when(is_payment, past_amount)).alias("total_amount_paid"),
            max_by(amount_risk(), when(is_due, col("end"))).alias("amount_at_risk"),
            F.sum(when(is_due, par_days())).alias("par_days"),
        )
        .where("is_scheduled")
        .drop("is_scheduled")
        .withColumns(
            {
                "current_days_past_due": _current_days_past_due(as_of),
                "total_amount_paid": when(col("has_due"), col("total_amount_paid")),
            }
        )
    )


def loan_par_days(
    schedules: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the report's PAR days for each loan with a due instalment."""
    return (
        loan_metrics(schedules, payments, as_of)
        .where("has_due")
        .select("loan_id", "par_days")
    )


def loan_amount_at_risk(
    schedules: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the report's amount at risk for each loan with a due instalment."""
    metrics = loan_metrics(schedules, payments, as_of)
    return metrics.where("has_due").select("loan_id", "amount_at_risk")


def loan_report(book: LoanBook, as_of: datetime) -> DataFrame:
    """Join each loan to its borrower and metrics, and select the ``REPORT_SCHEMA`` columns.

    Nothing is deduplicated: duplicate loans or borrowers produce duplicate rows, which the key
    checks in ``plans.quality`` identify. A missing borrower or schedule leaves those columns null.
    """
    loans = lookup_join(
        book.loans, loan_metrics(book.schedules, book.payments, as_of), "loan_id"
    )
    return (
        skew_safe_left_join(loans, book.borrowers, "borrower_id", row_keys=book.loans)
        .withColumn("payment_frequency", F.round("payment_frequency", 2))
        .select(REPORT_SCHEMA.names)
    )


def control_totals(report: DataFrame) -> DataFrame:
    """Compute counts and sums per state for reconciling an exported report with its source."""
    free_text = concat_ws("", "city", "zip_code", "borrower_credit_score")
    return report.groupBy(normalize_place_name("state").alias("folder_state")).agg(
        count("*").alias("report_rows"),
        count_distinct("loan_id").alias("distinct_loans"),
        sum_money("loan_amount").alias("total_loan_amount"),
        sum_money("amount_at_risk").alias("total_amount_at_risk"),
        count_if(col("amount_at_risk").isNull()).alias("rows_without_risk"),
        F.sum(length(free_text)).alias("text_characters"),
    )
