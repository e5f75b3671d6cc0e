"""Effective yield and interest accrual per loan.

Both collect a loan's cash flows into an array. Amounts are pre-aggregated by day, so the array
size is bounded by the number of calendar days, regardless of the loan's row count.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from loanlens.functions.clock import DAYS_PER_YEAR
from loanlens.functions.columns import bind_once
from loanlens.functions.discounting import annual_factor
from loanlens.functions.money import (
    cast_to_total,
    clamp_non_negative,
    coalesce_zero,
    sum_money,
    sum_or_zero,
)
from loanlens.operators.grouping import sum_by_key
from loanlens.plans.entries import (
    filter_before_date,
    instalment_entries,
    payment_entries,
)
from loanlens.plans.master import deduplicate_loans


def loan_effective_yield(loans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute the annual factor (1 + IRR) that discounts each loan's instalments to its principal.

    The cash flows are the positive instalments due after the release date. The factor is null if
    there are no cash flows, there is no positive ``loan_amount``, or it is outside the search range.
    """
    daily_instalments = (
        instalment_entries(schedules)
        .where(col("amount") > 0)
        .groupBy("loan_id", "day")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    is_cash_flow = col("day") > col("date_of_release")
    cash_flow = struct(
        (datediff("day", "date_of_release") / DAYS_PER_YEAR).alias("years"),
        col("amount").cast("double").alias("amount"),
    )
    return (
        deduplicate_loans(loans)
        .join(daily_instalments, "loan_id", "left")
        .groupBy("loan_id", "loan_amount")
        .agg(
            F.sum(when(is_cash_flow, col("rows")).otherwise(0)).alias("instalments"),
            sum_or_zero(when(is_cash_flow, col("amount"))).alias("total_scheduled"),
            collect_list(when(is_cash_flow, cash_flow)).alias("flows"),
        )
        .select(
            "loan_id",
            "instalments",
            "total_scheduled",
            annual_factor("flows", col("loan_amount").cast("double")).alias(
                "annual_factor"
            ),
        )
    )


def _simple_interest(principal: Column, percent: Column, days: Column) -> Column:
    """Compute simple interest, rounded half-up to cents.

    Spark would round the quotient to six decimal places before it is rounded to cents. To avoid
    double rounding, the numerator is adjusted first so that the division yields exact cents.
    """
    numerator = (
        clamp_non_negative(principal) * percent * days + Decimal(DAYS_PER_YEAR) / 2
    )
    return cast_to_total(
        (numerator - numerator % DAYS_PER_YEAR) / (100 * DAYS_PER_YEAR)
    )


def _account_struct(
    day: Column, principal: Column, interest_owed: Column, interest_paid: Column
) -> Column:
    return struct(
        day.alias("day"),
        cast_to_total(principal).alias("principal_left"),
        cast_to_total(interest_owed).alias("interest_owed"),
        cast_to_total(interest_paid).alias("interest_paid"),
    )


def _accrue_interest(account: Column, day: Column) -> Column:
    interest = _simple_interest(
        account.principal_left, col("percent"), datediff(day, account.day)
    )
    return _account_struct(
        day,
        account.principal_left,
        account.interest_owed + interest,
        account.interest_paid,
    )


def _apply_payment(account: Column, amount: Column) -> Column:
    interest_portion = least(clamp_non_negative(amount), account.interest_owed)
    return _account_struct(
        account.day,
        account.principal_left - (amount - interest_portion),
        account.interest_owed - interest_portion,
        account.interest_paid + interest_portion,
    )


def _accrue_and_pay(account: Column, payment: Column) -> Column:
    return bind_once(
        _accrue_interest(account, payment.day),
        lambda accrued: _apply_payment(accrued, payment.amount),
    )


def loan_interest_accrual(
    loans: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Allocate each loan's payments to interest and principal and return the outstanding balances.

    Simple interest accrues on the principal between payment dates and then up to today. Each
    day's payments are applied to interest first; a net reversal only increases the principal.
    Payments before the release date are treated as made on that date. Only loans released before
    today, with a positive amount and a rate from 0 to 100 percent, are included.
    """
    eligible_loans = deduplicate_loans(loans).where(
        (col("date_of_release") < today)
        & (col("loan_amount") > 0)
        & col("interest_rate").between(0, 100)
    )
    valid_payments = filter_before_date(payment_entries(payments), today).dropna(
        subset=["loan_id", "amount"]
    )
    daily_payments = sum_by_key(valid_payments, "loan_id", "amount", finer=["day"])
    loan_columns = ["loan_id", "date_of_release", "loan_amount", "percent"]
    payment = when(isnotnull("amount"), struct("day", "amount"))
    opening_account = _account_struct(
        col("date_of_release"), col("loan_amount"), lit(0), lit(0)
    )
    closing_account = aggregate(
        "payments",
        opening_account,
        _accrue_and_pay,
        lambda account: _accrue_interest(account, lit(today)),
    )
    return (
        eligible_loans.withColumn(
            "percent", col("interest_rate").try_cast("decimal(5,2)")
        )
        .join(daily_payments, "loan_id", "left")
        .groupBy(*loan_columns, greatest("day", "date_of_release").alias("day"))
        .agg(sum_money("amount").alias("amount"))
        .groupBy(loan_columns)
        .agg(
            coalesce_zero(F.sum("amount")).alias("total_paid"),
            sort_array(collect_list(payment)).alias("payments"),
        )
        .withColumn("account", closing_account)
        .select(
            "loan_id",
            "total_paid",
            "account.interest_paid",
            "account.interest_owed",
            "account.principal_left",
        )
    )
