"""Loan account statements for borrowers and collectors. Entries without a date are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from loanlens.functions.clock import days_between
from loanlens.functions.money import coalesce_zero
from loanlens.operators.ordered import position, running_sum, scan_in_order
from loanlens.plans.entries import all_entries, filter_before_date, balance_delta
from loanlens.plans.ledgers import LEDGER_ORDER


def loan_statement(schedules: DataFrame, payments: DataFrame, today: date) -> DataFrame:
    """Return one line per instalment or payment before today, with the running ``balance``.

    Instalments sort before payments on the same day. A negative balance means a loan is in credit.
    """
    day, *tie_breakers = LEDGER_ORDER
    lines = scan_in_order(
        filter_before_date(all_entries(schedules, payments), today).where(
            isnotnull("loan_id")
        ),
        ["loan_id"],
        [day, "is_payment", *tie_breakers],
        line_num=position(),
        balance=running_sum(balance_delta()),
    )
    return lines.select(
        "loan_id",
        "line_num",
        col("day").alias("entry_date"),
        when(col("is_payment"), "payment").otherwise("instalment").alias("entry_kind"),
        "entry_id",
        "amount",
        coalesce_zero("balance").alias("balance"),
    )


def loan_last_activity(
    schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return each loan's last payment and last instalment before today, and its next instalment."""
    is_payment = col("is_payment")
    is_past = col("day") < today

    def entry_if(condition: Column) -> Column:
        return when(condition, struct(*LEDGER_ORDER))

    agg_exprs = {
        "last_payment": F.max(entry_if(is_payment & is_past)),
        "last_instalment": F.max(entry_if(~is_payment & is_past)),
        "next_instalment": F.min(entry_if(~is_payment & ~is_past)),
    }
    suffixes = {"entry_id": "id", "day": "date", "amount": "amount"}
    return (
        all_entries(schedules, payments)
        .dropna(subset=["loan_id", "day"])
        .groupBy("loan_id")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            "loan_id",
            *[
                col(name)[field].alias(f"{name}_{suffix}")
                for name in agg_exprs
                for field, suffix in suffixes.items()
            ],
            days_between("last_payment.day", lit(today)).alias("days_since_payment"),
        )
    )
