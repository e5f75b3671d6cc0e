"""Data quality checks for the loan book. They report issues without modifying the data."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count_distinct,
    greatest,
    grouping,
    inline,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from loanlens.functions.clock import utc_today
from loanlens.functions.money import cast_to_total, sum_money, to_cents
from loanlens.functions.notation import is_blank
from loanlens.operators.frames import union_all
from loanlens.operators.grouping import sum_by_key, get_rows_per_task
from loanlens.operators.joins import lookup_join
from loanlens.plans.arrears import arrears_timeline, loan_arrears
from loanlens.plans.entries import all_entries, balance_delta, payment_entries
from loanlens.plans.master import deduplicate_loans
from loanlens.plans.report import loan_metrics
from loanlens.schemas import LOAN_TABLES, STRING, LoanTable
from loanlens.scratch import stage
from loanlens.session import run_concurrently
from loanlens.sources.tables import LoanBook

# Maps each child table to its parent. The foreign key has the same name as the parent's key.
PARENT_TABLES = {
    "loans": "borrowers",
    "payment_schedules": "loans",
    "loan_payments": "loans",
}


def _find_duplicate_keys(table: LoanTable, rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(
            lit(table.name).alias("table_name"), col(table.key).alias("key_value")
        )
        .agg(F.count("*").alias("row_count"))
        .where((col("row_count") > 1) | isnull("key_value"))
    )


def _add_distinct_row_count(
    table: LoanTable, rows: DataFrame, invalid_keys: DataFrame
) -> DataFrame:
    table_keys = invalid_keys.where(col("table_name") == table.name)
    return (
        rows.join(table_keys, col(table.key).eqNullSafe(col("key_value")))
        .distinct()
        .groupBy(invalid_keys.columns)
        .agg(F.count("*").alias("distinct_rows"))
    )


def check_primary_keys(book: LoanBook) -> DataFrame:
    """Find duplicate and null primary keys in each table.

    One distinct row indicates exact duplicates; more than one indicates conflicting records. Full
    rows are compared only for these keys.
    """
    tables = [(LOAN_TABLES[name], df) for name, df in book.by_name().items()]
    invalid_keys = stage(
        union_all(_find_duplicate_keys(*table) for table in tables), "keys"
    )
    return union_all(_add_distinct_row_count(*table, invalid_keys) for table in tables)


def _find_orphan_keys(
    child: LoanTable, rows: DataFrame, key: str, parents: DataFrame
) -> DataFrame:
    # An anti join could be pushed below the aggregation, which would shuffle a hot key's rows.
    parent_keys = parents.select(key, lit(True).alias("has_parent")).distinct()
    return (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("orphan_rows"),
            sum_money(to_cents(child.amount)).alias("orphan_amount"),
        )
        .join(parent_keys, key, "left")
        .where(isnull("has_parent"))
        .select(
            lit(child.name).alias("child_table"),
            col(key).alias("missing_key"),
            "orphan_rows",
            "orphan_amount",
        )
    )


def check_foreign_keys(book: LoanBook) -> DataFrame:
    """Find orphan borrower and loan ids, with the row count and total amount for each."""
    tables = book.by_name()
    return union_all(
        _find_orphan_keys(
            LOAN_TABLES[child], tables[child], LOAN_TABLES[parent].key, tables[parent]
        )
        for child, parent in PARENT_TABLES.items()
    )


def _suggest_key_repairs(
    child: LoanTable, rows: DataFrame, key: str, parents: DataFrame
) -> DataFrame:
    def normalize_key(name: str) -> Column:
        return lower(trim(name)).alias("spelling")

    candidates = parents.groupBy(normalize_key(key)).agg(
        count_distinct(key).alias("candidates"), F.min(key).alias("candidate")
    )
    orphans = _find_orphan_keys(child, rows, key, parents)
    return lookup_join(
        orphans.select("*", normalize_key("missing_key")), candidates, "spelling"
    ).select(
        *orphans.columns,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_key"),
    )


def orphan_key_repairs(book: LoanBook) -> DataFrame:
    """Extend ``check_foreign_keys`` with parent ids that match after trimming and lowercasing.

    An id is suggested only if there is exactly one match.
    """
    tables = book.by_name()
    return union_all(
        _suggest_key_repairs(
            LOAN_TABLES[child], tables[child], LOAN_TABLES[parent].key, tables[parent]
        )
        for child, parent in PARENT_TABLES.items()
    )


def _profile_from_frequencies(
    table: LoanTable, columns: list[str], frequencies: DataFrame
) -> DataFrame:
    """Profile the given columns from a frequency table whose ``rows`` column counts each value."""

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows")).otherwise(0)

    def profile_column(name: str) -> Column:
        has_value = col(name).isNotNull()
        is_string = table.schema[name].dataType == STRING
        row_count = F.sum(row_count_if(col("of_another_column") == 0))
        counts = {
            "row_count": row_count,
            "null_count": row_count - F.sum(row_count_if(has_value)),
            "blank_count": F.sum(
                row_count_if(has_value & (is_blank(name) if is_string else False))
            ),
            "distinct_count": F.count(name),
            "top_count": F.max(row_count_if(has_value)),
        }
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            *[coalesce(count, lit(0)).alias(label) for label, count in counts.items()],
        )

    profiles = array(*[profile_column(name) for name in columns])
    return frequencies.agg(profiles.alias("columns")).select(inline("columns"))


def _find_high_cardinality_columns(rows: DataFrame, columns: list[str]) -> list[str]:
    """Return columns whose estimated cardinality exceeds their share of the per-task row limit."""
    if rows.count() <= get_rows_per_task(rows):
        return []
    estimates = rows.agg(
        *[approx_count_distinct(name, 0.2) for name in columns]
    ).first()
    return [
        name
        for name, estimate in zip(columns, estimates)
        if estimate > get_rows_per_task(rows) / len(columns)
    ]


def _profile_table(table: LoanTable, rows: DataFrame) -> DataFrame:
    """Profile each high-cardinality column in size-bounded tasks, and the rest in one scan."""
    high_cardinality_columns = _find_high_cardinality_columns(rows, table.schema.names)
    profiles = []
    for name in high_cardinality_columns:
        frequencies = sum_by_key(rows.withColumn("rows", lit(1)), name, "rows")
        frequencies = frequencies.withColumn("of_another_column", lit(0))
        profiles.append(_profile_from_frequencies(table, [name], frequencies))
    if columns := [
        name for name in table.schema.names if name not in high_cardinality_columns
    ]:
        frequencies = rows.groupingSets([[name] for name in columns], *columns).agg(
            F.count("*").alias("rows"), grouping(columns[0]).alias("of_another_column")
        )
        profiles.append(_profile_from_frequencies(table, columns, frequencies))
    return union_all(profiles)


def loan_book_profile(book: LoanBook) -> DataFrame:
    """Return each column's row, null, blank and distinct counts and its top value's frequency."""
    tasks = [
        partial(_profile_table, LOAN_TABLES[name], df)
        for name, df in book.by_name().items()
    ]
    return union_all(run_concurrently(book.loans.sparkSession, tasks))


def loan_consistency_audit(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Find inconsistencies between each loan's dates, schedule and payments."""
    daily_totals = (
        all_entries(schedules, payments)
        .groupBy("loan_id", "is_payment", "day")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    is_payment = col("is_payment")
    day = col("day")
    release = col("date_of_release")
    maturity = col("maturity_date")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")))

    total_scheduled = F.sum(when(~is_payment, col("amount")))
    checks = {
        "maturity_before_release": maturity < release,
        "no_schedule": count_rows_where(~is_payment).isNull(),
        "schedule_below_principal": total_scheduled < col("loan_amount"),
        "due_outside_term": count_rows_where(
            ~is_payment & ((day < release) | (day > maturity))
        ),
        "paid_before_release": count_rows_where(is_payment & (day < release)),
        "future_payment": count_rows_where(is_payment & (day > today)),
    }
    return (
        deduplicate_loans(loans)
        .join(daily_totals, "loan_id", "left")
        .groupBy("loan_id", release, maturity, "loan_amount")
        .agg(*[check.cast("long").alias(name) for name, check in checks.items()])
        .unpivot("loan_id", list(checks), "finding", "offending_rows")
        .where(col("offending_rows") > 0)
    )


def duplicate_payment_suspects(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Find payments with the same loan, date and amount but different ids.

    A legitimate lump sum can also be posted this way. ``loan_overpaid`` flags the more likely
    duplicates: those on loans whose payments exceed the total scheduled amount.
    """
    suspected_duplicates = (
        payment_entries(payments)
        .where(
            col("loan_id").isNotNull() & col("day").isNotNull() & (col("amount") > 0)
        )
        .groupBy(
            "loan_id", col("day").alias("date_paid"), col("amount").alias("amount_paid")
        )
        .agg(
            count_distinct("entry_id").alias("payment_ids"),
            F.min("entry_id").alias("first_payment_id"),
            F.count("*").alias("payment_rows"),
        )
        .where(col("payment_ids") > 1)
        .withColumn(
            "suspect_amount",
            cast_to_total(col("amount_paid") * (col("payment_ids") - 1)),
        )
    )
    overpaid_flags = (
        all_entries(schedules, payments)
        .groupBy("loan_id")
        .agg((F.sum(balance_delta()) < 0).alias("loan_overpaid"))
    )
    return lookup_join(suspected_duplicates, overpaid_flags, "loan_id")


def risk_reconciliation(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile the reported amount at risk and PAR days with each loan's actual arrears.

    The verdict is ``hidden`` when the reported amount is null for a loan that is in arrears.
    """
    actual = col("arrears_amount")
    reported = greatest("amount_at_risk", lit(0))
    verdict = (
        when(reported == actual, "agrees")
        .when(isnull("amount_at_risk"), "hidden")
        .when(reported < actual, "understated")
        .otherwise("overstated")
    )
    return (
        loan_arrears(loans, arrears_timeline(schedules, payments, utc_today(as_of)))
        .join(loan_metrics(schedules, payments, as_of), "loan_id", "left")
        .select(
            "loan_id",
            "amount_at_risk",
            "arrears_amount",
            cast_to_total(actual - col("amount_at_risk")).alias("amount_gap"),
            "par_days",
            "arrears_days",
            (col("arrears_days") - col("par_days")).alias("days_gap"),
            verdict.alias("verdict"),
        )
    )
