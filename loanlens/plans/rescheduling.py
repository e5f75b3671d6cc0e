"""Select each loan's latest incoming schedule and compare it with the stored schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from loanlens.functions.money import sum_or_zero
from loanlens.plans.entries import instalment_entries
from loanlens.plans.intake import filter_to_latest_file, load_rows, cast_to_stored_types
from loanlens.scratch import stage
from loanlens.sources.workbook import few_workbooks_at_once


def newest_schedules(files: DataFrame) -> DataFrame:
    """Return each loan's rows from its latest workbook, with ``file_id`` and ``landed_at``."""
    schedules = cast_to_stored_types(
        load_rows(files, "payment_schedules"), "payment_schedules"
    )
    with few_workbooks_at_once(files.sparkSession):
        staged_schedules = stage(schedules.where(isnotnull("loan_id")), "delivered")
    return filter_to_latest_file(staged_schedules, "loan_id")


def _summarize_schedules(schedules: DataFrame, suffix: str) -> DataFrame:
    return (
        instalment_entries(schedules)
        .groupBy("loan_id")
        .agg(
            count("*").alias(f"instalments_{suffix}"),
            sum_or_zero("amount").alias(f"total_{suffix}"),
            F.max("day").alias(f"last_due_{suffix}"),
        )
    )


def schedule_restructurings(schedules: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the instalment count, total and last due date of stored and replacement schedules.

    A new schedule can erase arrears. ``is_concession`` flags schedules that end later or have a
    lower total, which should be reviewed before they are applied.
    """
    is_term_extended = col("last_due_after") > col("last_due_before")
    is_total_reduced = col("total_after") < col("total_before")
    return (
        _summarize_schedules(schedules, "before")
        .join(_summarize_schedules(newest_schedules(files), "after"), "loan_id")
        .withColumn(
            "is_concession", coalesce(is_term_extended | is_total_reduced, lit(False))
        )
    )
