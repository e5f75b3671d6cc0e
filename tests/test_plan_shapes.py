"""Tests that the physical plans scale to a large, skewed loan book."""

import re
from datetime import date
from decimal import Decimal

import pytest

from loanlens.filesystem import Location
from loanlens.jobs.reports import RISK_REPORT_SQL_FILE, query_book
from loanlens.operators.joins import semi_join
from loanlens.plans import aging, ledgers, master, report
from loanlens.queries import AS_OF, reporting, summaries
from loanlens.sources.tables import LoanBook, TableReader
from tests.support import (
    append_rows,
    get_final_plan,
    get_max_partition_rows,
    write_tables,
)

VERBOSE_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}

# Scale the adaptive query execution (AQE) thresholds down to the size of the test tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "6",
}


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory) -> str:
    """Write a loan book in which a hot borrower or loan key has a third of each table's rows."""
    folder = tmp_path_factory.mktemp("skewed")
    for part in range(6):
        numbers = range(part * 3_000, (part + 1) * 3_000)
        ids = [
            ("hot" if number % 3 == 0 else f"k{number}", number) for number in numbers
        ]
        entries = [
            (key, f"e{n}", date(2022, 1, 1 + n % 4), Decimal(n)) for key, n in ids
        ]
        loans = [
            (
                "fleet" if n % 3 == 1 else f"k{n}",
                key,
                *[None] * 3,
                Decimal(n),
                *[None] * 3,
            )
            for key, n in ids
        ]
        append_rows(
            folder, "borrowers", [(key, "state", f"city {n}", "", "") for key, n in ids]
        )
        append_rows(folder, "loans", loans)
        append_rows(folder, "payment_schedules", entries)
        append_rows(folder, "loan_payments", entries)
    return write_tables(folder, {})


def report_in_sql(book: LoanBook, as_of):
    query = Location(book.loans.sparkSession, RISK_REPORT_SQL_FILE).read_text()
    return query_book(book, query, as_of)


@pytest.mark.parametrize("build_report", [report.loan_report, report_in_sql])
def test_report_scans_each_large_table_once_without_python_udfs(
    spark, settings, sample_folder, build_report
):
    with settings(VERBOSE_PLAN_SETTINGS):
        plan = get_final_plan(
            build_report(TableReader(spark, sample_folder).book, AS_OF)
        )
    assert (
        plan.count("loan_payments.parquet")
        == plan.count("payment_schedules.parquet")
        == 1
    )
    assert not re.search("payment_id|schedule_id", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("build_report", [report.loan_report, report_in_sql])
def test_report_uses_skew_joins_for_hot_keys(
    spark, settings, skewed_folder, build_report
):
    with settings(LARGE_DATA_SETTINGS):
        plan = get_final_plan(
            build_report(TableReader(spark, skewed_folder).book, AS_OF)
        )
    assert plan.count("skew=true") == 2
    assert plan.count("AQEShuffleRead skewed") == 3


def test_loan_master_uses_skew_join_for_hot_borrower(spark, settings, skewed_folder):
    tables = TableReader(spark, skewed_folder)
    with settings(LARGE_DATA_SETTINGS):
        assert "skew=true" in get_final_plan(
            master.loan_master(tables.borrowers, tables.loans)
        )


def test_semi_join_handles_skew_between_aggregations_on_join_key(
    spark, settings, skewed_folder
):
    tables = TableReader(spark, skewed_folder)
    loan_ids_df = tables.loans.select("loan_id").distinct()
    with settings(LARGE_DATA_SETTINGS):
        joined_df = tables.payments.join(loan_ids_df, "loan_id")
        semi_joined_df = semi_join(tables.payments, loan_ids_df, "loan_id")
        assert "skew=true" not in get_final_plan(
            joined_df.groupBy("loan_id").sum("amount_paid")
        )
        assert "skew=true" in get_final_plan(
            semi_joined_df.groupBy("loan_id").sum("amount_paid")
        )


def test_hot_loan_instalments_are_exploded_across_partitions(spark, skewed_folder):
    assert (
        get_max_partition_rows(reporting.instalment_risk(spark, skewed_folder))
        < 18_000 / 3
    )


def test_date_filters_are_pushed_down(spark, settings, sample_folder):
    with settings(VERBOSE_PLAN_SETTINGS):
        plan = get_final_plan(reporting.loan_totals(spark, sample_folder))
    assert "LessThan(expected_payment_date,2022-06-15)" in plan
    assert "LessThan(date_paid,2022-06-15)" in plan


def test_ledger_without_hot_loans_shuffles_once(spark, sample_folder):
    plan = get_final_plan(
        ledgers.payment_ledger(TableReader(spark, sample_folder).payments)
    )
    assert plan.count("Exchange") == 1


def test_monthly_snapshots_are_never_shuffled(spark, sample_folder):
    plan = get_final_plan(
        aging.book_history(TableReader(spark, sample_folder).book, AS_OF.date())
    )
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_top_arrears_applies_group_limit_before_shuffle(spark, settings, sample_folder):
    with settings(LARGE_DATA_SETTINGS):
        plan = get_final_plan(summaries.top_arrears_by_state(spark, sample_folder))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
