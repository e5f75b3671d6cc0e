"""Tests that aggregations on high-cardinality keys keep task sizes bounded."""

from datetime import date

from loanlens.operators.frames import conform
from loanlens.operators.grouping import TASK_ROWS_SETTING, sum_by_key
from loanlens.plans.interest import loan_interest_accrual
from loanlens.plans.quality import loan_book_profile
from loanlens.schemas import LOAN_PAYMENTS, LOANS
from loanlens.sources.tables import TableReader
from tests.support import assert_same_rows, make_df, get_max_partition_rows, measured

ROW_COUNT = 1_500_000
SMALL_TASK_SETTINGS = {
    TASK_ROWS_SETTING: "100000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_single_partition_payments(spark, row_count: int):
    columns = [
        "id loan_id",
        "id payment_id",
        "DATE '2021-01-01' date_paid",
        "1 amount_paid",
    ]
    return conform(spark.range(0, row_count, 1, 1).selectExpr(*columns), LOAN_PAYMENTS)


def test_sums_are_exact_for_hot_null_and_rare_keys(spark, settings):
    rare_key_rows = [(f"k{n}", 0, n) for n in range(2000)]
    hot_key_rows = [(key, n % 2, 1) for key in ("hot", None) for n in range(500)]
    df = make_df(
        spark, rare_key_rows + hot_key_rows, "key string, part long, value long"
    )
    with settings({TASK_ROWS_SETTING: "100"}):
        sums_df = sum_by_key(df, "key", "value", finer=["part"])
    assert_same_rows(
        sums_df,
        rare_key_rows + [(key, part, 250) for key in ("hot", None) for part in (0, 1)],
    )
    assert get_max_partition_rows(sums_df) <= 100


def test_accrual_partitions_are_sized_by_payment_count(spark, settings):
    terms = (date(2021, 1, 1), None, 10.0, 101, None, None, None)
    loans_df = make_df(spark, [("B", str(n), *terms) for n in range(3000)], LOANS)
    with settings(SMALL_TASK_SETTINGS | {TASK_ROWS_SETTING: "100"}):
        accrual_df = loan_interest_accrual(
            loans_df, make_single_partition_payments(spark, 3000), date(2022, 1, 1)
        )
        assert get_max_partition_rows(accrual_df) < 150
        assert_same_rows(accrual_df, [(str(n), 1, 0, 10, 100) for n in range(3000)])


def test_profile_uses_less_task_memory_than_grouping_by_id(
    spark, settings, empty_folder
):
    payments_df = make_single_partition_payments(spark, ROW_COUNT)
    book = TableReader(spark, empty_folder).book._replace(payments=payments_df)
    with measured(spark) as baseline_metrics:
        assert (
            payments_df.groupBy("payment_id").count().where("count > 1").collect() == []
        )
    with settings(SMALL_TASK_SETTINGS), measured(spark) as metrics:
        profile = {row[:2]: row[2:] for row in loan_book_profile(book).collect()}
    assert len(profile) == 22
    assert profile["loan_payments", "payment_id"] == (ROW_COUNT, 0, 0, ROW_COUNT, 1)
    assert profile["loan_payments", "date_paid"] == (ROW_COUNT, 0, 0, 1, ROW_COUNT)
    assert metrics["task_memory"] < baseline_metrics["task_memory"]
