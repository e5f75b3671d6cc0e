"""Tests that queries match their SQL definitions on the sample, edge-case and empty loan books."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from loanlens.operators.ordered import HOT_KEY_ROWS_SETTING
from loanlens.queries import streams
from loanlens.queries.catalog import all_queries, sql_definition
from tests.support import assert_matches_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_loan_book": 4,
    "stream_file_ingest": 4,
    "default_model_quality": 1,
}


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the queries of all selected tests concurrently, since one query leaves cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    tests = [test for test in request.session.items if "result_of" in test.fixturenames]
    futures = {}
    # A session's first streams must not start simultaneously, so run streams sequentially.
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        for test in tests:
            name, book = test.callspec.params["name"], test.callspec.params["book"]
            if book == "sample" and "TEST_DATA_DIR" not in os.environ:
                continue
            pool = stream_pool if hasattr(streams, name) else batch_pool
            futures[name, book] = pool.submit(
                run_query, name, request.getfixturevalue(f"{book}_folder")
            )
    return lambda name, book: futures[name, book].result()


@pytest.mark.parametrize("book", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(result_of, request, name, book):
    folder = request.getfixturevalue(f"{book}_folder")
    row_count = assert_matches_definition(result_of(name, book), name, folder)
    assert row_count > 0 or book == "empty"


@pytest.mark.parametrize("book", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_definition_handles_empty_input(result_of, name, book):
    assert result_of(name, book).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "schedule_ledger",
        "payment_ledger",
        "allocate_payments",
        "loan_statement",
        "payment_corrections",
        "exposure_concentration",
        "fx_daily_bars",
        "stream_fx_move_alerts",
        "stream_payments_usd",
    ],
)
def test_result_is_unchanged_when_hot_keys_are_split(spark, settings, odd_folder, name):
    with settings({HOT_KEY_ROWS_SETTING: "2", "spark.sql.shuffle.partitions": "40"}):
        assert_matches_definition(QUERIES[name](spark, odd_folder), name, odd_folder)
