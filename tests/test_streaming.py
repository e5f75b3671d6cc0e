"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import json
import os
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from loanlens.filesystem import Journal
from loanlens.queries import AS_OF
from loanlens.schemas import LOAN_TABLES
from loanlens.sinks.keyed import KeyedTable
from loanlens.sinks.tables import BatchTable, PartitionedTable
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import TableReader, table_path
from loanlens.streaming import files, payments, rates
from tests import brute_force
from tests.support import (
    append_rows,
    assert_matches_definition,
    assert_same_rows,
    make_fx_response,
    collect_rows,
    read_stored_rows,
)


@pytest.fixture
def landing(tmp_path) -> Callable[[str], LandingZone]:
    return lambda name: LandingZone(
        table_path(tmp_path / "landing", name), files_per_batch=1
    )


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "target"


@pytest.fixture
def run_roughly(odd_folder, tmp_path, target, stop_at):
    """Run a job on edge-case data in three random chunks, injecting a batch failure and replay."""

    def run(job: Callable, table_names: list[str], failure: tuple):
        chunks = {}
        for name in table_names:
            rows = read_stored_rows(odd_folder, name)
            Random(3).shuffle(rows)
            chunks[name] = [rows[start::3] for start in range(3)]

        def land_chunk(index: int) -> None:
            for name in table_names:
                append_rows(tmp_path / "landing", name, chunks[name][index])

        land_chunk(0)
        job()
        land_chunk(1)
        land_chunk(2)
        with stop_at(*failure):
            job()
        job()
        # Simulate a crash between a batch's last write and its checkpoint commit.
        last_commit = max(target.glob("_checkpoints/*/commits/[0-9]"))
        for commit in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit.unlink()
        return job()

    return run


def test_file_ingest(spark, odd_folder, landing, target, run_roughly):
    summary_df = run_roughly(
        lambda: files.stream_file_ingest(spark, landing("source_files"), target),
        ["source_files"],
        failure=(BatchTable, "write_batch", 2),
    )
    landed = brute_force.read_landed_files(odd_folder)
    unique_files = {
        (file.table, file.content): file for file in landed if file.status == "loaded"
    }
    for name, df in TableReader(spark, target).book.by_name().items():
        assert_same_rows(
            df, brute_force.get_table_rows(list(unique_files.values()), name)
        )
    assert_same_rows(
        summary_df.select("table_name", "files_loaded"),
        [
            (name, sum(table == name for table, _ in unique_files))
            for name in LOAN_TABLES
        ],
    )
    rejected_df = spark.read.parquet(table_path(target, "rejected_files")).select(
        "file_id"
    )
    assert_same_rows(
        rejected_df, [(file.file_id,) for file in landed if file.status != "loaded"]
    )


def test_payment_upsert(spark, odd_folder, landing, target, run_roughly):
    current_df = run_roughly(
        lambda: payments.stream_payment_upsert(spark, landing("payment_feed"), target),
        ["payment_feed"],
        failure=(Journal, "append"),
    )
    assert_matches_definition(current_df, "stream_payment_upsert", odd_folder)
    rejected_count = spark.read.parquet(
        table_path(target, "current_payments_rejected")
    ).count()
    accepted_count = sum(row.deliveries for row in current_df.collect())
    assert rejected_count + accepted_count == len(
        read_stored_rows(odd_folder, "payment_feed")
    )


def test_loan_arrears(spark, odd_folder, landing, target, run_roughly):
    """Each run uses a different as-of date, so balances are rolled both forward and backward."""
    feed = landing("payment_feed")
    as_of_dates = (AS_OF + timedelta(weeks=n) for n in (-2, -1, 3, 0))
    balances_df = run_roughly(
        lambda: payments.stream_loan_arrears(
            spark, odd_folder, feed, target, next(as_of_dates)
        ),
        ["payment_feed"],
        failure=(KeyedTable, "merge", 2),
    )
    assert_matches_definition(balances_df, "stream_loan_arrears", odd_folder)


def test_feed_monitor(spark, odd_folder, landing, target, run_roughly):
    hourly_df = run_roughly(
        lambda: payments.stream_feed_monitor(spark, landing("payment_feed"), target),
        ["payment_feed"],
        failure=(PartitionedTable, "merge"),
    )
    assert_matches_definition(hourly_df, "stream_feed_monitor", odd_folder)


def test_rate_refresh(spark, odd_folder, landing, target, run_roughly):
    history_df = run_roughly(
        lambda: rates.stream_rate_refresh(spark, landing("fx_responses"), target),
        ["fx_responses"],
        failure=(PartitionedTable, "_publish"),
    )
    assert_matches_definition(history_df, "fx_incremental_refresh", odd_folder)


def test_fx_move_alerts(spark, odd_folder, landing, target, run_roughly):
    alerts_df = run_roughly(
        lambda: rates.stream_fx_move_alerts(spark, landing("fx_responses"), target),
        ["fx_responses"],
        failure=(PartitionedTable, "replace_partitions"),
    )
    assert_matches_definition(alerts_df, "stream_fx_move_alerts", odd_folder)


def test_payments_usd(spark, odd_folder, landing, target, run_roughly):
    feed = landing("payment_feed")
    responses = landing("fx_responses")
    converted_df = run_roughly(
        lambda: rates.stream_payments_usd(spark, feed, responses, target),
        ["payment_feed", "fx_responses"],
        failure=(Journal, "append"),
    )
    assert_matches_definition(converted_df, "stream_payments_usd", odd_folder)


def test_file_is_ingested_regardless_of_age(spark, tmp_path, target):
    responses_dir = tmp_path / "answers"
    responses_dir.mkdir()
    for expected_count, day in enumerate(["2022-06-01", "2022-06-02", "2021-01-01"], 1):
        _, fetched_at, payload = make_fx_response(0, day, NGN=400)
        (responses_dir / day).write_text(payload)
        os.utime(responses_dir / day, (0, fetched_at.timestamp()))
        history_df = rates.stream_rate_refresh(
            spark, LandingZone(str(responses_dir), "files"), target
        )
        assert history_df.count() == expected_count


def test_late_quote_retracts_alert_dated_weeks_later(spark, tmp_path, landing, target):
    def ingest_and_get_alerts(*responses: tuple) -> list[tuple]:
        append_rows(tmp_path / "landing", "fx_responses", responses)
        alerts_df = rates.stream_fx_move_alerts(spark, landing("fx_responses"), target)
        return collect_rows(alerts_df.select("previous_rate", "rate"))

    rate_jump = [
        make_fx_response(1, "2022-05-01 01:00", NGN=400),
        make_fx_response(2, "2022-06-01 01:00", NGN=412),
    ]
    assert ingest_and_get_alerts(*rate_jump) == [(400.0, 412.0)]
    assert ingest_and_get_alerts(make_fx_response(3, "2022-05-02 01:00", NGN=406)) == []


def test_late_quote_backfills_usd_amount_of_next_day_payment(
    spark, tmp_path, landing, target
):
    record = {"feed_id": 1, "received_at": "2022-06-02T01:00:00", "amount_paid": "800"}
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.json").write_text(
        json.dumps(record | {"loan_id": "L", "payment_id": "P"})
    )
    feed = LandingZone(str(tmp_path / "feed"), "files")

    def ingest_and_get_usd(quote: tuple) -> list[tuple]:
        append_rows(tmp_path / "landing", "fx_responses", [quote])
        converted_df = rates.stream_payments_usd(
            spark, feed, landing("fx_responses"), target
        )
        return collect_rows(converted_df.select("amount_usd"))

    assert ingest_and_get_usd(
        make_fx_response(1, "2022-06-01 00:59:59.999999", NGN=200)
    ) == [(None,)]
    assert ingest_and_get_usd(make_fx_response(2, "2022-06-01 01:00", NGN=400)) == [
        (2.0,)
    ]
