"""Tests for the command-line interface."""

import pytest

from loanlens import cli
from loanlens.plans.report import REPORT_SCHEMA
from loanlens.queries.catalog import all_queries
from loanlens.sinks.export import read_export
from loanlens.sources.tables import TableReader, table_path
from tests.support import assert_matches_definition, run_sql_definition


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda app_name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(run, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: loanlens {command}" in capsys.readouterr().out


def test_list_prints_all_query_names(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_report_accepts_as_of_with_timezone_offset(spark, run, sample_folder, tmp_path):
    run(
        "report",
        "--tables",
        sample_folder,
        "--output",
        tmp_path,
        "--as-of",
        "2022-06-16T01:00+13",
    )
    assert_matches_definition(
        read_export(spark, tmp_path, REPORT_SCHEMA), "loan_report", sample_folder
    )


def test_report_as_of_defaults_to_now(spark, run, odd_folder, tmp_path):
    run("report", "--tables", odd_folder, "--output", tmp_path)
    assert (
        read_export(spark, tmp_path, REPORT_SCHEMA)
        .where("current_days_past_due < 0")
        .isEmpty()
    )


def test_named_query_writes_result_to_parquet(spark, run, odd_folder, tmp_path):
    options = ["--tables", odd_folder, "--output", tmp_path, "--as-of", "2022-06-15"]
    run("query", "--name", "arrears_aging", *options)
    assert_matches_definition(
        spark.read.parquet(str(tmp_path)), "arrears_aging", odd_folder
    )


def test_stream_writes_table_under_target_folder(spark, run, odd_folder, tmp_path):
    run(
        "stream-rates",
        "--landing",
        table_path(odd_folder, "fx_responses"),
        "--target",
        tmp_path,
    )
    expected = run_sql_definition("fx_incremental_refresh", odd_folder)
    assert TableReader(spark, tmp_path).rates.count() == expected.num_rows


def test_strict_ingest_exits_with_rejection_reason(run, odd_folder, tmp_path):
    landing_path = table_path(odd_folder, "source_files")
    with pytest.raises(SystemExit, match=r"loanlens ingest: File \d+"):
        run("ingest", "--landing", landing_path, "--target", tmp_path, "--strict")
