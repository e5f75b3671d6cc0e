"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.clock import to_utc_datetime
from loanlens.jobs import (
    backtests,
    close,
    histories,
    ingest,
    payments,
    rates,
    reports,
    schedules,
    upkeep,
)
from loanlens.queries.catalog import all_queries
from loanlens.session import get_session
from loanlens.sinks.export import export_csv
from loanlens.sinks.tables import LayoutError, store
from loanlens.sources.landing import LAYOUTS, LandingZone
from loanlens.sources.tables import IncompleteLoadError
from loanlens.streaming import files as file_streams
from loanlens.streaming import payments as payment_streams
from loanlens.streaming import rates as rate_streams


def run_query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    output_format: str = "parquet",
    as_of: datetime | None = None,
) -> DataFrame | None:
    """Run a named query on a directory of tables, and write or preview the result."""
    query = all_queries()[name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    df = (
        query(spark, tables, to_utc_datetime(as_of))
        if accepts_as_of
        else query(spark, tables)
    )
    if output is None:
        return df
    return export_csv(df, output) if output_format == "csv" else store(df, output)


# Maps each command name to its job function and help text.
COMMANDS = {
    "ingest": (
        ingest.ingest_loan_book,
        "load the landed files into the four loan tables",
    ),
    "report": (reports.export_loan_report, "export the loan risk report"),
    "report-by-state": (
        reports.export_report_by_state,
        "export it with a folder per state",
    ),
    "sql-report": (
        reports.export_sql_report,
        "export what a SQL file selects from the book",
    ),
    "report-from-files": (
        reports.report_from_files,
        "load, check keys and export in one flow",
    ),
    "close-day": (
        close.close_business_day,
        "merge all that landed and publish the book whole",
    ),
    "split-feed": (
        payments.split_payment_feed,
        "split the feed into accepted and rejected",
    ),
    "upsert-payments": (payments.upsert_payments, "merge the feed into the payments"),
    "refresh-report": (
        payments.refresh_loan_report,
        "merge the feed and update a stored report",
    ),
    "replace-schedules": (
        schedules.replace_loan_schedules,
        "apply delivered schedules",
    ),
    "borrower-history": (
        histories.store_borrower_history,
        "store borrowers' dated versions",
    ),
    "monthly-positions": (
        histories.store_monthly_positions,
        "store loans' monthly positions",
    ),
    "backtest-defaults": (
        backtests.backtest_default_model,
        "back-test the default model",
    ),
    "import-rates": (rates.import_rates, "start a rate history from existing rates"),
    "refresh-rates": (
        rates.refresh_rates,
        "replace the days that have landed responses",
    ),
    "delete-rates": (rates.delete_rates_of_day, "delete one day from the rate history"),
    "current-rates": (rates.overwrite_current_rates, "store only the newest snapshot"),
    "take-in-polls": (
        rates.take_in_polls,
        "store all quotes and quarantine failed polls",
    ),
    "stream-files": (file_streams.stream_file_ingest, "append newly landed files"),
    "stream-payments": (
        payment_streams.stream_payment_upsert,
        "keep payments' newest versions",
    ),
    "stream-arrears": (
        payment_streams.stream_loan_arrears,
        "keep loans' arrears current",
    ),
    "stream-feed-monitor": (
        payment_streams.stream_feed_monitor,
        "keep the feed's hourly figures",
    ),
    "stream-rates": (
        rate_streams.stream_rate_refresh,
        "apply newly landed rate responses",
    ),
    "stream-rate-alerts": (
        rate_streams.stream_fx_move_alerts,
        "keep alerts on jumps in a rate",
    ),
    "stream-payments-usd": (
        rate_streams.stream_payments_usd,
        "value fed payments in dollars",
    ),
    "compact": (upkeep.compact_tables, "fold merged batches into their tables"),
    "query": (run_query, "run a named query"),
}

_OPTIONS = {
    "landing": {"help": "the landing area to read"},
    "feed_landing": {"help": "the landing area of the payment feed"},
    "response_landing": {"help": "the landing area of the rate responses"},
    "tables": {"help": "the folder of stored tables"},
    "target": {"help": "the folder in which the job keeps its tables"},
    "output": {"help": "the folder that the result replaces"},
    "output_format": {"choices": ("parquet", "csv"), "help": "default: parquet"},
    "query_file": {"help": "a file with one Spark SQL query"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless given; default: now",
    },
    "day": {"type": date.fromisoformat, "help": "an ISO date; default: today"},
    "month": {
        "type": date.fromisoformat,
        "help": "an ISO date in the only month to recompute",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "an ISO date, six months ago or earlier",
    },
    "currencies": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "default: the seven local ones",
    },
    "fields": {
        "nargs": 3,
        "metavar": ("CURRENCY", "USD_PER_UNIT", "UNITS_PER_USD"),
        "help": "what the provider calls a quote's three fields",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on input that would be quarantined",
    },
}

_HANDLED_ERRORS = (
    ingest.RejectedInputError,
    rates.FailedPollError,
    IncompleteLoadError,
    LayoutError,
    FileExistsError,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=None if is_required else parameter.default,
            **_OPTIONS[parameter.name],
        )
    if any(
        parameter.annotation is LandingZone for parameter in _get_job_parameters(job)
    ):
        parser.add_argument(
            "--layout",
            choices=LAYOUTS,
            default="table",
            help="whether a landing area is a Parquet table (default) or a folder of deliveries",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="for streams; default: all at once"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlens",
        description="Loan-portfolio and exchange-rate analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, help_text) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=help_text, description=description), job
        )
    subparsers.add_parser("list", help="list the named queries")
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace):
    value = getattr(args, parameter.name)
    if parameter.annotation is LandingZone:
        return LandingZone(value, args.layout, args.files_per_batch)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows if it returns a DataFrame."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    job_args = [
        _resolve_argument(parameter, args) for parameter in _get_job_parameters(job)
    ]
    try:
        result = job(get_session(f"loanlens {args.command}"), *job_args)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"loanlens {args.command}: {error}") from None
    if isinstance(result, DataFrame):
        result.show()
