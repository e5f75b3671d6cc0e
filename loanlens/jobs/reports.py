"""Build the loan risk report and export it as CSV. ``as_of`` defaults to the current time."""

import re
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanlens.filesystem import Location
from loanlens.functions.clock import to_utc_datetime, utc_today
from loanlens.functions.notation import normalize_place_name
from loanlens.jobs.ingest import ingest_loan_book
from loanlens.plans.quality import check_foreign_keys, check_primary_keys
from loanlens.plans.report import REPORT_SCHEMA, control_totals, loan_report
from loanlens.scratch import stage, stage_in_order
from loanlens.session import run_concurrently
from loanlens.sinks.export import export_csv, sanitize_dir_name, read_export
from loanlens.sinks.tables import store
from loanlens.sources.landing import LandingZone
from loanlens.sources.tables import LoanBook, TableReader, table_path

# Spark SQL version of the risk report, intended as a template for custom reports.
RISK_REPORT_SQL_FILE = f"file:{Path(__file__).resolve().with_name('risk_report.sql')}"

_FINAL_SEMICOLON = re.compile(r";(?=(?:\s|--[^\n]*+)*+\Z)")

# Reports written for other databases often count days as differences of Julian day numbers.
_JULIAN_DAY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION julianday(moment TIMESTAMP_NTZ) RETURNS DOUBLE
RETURN 2440587.5 + timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', moment) / 86400e6
"""


def _write_report(staged_df: DataFrame, output: str) -> DataFrame:
    """Export rows that are already materialized, so a failing query leaves the output intact."""
    export_csv(staged_df, output)
    return staged_df


def export_loan_report(
    spark: SparkSession, tables: str, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the report from ``tables``, overwrite the export at ``output`` and return its rows."""
    report_df = loan_report(TableReader(spark, tables).book, to_utc_datetime(as_of))
    return _write_report(stage(report_df, "report"), output)


def export_report_by_state(
    spark: SparkSession, tables: str, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Export the report partitioned by state and return control totals from the written files."""
    report_df = loan_report(TableReader(spark, tables).book, to_utc_datetime(as_of))
    export_df = report_df.withColumn(
        "folder_state", sanitize_dir_name(normalize_place_name("state"))
    )
    export_csv(export_df, output, folder_column="folder_state")
    return control_totals(read_export(spark, output, REPORT_SCHEMA))


def query_book(book: LoanBook, query: str, as_of: datetime) -> DataFrame:
    """Run a single Spark SQL query over the four loan tables, which it can reference by name.

    The query may use the timestamp ``:as_of``, its UTC date ``:today`` and the ``julianday``
    function. It runs as a subquery, so DDL and DML statements are rejected. No temporary views
    are left in the session.
    """
    tables = book.by_name()
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = _FINAL_SEMICOLON.sub("", query).replace("{", "{{").replace("}", "}}")
    parameters = {"as_of": to_utc_datetime(as_of), "today": utc_today(as_of)}
    spark = book.loans.sparkSession
    if "julianday" in query.lower():
        spark.sql(_JULIAN_DAY_FUNCTION)
    return spark.sql(f"WITH {ctes} SELECT * FROM ({subquery}\n)", parameters, **tables)


def export_sql_report(
    spark: SparkSession,
    query_file: str,
    tables: str,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run ``query_file`` on the loan book, then export and return the result; see ``query_book``.

    The exported files preserve the query's sort order, if any.
    """
    query = Location(spark, str(query_file)).read_text()
    result_df = query_book(
        TableReader(spark, tables).book, query, to_utc_datetime(as_of)
    )
    return _write_report(stage_in_order(result_df, "report"), output)


def store_key_findings(spark: SparkSession, tables: str) -> None:
    """Write key violations to ``broken_keys`` and ``orphans``, alongside the loan tables."""
    book = TableReader(spark, tables).book
    violations = {
        "broken_keys": check_primary_keys(book),
        "orphans": check_foreign_keys(book),
    }
    run_concurrently(
        spark,
        [
            partial(store, df, table_path(tables, name))
            for name, df in violations.items()
        ],
    )


def report_from_files(
    spark: SparkSession,
    landing: LandingZone,
    tables: str,
    output: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the landed files into ``tables``, check their keys, and export and return the report.

    Each step fully overwrites its own output, so an interrupted pipeline is safe to rerun.
    """
    ingest_loan_book(spark, landing, tables, strict)
    _, report_df = run_concurrently(
        spark,
        [
            partial(store_key_findings, spark, tables),
            partial(export_loan_report, spark, tables, output, as_of),
        ],
    )
    return report_df
