"""Ingest landed sheets, CSV files and workbooks into the four loan tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from loanlens.functions.money import sum_money
from loanlens.operators.frames import union_all
from loanlens.plans import intake
from loanlens.schemas import (
    LONG,
    DATE,
    TIMESTAMP,
    LOAN_TABLES,
    MONEY,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from loanlens.scratch import scratch_scope, stage
from loanlens.session import run_concurrently
from loanlens.sinks.tables import Table
from loanlens.sources.landing import LandingZone, read_landed_files
from loanlens.sources.tables import get_load_marker, table_path
from loanlens.sources.workbook import few_workbooks_at_once

_FILE_FIELDS = {
    "file_id": LONG,
    "landed_at": TIMESTAMP,
    "source_url": STRING,
    "target_table": STRING,
    "file_type": STRING,
    "digest": STRING,
}

# Schemas of all output tables: the loan tables, the loaded-files log and two quarantine tables.
OUTPUT_SCHEMAS = {
    **{name: table.schema for name, table in LOAN_TABLES.items()},
    "loaded_files": build_schema(**_FILE_FIELDS, data_rows=LONG),
    "rejected_files": build_schema(**_FILE_FIELDS, status=STRING),
    "rejected_rows": build_schema(
        file_id=LONG,
        target_table=STRING,
        reason=STRING,
        cell_count=LONG,
        row_key=STRING,
        bad_value=STRING,
        record_num=LONG,
        cells=STRING_ARRAY,
    ),
}


class RejectedInputError(ValueError):
    """Raised when a load in strict mode encounters an invalid file or record."""


def build_output_table(decoded_df: DataFrame, table_name: str) -> DataFrame:
    """Build one of the tables in ``OUTPUT_SCHEMAS`` from the decoded files."""
    if table_name == "loaded_files":
        return decoded_df.where(col("destination") != intake.REJECTED)
    if table_name == "rejected_files":
        return decoded_df.where(col("destination") == intake.REJECTED)
    if table_name == "rejected_rows":
        return intake.rejected_records(decoded_df)
    return intake.cast_to_stored_types(
        intake.typed_rows(decoded_df, table_name), table_name
    )


def fail_on_rejects(decoded_df: DataFrame) -> None:
    """Raise ``RejectedInputError`` for the first rejected file or record found, if any."""
    file = (
        build_output_table(decoded_df, "rejected_files")
        .select("file_id", "source_url", "status")
        .first()
    )
    if file:
        raise RejectedInputError(
            f"File {file.file_id} ({file.source_url}): {file.status}"
        )
    record = intake.rejected_records(decoded_df).first()
    if record:
        raise RejectedInputError(
            f"File {record.file_id}, record {record.record_num}: {record.reason}"
        )


def read_landed_table(
    spark: SparkSession, landing: LandingZone, table_name: str, strict: bool = False
) -> DataFrame:
    """Read one table's typed rows from the landed files, including their ``file_id``.

    With ``strict``, a rejected file or record for that table raises instead of being skipped.
    """
    decoded_df = intake.decode(read_landed_files(spark, landing), table_name)
    if strict:
        with few_workbooks_at_once(spark):
            decoded_df = stage(decoded_df, "decoded")
        fail_on_rejects(decoded_df)
    return intake.typed_rows(decoded_df, table_name).drop("landed_at")


def quarantine_rows(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Write and return the records that a load would reject, without loading the loan tables."""
    table = Table(
        spark, table_path(target, "rejected_rows"), OUTPUT_SCHEMAS["rejected_rows"]
    )
    with few_workbooks_at_once(spark):
        table.overwrite(
            intake.rejected_records(intake.decode(read_landed_files(spark, landing)))
        )
    return table.read()


@scratch_scope()
def ingest_loan_book(
    spark: SparkSession, landing: LandingZone, target: str, strict: bool = False
) -> DataFrame:
    """Overwrite the tables in ``target`` from the landed files and return a load summary.

    Missing tables are created. Rejected files and records are quarantined with a rejection reason;
    with ``strict``, they fail the load before any table is overwritten. The directory is marked as
    in progress during the write, and reads fail until a run completes. Reruns are idempotent.
    """
    tables = {
        name: Table(spark, table_path(target, name), schema)
        for name, schema in OUTPUT_SCHEMAS.items()
    }
    decoded_df = intake.stage_decoded(read_landed_files(spark, landing))
    if strict:
        fail_on_rejects(decoded_df)

    def overwrite_table(name: str) -> None:
        tables[name].overwrite(build_output_table(decoded_df, name))

    with get_load_marker(spark, target).in_progress():
        run_concurrently(spark, [partial(overwrite_table, name) for name in tables])
    return build_load_summary({name: table.read() for name, table in tables.items()})


def build_load_summary(output_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each loan table from a load's output tables."""

    def summarize_table(name: str) -> DataFrame:
        table = LOAN_TABLES[name]
        return output_dfs[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("rows_loaded"),
            count_distinct(table.key).alias("distinct_keys"),
            sum_money(table.amount or lit(None).cast(MONEY)).alias("total_amount"),
            F.max(table.date or lit(None).cast(DATE)).alias("last_date"),
        )

    audit_dfs = {
        "files_loaded": output_dfs["loaded_files"],
        "files_rejected": output_dfs["rejected_files"],
        "rows_quarantined": output_dfs["rejected_rows"],
    }
    counts_df = (
        union_all(
            df.select("target_table", lit(1).alias(name))
            for name, df in audit_dfs.items()
        )
        .groupBy(col("target_table").alias("table_name"))
        .agg(*[count(name).alias(name) for name in audit_dfs])
    )
    return (
        union_all(summarize_table(name) for name in LOAN_TABLES)
        .join(counts_df, "table_name", "left")
        .fillna(0, list(audit_dfs))
        .select(
            "table_name",
            "files_loaded",
            "files_rejected",
            "rows_loaded",
            "rows_quarantined",
            "distinct_keys",
            "total_amount",
            "last_date",
        )
    )
