"""Incrementally ingest landed files into the loan tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanlens.jobs.ingest import OUTPUT_SCHEMAS, build_load_summary, build_output_table
from loanlens.plans.intake import LOADED, decode, stage_decoded
from loanlens.scratch import scratch_scope, stage
from loanlens.session import run_concurrently
from loanlens.sinks.tables import INITIAL_BATCH_ID, BatchTable
from loanlens.sources.landing import LandingZone, read_landed_files, find_skipped_files
from loanlens.sources.tables import require_finished_load, table_path
from loanlens.streaming.runner import process_available_batches

# Reserved batch ID in the quarantine table for files that the streaming reader skips.
_SKIPPED_FILES_BATCH_ID = INITIAL_BATCH_ID - 1


def _deduplicate_files(
    decoded: DataFrame, already_loaded: DataFrame, already_rejected: DataFrame
) -> DataFrame:
    """Keep newly rejected files and the lowest file ID for each new (table, digest) pair."""
    content_key = ["target_table", "digest"]
    is_loaded = col("status") == LOADED
    unique_files = (
        decoded.where(is_loaded)
        .groupBy(content_key)
        .agg(F.min("file_id").alias("file_id"))
        .join(already_loaded.select(content_key), content_key, "left_anti")
    )
    delivery_key = ["file_id", "landed_at"]
    newly_rejected = decoded.where(~is_loaded).join(
        already_rejected, delivery_key, "left_anti"
    )
    new_file_ids = unique_files.select("file_id").unionByName(
        newly_rejected.select("file_id")
    )
    return decoded.join(stage(new_file_ids, "files"), "file_id", "left_semi")


def _append_files(
    tables: Mapping[str, BatchTable], files: DataFrame, batch_id: int
) -> None:
    decoded = stage_decoded(files)
    logs = [
        tables[name].read(before_batch=batch_id)
        for name in ("loaded_files", "rejected_files")
    ]
    new_files = _deduplicate_files(decoded, *logs)

    def append_to_table(name: str) -> None:
        tables[name].write_batch(build_output_table(new_files, name), batch_id)

    run_concurrently(
        files.sparkSession, [partial(append_to_table, name) for name in tables]
    )


@scratch_scope()
def _quarantine_skipped_files(quarantine: BatchTable, landing: LandingZone) -> None:
    rejected = quarantine.read_numbered().where(col("batch") != _SKIPPED_FILES_BATCH_ID)
    skipped = find_skipped_files(quarantine.spark, landing).join(
        rejected, "file_id", "left_anti"
    )
    quarantine.write_batch(stage(decode(skipped), "unlisted"), _SKIPPED_FILES_BATCH_ID)


def stream_file_ingest(
    spark: SparkSession, landing: LandingZone, target: str
) -> DataFrame:
    """Append newly landed files to the tables in ``target`` and return the load summary.

    Files are deduplicated by content per table, however often or late they are resent. Rejected
    files and records are quarantined as in the batch load, and the stream can append to tables
    created by that load.
    """
    require_finished_load(spark, target)
    tables = {
        name: BatchTable(spark, table_path(target, name), schema).open()
        for name, schema in OUTPUT_SCHEMAS.items()
    }
    files = read_landed_files(spark, landing, streaming=True)
    process_available_batches(
        files, partial(_append_files, tables), target, "file_ingest"
    )
    if landing.layout == "files":
        _quarantine_skipped_files(tables["rejected_files"], landing)
    return build_load_summary({name: table.read() for name, table in tables.items()})
