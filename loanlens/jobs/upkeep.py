"""Maintenance for the tables written by merge and streaming jobs."""

from pyspark.sql import SparkSession

from loanlens.filesystem import Location
from loanlens.sinks.keyed import KeyedTable


def compact_tables(spark: SparkSession, target: str) -> None:
    """Compact the merged batches of every keyed table in ``target`` into its base files.

    This speeds up reads and lets any Parquet reader see the current rows. Do not run it while
    another job is writing to ``target``.
    """
    target_dir = Location(spark, str(target))
    for name in target_dir.child_names():
        if table := KeyedTable.at(spark, (target_dir / name).path):
            table.open().compact()
