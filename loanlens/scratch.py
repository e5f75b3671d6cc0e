"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that is written there outlives any executor, and its readers get column pruning and
true size statistics.
"""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from loanlens.filesystem import Location, WorkFolder, join_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[WorkFolder] | None] = ContextVar(
    "scratch", default=None
)


def resolve_checkpoint_dir(configured_dir: str | None, master: str) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits."""
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted on ``scratch_scope`` exit, or at shutdown if unscoped."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    root = Location(spark, resolve_checkpoint_dir(configured_dir, sc.master))
    scratch_dir = root.new_work_folder(f"loanlens-{label}")
    if (scoped_dirs := _scoped_scratch_dirs.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


def stage(rows: DataFrame, label: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialise ``rows`` as Parquet and read them back to truncate lineage.

    The output is partitioned by ``split_by``, enabling partition pruning on those columns.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_dir(spark, label), "rows")
    rows.write.parquet(path, partitionBy=list(split_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def stage_in_order(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` with ``stage``, preserving row order."""
    numbered_df = stage(rows.withColumn("_row", monotonically_increasing_id()), label)
    return numbered_df.orderBy("_row").drop("_row")
