"""Aggregation on high-cardinality keys, where there are nearly as many groups as rows.

With a plain ``groupBy``, map-side aggregation holds every group of an input split, which saves
little and grows with the split. Here the input is first repartitioned according to its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from loanlens.operators.frames import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.loanlens.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected number of sampled rows per task's worth of input.
_TARGET_SAMPLE_ROWS = 200


def get_rows_per_task(df: DataFrame) -> int:
    """Return the configured target number of rows per task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(df: DataFrame, key: str, row_count: float) -> DataFrame:
    """Repartition about ``row_count`` rows by ``key``, averaging at most ``get_rows_per_task``."""
    num_partitions = math.ceil(row_count / get_rows_per_task(df))
    if num_partitions <= 1:
        return df.repartition(key)
    return df.repartition(max(num_partitions, get_shuffle_partitions(df)), key)


def sum_by_key(
    df: DataFrame, key: str, value_col: str, finer: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value_col`` by ``key`` and the ``finer`` columns, partitioning the result by ``key``.

    Hot keys, which would each fill a task, are pre-aggregated before repartitioning. ``df`` is read
    up to three times: for a sample that only affects the plan, and once each for hot and other keys.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(key, *finer).agg(F.sum(value_col).alias(value_col))

    df, key_hash, rows_per_task = (
        df.select(key, *finer, value_col),
        xxhash64(key),
        get_rows_per_task(df),
    )
    fraction = min(1.0, _TARGET_SAMPLE_ROWS / rows_per_task)
    estimated_counts = dict(
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .agg((count("*") / fraction).alias("rows"))
        .where(col("rows") > rows_per_task)
        .collect()
    )
    row_count = estimated_counts.pop(None, 0)
    if estimated_counts:
        is_hot = key_hash.isin(list(estimated_counts))
        df = df.where(~is_hot).unionByName(aggregate(df.where(is_hot)))
    return aggregate(repartition_by_row_count(df, key, row_count))
