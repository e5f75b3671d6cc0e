"""Frequent items per group in one pass, with mergeable Misra-Gries summaries.

See Agarwal et al., "Mergeable Summaries" (2012). Each task keeps a fixed number of counters per
group, so shuffle size does not grow with the number of distinct items.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_IN_MEMORY = 500_000


def _merge_and_prune_counters(
    batches: list[pa.RecordBatch], counters: int
) -> list[pa.RecordBatch]:
    """Sum the counts by (group, item) and keep at most ``counters`` items per group.

    The largest evicted count is subtracted from every count in its group.
    """
    table = (
        pa.Table.from_batches(batches)
        .group_by(["group", "item"], use_threads=False)
        .aggregate([("rows", "sum")])
        .sort_by([("group", "ascending"), ("rows_sum", "descending")])
    )
    counts = table["rows_sum"].to_numpy()
    sizes = pc.value_counts(table["group"]).field("counts").to_numpy()
    cutoff_indices = np.minimum(np.cumsum(sizes) - sizes + counters, len(counts) - 1)
    counts = counts - np.repeat(
        np.where(sizes > counters, counts[cutoff_indices], 0), sizes
    )
    decremented = pa.table(
        [table["group"], table["item"], counts], schema=batches[0].schema
    )
    return decremented.filter(counts > 0).to_batches()


def _summarize_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, pending_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= _ROWS_IN_MEMORY:
            buffer = _merge_and_prune_counters(buffer, counters)
            pending_rows = 0
    yield from _merge_and_prune_counters(buffer, counters) if pending_rows else buffer


def frequent_items(
    df: DataFrame, group_col: str, item_col: str, share: float
) -> DataFrame:
    """Find items that make up roughly ``share`` or more of their group. Intended for few groups.

    Returns ``group_col``, ``item_col``, the exact ``group_rows`` and ``estimated_rows``. Every item
    with a frequency of at least ``share`` is reported, and none below half of that. Estimates never
    overcount, and undercount by less than ``share / 2 * group_rows``. Nulls are ignored.
    """
    max_error = share / 2
    occurrences = df.select(
        col(group_col).alias("group"),
        col(item_col).alias("item"),
        lit(1).cast("long").alias("rows"),
    ).dropna()
    totals = occurrences.groupBy("group").agg(count("*").alias("group_rows"))
    return (
        occurrences.mapInArrow(
            partial(_summarize_partition, math.ceil(1 / max_error)), occurrences.schema
        )
        .groupBy("group", "item")
        .agg(F.sum("rows").alias("estimated_rows"))
        .join(totals, "group")
        .where(col("estimated_rows") >= max_error * col("group_rows"))
        .select(
            col("group").alias(group_col),
            col("item").alias(item_col),
            "group_rows",
            "estimated_rows",
        )
    )
