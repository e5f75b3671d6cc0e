"""Skew-safe window functions: row numbers, running sums and lag/lead values per key.

A window sends all rows of a key to one task. That is the best plan for regular keys, so they use
it. Hot keys are range-partitioned into slices instead. Each slice is its own window partition,
and the contribution of the other slices comes from a summary with one row per slice.

    scan_in_order(rows, ["state"], ["amount"], rank=position(), cumulative=running_sum("amount"))
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanlens.functions.columns import ColumnOrName, as_column
from loanlens.operators.frames import get_shuffle_partitions
from loanlens.scratch import stage

# A key is hot if its row count exceeds both this setting and the average shuffle partition size.
HOT_KEY_ROWS_SETTING = "spark.loanlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows, and number of slices, for a key at the hot key threshold.
_TARGET_SAMPLE_ROWS = 200
_SLICES = 2


@dataclass(frozen=True)
class WindowMetric:
    """A window calculation that can be computed over a whole key or merged across its slices.

    ``within`` computes it over an ordered window. The other fields handle slices: ``summary``
    aggregates one slice, given its sort key; ``across`` derives the other slices' contribution
    from the ordered summaries; and ``combine`` merges that with the value within the slice.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def position() -> WindowMetric:
    """Compute the 1-based row number within each key. Ties get consecutive numbers."""
    return WindowMetric(
        within=lambda window: row_number().over(window).cast("long"),
        summary=lambda sort_key: count("*"),
        across=lambda counts, slices: F.sum(counts).over(preceding_frame(slices)),
        combine=_null_safe_add,
    )


def running_sum(value: ColumnOrName) -> WindowMetric:
    """Sum ``value`` up to and including the current row."""
    return WindowMetric(
        within=lambda window: F.sum(value).over(so_far(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda sums, slices: F.sum(sums).over(preceding_frame(slices)),
        combine=_null_safe_add,
    )


def key_total(value: ColumnOrName) -> WindowMetric:
    """Sum ``value`` over all rows of each key."""
    return WindowMetric(
        within=lambda window: F.sum(value).over(unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda sums, slices: F.sum(sums).over(unbounded_frame(slices)),
        combine=lambda own, carried: carried,
    )


def key_row_count() -> WindowMetric:
    """Count the rows of each key."""
    return key_total(lit(1))


def last_non_null(value: ColumnOrName) -> WindowMetric:
    """Forward-fill with the last non-null ``value`` up to and including the current row."""
    return WindowMetric(
        within=lambda window: last(value, ignorenulls=True).over(so_far(window)),
        summary=lambda sort_key: max_by(
            value, when(as_column(value).isNotNull(), sort_key)
        ),
        across=lambda values, slices: last(values, ignorenulls=True).over(
            preceding_frame(slices)
        ),
    )


def lag_value(value: ColumnOrName) -> WindowMetric:
    """Get the previous row's ``value``, which must never be null. The first row gets null."""
    return WindowMetric(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda values, slices: lag(values).over(slices),
    )


def lead_value(value: ColumnOrName) -> WindowMetric:
    """Get the next row's ``value``, which must never be null. The last row gets null."""
    return WindowMetric(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda values, slices: lead(values).over(slices),
    )


# Called as scan(rows, keys, order, **figures); adds one column per window metric.
Scan = Callable[..., DataFrame]


def window_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **figures: WindowMetric,
) -> DataFrame:
    """Add the metrics in ``figures`` using one window partition per key. For bounded-size keys."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: metric.within(window) for name, metric in figures.items()}
    )


def _range_partitioned_scan(
    slices: int,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **figures: WindowMetric,
) -> DataFrame:
    """Add the metrics in ``figures`` using ``slices`` range partitions of roughly equal size."""
    # Breaking ties by input partition lets even identical rows span slices. Staging materializes
    # each row's slice ID, so the summaries and windows stay consistent across task retries.
    sliced = stage(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(slices, *keys, *order, "_origin")
        .select(*rows.columns, spark_partition_id().alias("_slice")),
        "slices",
    )
    slice_id = struct(*keys, "_slice")
    sort_key = struct(*order)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carried = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *[metric.summary(sort_key).alias(name) for name, metric in figures.items()]
        )
        .select(
            slice_id.alias("_slice_id"),
            *[
                metric.across(col(name), cross_slice_window).alias(f"_carried_{name}")
                for name, metric in figures.items()
            ],
        )
    )
    partitioned_by_slice = sliced.repartitionById(slices, "_slice")
    partial_results = window_scan(
        partitioned_by_slice, [*keys, "_slice"], order, **figures
    )
    combined = {
        name: metric.combine(col(name), col(f"_carried_{name}")).cast(
            partial_results.schema[name].dataType
        )
        for name, metric in figures.items()
    }
    # Safe to broadcast: ranges don't overlap, so there are fewer summaries than slices + hot keys.
    return (
        partial_results.withColumn("_slice_id", slice_id)
        .join(broadcast(carried), "_slice_id")
        .withColumns(combined)
        .drop("_slice", *carried.columns)
    )


def _detect_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of slices it needs.

    Sampling only determines which plan a key uses; both plans give the same result.
    """
    num_partitions = get_shuffle_partitions(rows)
    min_rows = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _TARGET_SAMPLE_ROWS / min_rows)
    # The rollup's grand total sorts first. At most num_partitions keys can each be larger than
    # an average partition.
    top_counts = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .agg((count("*") / fraction).alias("rows"))
        .orderBy(desc("rows"), "key_hash")
        .take(num_partitions + 1)
    )
    if not top_counts:
        return {}
    threshold = max(min_rows, top_counts[0].rows / num_partitions)
    hot_keys = [key for key in top_counts[1:] if key.rows > threshold]
    return {key.key_hash: math.ceil(key.rows / threshold * _SLICES) for key in hot_keys}


def route_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, Scan], DataFrame],
    compute_hot: Callable[[DataFrame, Scan], DataFrame] | None = None,
) -> DataFrame:
    """Run ``compute(rows, scan)`` separately on regular and hot keys, and union the results.

    ``compute`` may scan several times, by ``keys`` or at a finer grain; regular keys are still
    shuffled only once. ``compute_hot`` overrides it for hot keys that need a different plan.
    ``rows`` is read to sample its keys, to process the regular keys and to stage the hot ones,
    so stage it if it is expensive to compute.
    """
    key_hash = xxhash64(*keys)
    hot_keys = _detect_hot_keys(rows, key_hash)
    if not hot_keys:
        return compute(rows.repartition(*keys), window_scan)
    is_hot = key_hash.isin(list(hot_keys))
    slices = max(
        sum(hot_keys.values()), rows.sparkSession.sparkContext.defaultParallelism
    )
    regular_df = compute(rows.where(~is_hot).repartition(*keys), window_scan)
    hot_df = (compute_hot or compute)(
        stage(rows.where(is_hot), "hot"), partial(_range_partitioned_scan, slices)
    )
    return regular_df.unionByName(hot_df)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **figures: WindowMetric,
) -> DataFrame:
    """Add the metrics in ``figures`` per key, sorted by ``order`` ascending with nulls first."""
    return route_by_key_size(
        rows, keys, lambda df, scan: scan(df, keys, order, **figures)
    )


def median_by_position(
    value: ColumnOrName, position_col: str, count_col: str
) -> Column:
    """Aggregate to the exact median, given each row's sorted position and its group's row count."""
    is_middle = (2 * col(position_col) - col(count_col)).between(0, 2)
    return avg(when(is_middle, as_column(value)))
