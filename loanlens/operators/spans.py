"""Interval matching between two sequences without a range join.

Instalments and payments each form contiguous spans on a shared axis: row number when matched by
position, cumulative amount when matched by amount. Splitting the axis at every span boundary gives
segments that fall within one span of each sequence. This takes one sort and does not increase the
row count, whereas a range join would compare all pairs within a key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from loanlens.operators.frames import partition_by
from loanlens.operators.ordered import Scan, lead_value, last_non_null, window_scan

_NUMBERS_PER_CHUNK = 1_000


def overlay_spans(
    spans: DataFrame, key: str, left_col: str, right_col: str, scan: Scan = window_scan
) -> DataFrame:
    """Split two span sequences into non-overlapping segments, one ending at each span's end.

    Each row of ``spans`` has an ``end`` and describes its span in either ``left_col`` or
    ``right_col``, the other being null. Within a key, each sequence starts at 0 and has no gaps.
    Every row is returned with its segment's ``start`` and the span of each sequence that covers
    the segment, or null where that sequence is exhausted. If two spans share an end, one of
    their segments is empty: its ``start`` equals its ``end``.
    """
    segments = scan(
        spans,
        [key],
        [-col("end")],
        start=lead_value("end"),
        **{left_col: last_non_null(left_col), right_col: last_non_null(right_col)},
    )
    return segments.withColumn("start", coalesce("start", lit(0)))


def explode_ranges(segments: DataFrame, key: str, output_col: str) -> DataFrame:
    """Explode each non-empty segment into one row per integer in ``(start, end]``.

    Segments are chunked and repartitioned first, so a long one is not exploded by a single task.
    """
    chunk_starts = sequence(col("start") + 1, "end", lit(_NUMBERS_PER_CHUNK))
    chunk_end = least(col("_chunk_start") + (_NUMBERS_PER_CHUNK - 1), "end")
    return (
        segments.withColumn("_chunk_start", explode(chunk_starts))
        .transform(partition_by, key, "_chunk_start")
        .withColumn(output_col, explode(sequence("_chunk_start", chunk_end)))
        .drop("_chunk_start")
    )
