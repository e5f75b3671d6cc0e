"""Run a streaming query over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlens.filesystem import join_path
from loanlens.scratch import scratch_scope


def process_available_batches(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    target: str,
    checkpoint_name: str,
    output_mode: str = "append",
) -> None:
    """Pass each unprocessed micro-batch to ``handle_batch``, then stop. Batch errors propagate.

    After an interruption, the last batch may be replayed with the same rows and batch id. The
    checkpoint is stored under ``target`` because batch ids are only meaningful to the tables there.
    """
    (
        stream_df.writeStream.foreachBatch(scratch_scope()(handle_batch))
        .outputMode(output_mode)
        .option(
            "checkpointLocation", join_path(target, "_checkpoints", checkpoint_name)
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
