"""Helpers for writing streams to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vitalake.sources.warehouse import STREAMS, Warehouse


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build an unstarted writer that passes each micro-batch and its commit label to ``process_batch``.

    The checkpoint is stored in the warehouse under ``name``. After a failure Spark replays the last micro-batch
    with the same label, so ``process_batch`` must be idempotent and skip tables that have already committed it.
    The checkpoint and tables are therefore coupled: to restart a job from scratch, use a new warehouse.
    """
    checkpoint_dir = warehouse.folder / STREAMS / f"{name}_progress"
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir.path)
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a job from its checkpoint until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
