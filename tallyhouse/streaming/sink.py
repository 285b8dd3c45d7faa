"""The exactly-once sink shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.execution import scratch_scope
from tallyhouse.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that commits one warehouse version per micro-batch.

    The batch ID is committed with the data, so an already committed batch is skipped when Spark
    replays it after a crash. The caller sets the trigger and starts the query.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        change = warehouse.change()
        if batch_id > change.stream_batches.get(stream_name, -1):
            with change:
                process_batch(change, batch)
                change.stream_batches[stream_name] = batch_id

    return for_each_batch(stream_df, warehouse, stream_name, commit_batch)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that stores its checkpoint under the warehouse root."""

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    checkpoint_path = warehouse.root.child(f"_streams/{stream_name}")
    return stream_df.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
