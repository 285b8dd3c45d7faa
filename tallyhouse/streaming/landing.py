"""Streaming ingestion of new and redelivered files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.coercion import TimestampParser, read_time
from tallyhouse.plans.load import failure_cause, load_files
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import for_each_batch
from tallyhouse.tables import Table

# Metadata of files when they were rejected for their content. They are not retried until modified.
REJECTED_FILES = Table(
    "refused_deliveries",
    {"file_name": "string", "file_size": "bigint", "modified": "bigint"},
)


def watch_folder(
    warehouse: Warehouse, landing_dir: str, time_reader: TimestampParser = read_time
) -> DataStreamWriter:
    """Poll a directory on each micro-batch and load complete files that are new or modified.

    Spark's file source reports each name only once, tracks it indefinitely and skips empty files.
    The stream is therefore only a timer, and each batch compares a directory listing with the
    ledger. This detects new, resized and corrected files, and makes batch replays idempotent.
    Start it with a `processingTime` or `availableNow` trigger.
    """
    spark = warehouse.spark
    join_keys = list(REJECTED_FILES.columns)

    def load_changed_files(_batch: DataFrame, _batch_id: int) -> None:
        base_version = warehouse.version()
        files_df = list_files(spark, landing_dir)
        rejected_df = base_version.read(REJECTED_FILES)
        outcomes_df = load_files(
            warehouse, files_df.join(rejected_df, join_keys, "left_anti"), time_reader
        )
        if warehouse.version().number > base_version.number:
            failed_df = outcomes_df.filter(failure_cause() != "UNREADABLE").select(
                "file_name"
            )
            still_rejected_df = rejected_df.join(files_df, join_keys, "left_semi")
            with warehouse.change() as change:
                newly_rejected_df = REJECTED_FILES.conform(
                    files_df.join(failed_df, "file_name")
                )
                change.overwrite(
                    REJECTED_FILES, still_rejected_df.union(newly_rejected_df)
                )

    rate_source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(rate_source.load(), warehouse, "watch", load_changed_files)
