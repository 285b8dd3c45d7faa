"""Replay stored input through a streaming job to backfill its tables or test checkpoint recovery.

The input is split into several deliveries. After each one, the job resumes from its checkpoint
and stops once it has processed all available data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.execution import new_scratch_path, scratch_scope
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.running import running_row_number, with_window_columns
from tallyhouse.sources.archive import restore_folder
from tallyhouse.sources.folder import Folder, literal_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.landing import watch_folder
from tallyhouse.streaming.sink import run_available_now

NUM_DELIVERIES = 3

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def replay_rows(
    df: DataFrame,
    job: StreamingJob,
    warehouse: Warehouse,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Hash-partition `df` into deliveries and stream each one through `job`."""
    spark = warehouse.spark
    with scratch_scope():
        staging_dir = Folder(spark, new_scratch_path(spark, "outbox"))
        input_dir = Folder(spark, new_scratch_path(spark, "inbox")).create()
        deliveries_df = df.withColumn(
            "delivery", pmod(xxhash64(*df.columns), num_deliveries)
        )
        deliveries_df.write.partitionBy("delivery").parquet(staging_dir.path)
        stream_df = spark.readStream.schema(df.schema).parquet(
            literal_path(input_dir.path), recursiveFileLookup=True
        )
        while partition_name := staging_dir.last_name("delivery=*"):
            staging_dir.move(partition_name, input_dir.child(partition_name))
            run_available_now(job(stream_df, warehouse))


def replay_landing(
    archive_df: DataFrame, warehouse: Warehouse, num_deliveries: int = NUM_DELIVERIES
) -> None:
    """Restore archived files to a watched directory in name order, loading each delivery."""
    spark = warehouse.spark
    with scratch_scope():
        landing_dir = Folder(spark, new_scratch_path(spark, "landing")).create().path
        file_names_df = archive_df.select("file_name").distinct()
        ranked_df = with_window_columns(
            file_names_df, [], ["file_name"], rank=running_row_number()
        )
        delivery_col = expr(
            f"(rank - 1) * {num_deliveries} DIV {max(ranked_df.count(), 1)}"
        )
        deliveries_df = join_lookup(
            archive_df, ranked_df.withColumn("delivery", delivery_col), ["file_name"]
        )
        for delivery_id in range(num_deliveries):
            restore_folder(
                deliveries_df.filter(col("delivery") == delivery_id), landing_dir
            )
            run_available_now(watch_folder(warehouse, landing_dir))
