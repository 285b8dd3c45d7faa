"""Streaming validation and data quality counts for staged lines, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.execution import materialize, run_concurrently
from tallyhouse.functions.measures import sum_counts
from tallyhouse.operators.lookup import push_down_key_filter, prune_by_keys
from tallyhouse.operators.metrics import additive_counts
from tallyhouse.operators.validation import (
    validate_lines,
    get_rejected_lines,
    get_valid_sales,
)
from tallyhouse.plans.writes import quarantine_rejects
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.sink import build_warehouse_writer
from tallyhouse.tables import FILE_COUNT_COLUMNS, SALE_COLUMNS, Table

CLEAN_LINES = Table(
    "clean_lines",
    {"source_file": "string", "line_no": "bigint", **SALE_COLUMNS},
    cluster_by=("source_file", "line_no"),
)

LINE_OUTCOMES = Table(
    "live_line_outcomes",
    {
        "source_file": "string",
        "outcome": "string",
        "line_count": "bigint",
        "first_line_no": "bigint",
    },
)

FILE_COUNTS = Table("live_file_counts", {"source_file": "string", **FILE_COUNT_COLUMNS})

SEEN_IDS = Table(
    "live_file_ids",
    {"source_file": "string", "transaction_id": "string"},
    cluster_by=("source_file",),
)


def route_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid lines to `CLEAN_LINES`, quarantine the rest and update `LINE_OUTCOMES`."""
    return build_warehouse_writer(
        validate_lines(lines), warehouse, "route_lines", _route_batch
    )


def track_file_counts(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact counts in `FILE_COUNTS`, even when duplicate IDs span micro-batches."""
    return build_warehouse_writer(
        validate_lines(lines), warehouse, "file_counts", _update_file_counts
    )


def _route_batch(change: Transaction, checked: DataFrame) -> None:
    checked = materialize(checked)
    run_concurrently(
        change.spark,
        lambda: change.append(CLEAN_LINES, get_valid_sales(checked), clustered=True),
        lambda: quarantine_rejects(change, get_rejected_lines(checked)),
        lambda: _update_outcome_counts(change, checked),
    )


def _update_outcome_counts(change: Transaction, checked: DataFrame) -> None:
    outcomes_df = checked.selectExpr(
        "source_file",
        "coalesce(error_reason, 'VALID') AS outcome",
        "1L AS line_count",
        "line_no AS first_line_no",
    )

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(outcomes_df)
            .groupBy("source_file", "outcome")
            .agg(
                *sum_counts("line_count"), F.min("first_line_no").alias("first_line_no")
            )
        )

    change.update(LINE_OUTCOMES, checked.select("source_file"), merge_counts)


def _update_file_counts(change: Transaction, checked: DataFrame) -> None:
    checked = materialize(checked)
    batch_counts_df = materialize(
        checked.groupBy("source_file").agg(*additive_counts())
    )
    files_df = batch_counts_df.select("source_file")
    batch_ids_df = SEEN_IDS.conform(get_valid_sales(checked)).distinct()
    seen_ids_df = prune_by_keys(
        push_down_key_filter(change.read(SEEN_IDS), files_df), files_df
    )
    new_ids_df = materialize(
        batch_ids_df.join(seen_ids_df, batch_ids_df.columns, "left_anti")
    )
    counts_df = batch_counts_df.join(
        new_ids_df.groupBy("source_file").count(), "source_file", "left"
    )
    counts_df = counts_df.withColumn(
        "duplicate_count", expr("valid_count - coalesce(count, 0)")
    )

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(FILE_COUNTS.conform(counts_df))
        return combined_df.groupBy("source_file").agg(*sum_counts(*FILE_COUNT_COLUMNS))

    run_concurrently(
        change.spark,
        lambda: change.append(SEEN_IDS, new_ids_df),
        lambda: change.update(FILE_COUNTS, files_df, merge_counts),
    )
