"""Queries on duplicate transactions and the results of merging staged sales."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import duplicates
from tallyhouse.operators import history, merge
from tallyhouse.operators.validation import validate_lines, parse_valid_sales
from tallyhouse.plans.merging import (
    merge_and_restate,
    merge_sales,
    rebuild_store_summary,
)
from tallyhouse.sources.snapshot import read_table, read_tables, create_temp_warehouse
from tallyhouse.tables import FACTS, STAGING


def dedup_latest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate each staged file, keeping the latest valid line per transaction."""
    sales = _read_staged_sales(spark, snapshot)
    return merge.deduplicate_per_file(sales).selectExpr(*sales.columns, "dropped_lines")


def merge_latest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert staged sales into the fact table and return every row with its merge action."""
    return merge_sales(
        create_temp_warehouse(spark, snapshot, FACTS),
        _read_staged_sales(spark, snapshot),
    )


def fact_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the net changes from merging staged sales as before and after images."""
    facts = read_table(spark, snapshot, FACTS).drop("processed_at")
    return merge.build_change_images(
        merge.compute_fact_changes(facts, _read_staged_sales(spark, snapshot))
    )


def summary_restatement(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge staged sales, restate the daily store summary and return the changed metrics."""
    warehouse = create_temp_warehouse(spark, snapshot, FACTS)
    rebuild_store_summary(warehouse)
    return merge_and_restate(warehouse, _read_staged_sales(spark, snapshot))


def transaction_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """List all versions of every transaction, stored or staged, with validity periods."""
    facts = read_table(spark, snapshot, FACTS)
    return history.build_version_history(facts, _read_staged_sales(spark, snapshot))


def line_disposition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify every staged line by its outcome in a file-by-file load."""
    facts, lines = read_tables(spark, snapshot, FACTS, STAGING)
    return history.classify_line_outcomes(facts, validate_lines(lines))


def duplicate_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify repeated transaction IDs as harmless duplicates, corrections or conflicts."""
    return duplicates.classify_duplicates(read_table(spark, snapshot, STAGING))


def file_overlap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find pairs of staged files that share transactions."""
    return duplicates.find_overlapping_files(_read_staged_sales(spark, snapshot))


def file_replay_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group staged files that share transactions, directly or transitively."""
    return duplicates.build_replay_groups(read_table(spark, snapshot, STAGING))


def _read_staged_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    return parse_valid_sales(read_table(spark, snapshot, STAGING))
