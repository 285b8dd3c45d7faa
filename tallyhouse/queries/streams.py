"""Queries that replay a snapshot through a streaming job and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.reconciliation import summarize_file_contributions
from tallyhouse.sources.snapshot import read_table, create_temp_warehouse
from tallyhouse.streaming.attempts import ATTEMPTS, track_attempts
from tallyhouse.streaming.quality import (
    FILE_COUNTS,
    LINE_OUTCOMES,
    route_lines,
    track_file_counts,
)
from tallyhouse.streaming.replay import StreamingJob, replay_landing, replay_rows
from tallyhouse.streaming.sales import LIVE_SALES, track_latest_sales, track_store_days
from tallyhouse.tables import (
    FACTS,
    LANDING_ARCHIVE,
    LEDGER,
    REGISTRY,
    RUN_LOG,
    STAGING,
    STATUS_EVENTS,
    DAILY_SUMMARY,
    Table,
)


def ingest_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest landing files as they arrive, across restarts, and report each file's contribution."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY, LEDGER, FACTS)
    replay_landing(read_table(spark, snapshot, LANDING_ARCHIVE), warehouse)
    return summarize_file_contributions(warehouse.read(RUN_LOG), warehouse.read(FACTS))


def stream_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Route streaming lines to the clean or quarantine table, with running counts per outcome."""
    return _replay_snapshot(spark, snapshot, STAGING, route_lines, LINE_OUTCOMES)


def stream_file_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Update per-file counts incrementally as lines arrive."""
    return _replay_snapshot(spark, snapshot, STAGING, track_file_counts, FILE_COUNTS)


def stream_merge_latest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain the latest version of every transaction, accepting arbitrarily late data."""
    return _replay_snapshot(
        spark, snapshot, STAGING, track_latest_sales, LIVE_SALES
    ).drop("line_no")


def stream_store_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain revenue per store and day, retracting the previous values of corrected sales."""
    return _replay_snapshot(spark, snapshot, STAGING, track_store_days, DAILY_SUMMARY)


def stream_load_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match load attempts' start and end events as they arrive, exposing unfinished attempts."""
    return _replay_snapshot(spark, snapshot, STATUS_EVENTS, track_attempts, ATTEMPTS)


def _replay_snapshot(
    spark: SparkSession, snapshot: str, source: Table, job: StreamingJob, result: Table
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, snapshot)
    replay_rows(read_table(spark, snapshot, source), job, warehouse)
    return warehouse.read(result)
