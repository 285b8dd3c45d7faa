"""Correct double counting in the logs for files that were loaded more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct

from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.validation import is_late


def get_latest_attempts(run_log: DataFrame) -> DataFrame:
    """Return each file's latest log row, adding `attempts` and earlier runs' `overcounted_raw`."""
    log_entry = struct(*(name for name in run_log.columns if name != "source_file"))
    return (
        run_log.groupBy("source_file")
        .agg(
            max_by(log_entry, struct("run_at", "run_id")).alias("last"),
            count("*").alias("attempts"),
            F.sum("raw_count").alias("all_raw"),
        )
        .selectExpr(
            "source_file",
            "last.*",
            "attempts",
            "all_raw - last.raw_count overcounted_raw",
        )
    )


def drop_stale_rejects(quarantine: DataFrame, latest_attempts: DataFrame) -> DataFrame:
    """Drop rows quarantined before their file's latest attempt (see `get_latest_attempts`)."""
    return (
        _mark_stale(quarantine, latest_attempts).filter("NOT is_stale").drop("is_stale")
    )


def recount_errors(latest_attempts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Recompute the counts from `get_latest_attempts`, excluding rejects from earlier attempts."""
    marked = _mark_stale(
        quarantine.select("id", "source_file", "quarantined_at"), latest_attempts
    )
    error_counts = marked.groupBy("source_file").agg(
        expr("count_if(NOT is_stale) AS error_count"),
        expr("count_if(is_stale) AS stale_quarantine_rows"),
    )
    return (
        latest_attempts.drop("error_count")
        .join(error_counts, "source_file", "left")
        .fillna(0, ["error_count", "stale_quarantine_rows"])
        .withColumn("valid_count", expr("raw_count - error_count"))
    )


def count_released_as_valid(run_log: DataFrame, released: DataFrame) -> DataFrame:
    """Adjust each attempt's counts so that rows released from quarantine count as valid."""
    released_counts = released.groupBy(
        "source_file", col("quarantined_at").alias("run_at")
    ).agg(count("*").alias("lines"), count_if(is_late()).alias("late_lines"))
    adjusted_counts = {
        "valid_count": expr("valid_count + nvl(lines, 0)"),
        "error_count": expr("error_count - nvl(lines, 0)"),
        "late_record_count": expr("late_record_count + nvl(late_lines, 0)"),
    }
    return run_log.join(released_counts, ["source_file", "run_at"], "left").withColumns(
        adjusted_counts
    )


def _mark_stale(quarantine: DataFrame, latest_attempts: DataFrame) -> DataFrame:
    run_times = latest_attempts.select("source_file", "run_at")
    return join_lookup(quarantine, run_times, ["source_file"], "left").selectExpr(
        *quarantine.columns, "(quarantined_at < run_at) IS TRUE AS is_stale"
    )
