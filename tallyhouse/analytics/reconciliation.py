"""Line count reconciliation reports: raw = clean + errors + duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.measures import sales_totals, sum_counts


def warehouse_totals(run_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum all logged attempts into one row. The duplicate count is valid lines minus fact rows."""
    log_totals = run_log.agg(
        *sum_counts("raw_count", "valid_count", "error_count", "late_record_count")
    )
    return log_totals.withColumn(
        "clean_loaded", facts.selectExpr("count(*)").scalar()
    ).selectExpr(
        "raw_count AS raw_total",
        "clean_loaded",
        "error_count AS error_total",
        "valid_count - clean_loaded AS duplicates_removed",
        "late_record_count AS late_total",
    )


def attempt_counts(run_log: DataFrame) -> DataFrame:
    """Return the line counts of every logged attempt, ordered by file name."""
    return run_log.selectExpr(
        "source_file",
        "raw_count",
        "valid_count",
        "error_count",
        "duplicate_count AS within_file_duplicates",
        "late_record_count",
    ).orderBy("source_file")


def reconcile_line_counts(run_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile counts per attempt and add a `TOTAL` row that includes cross-file duplicates."""
    per_file = attempt_counts(run_log).selectExpr(
        "source_file",
        "raw_count",
        "valid_count",
        "error_count",
        "valid_count - within_file_duplicates AS clean_count",
        "within_file_duplicates AS duplicate_count",
        "late_record_count AS late_count",
    )
    total = warehouse_totals(run_log, facts).selectExpr(
        "'TOTAL' AS source_file",
        "raw_total AS raw_count",
        "clean_loaded + duplicates_removed AS valid_count",
        "error_total AS error_count",
        "clean_loaded AS clean_count",
        "duplicates_removed AS duplicate_count",
        "late_total AS late_count",
    )
    return per_file.unionByName(total)


def count_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Count the quarantined lines per reason."""
    return quarantine.groupBy("error_reason").agg(count("*").alias("line_count"))


def count_rows_per_file(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows per `source_file` as `count_col`, keyed by `file_name` to match the ledger."""
    return df.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias(count_col)
    )


def summarize_file_contributions(run_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each logged attempt to the fact count and revenue currently attributed to its file."""
    file_totals = facts.groupBy("source_file").agg(*sales_totals())
    return run_log.join(file_totals, "source_file", "left").selectExpr(
        "source_file",
        "raw_count",
        "error_count",
        "coalesce(total_transactions, 0) AS fact_rows",
        "coalesce(total_revenue, 0) AS revenue",
    )
