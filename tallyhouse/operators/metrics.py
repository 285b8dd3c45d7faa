"""The per-file counts that a load writes to the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from tallyhouse.functions.measures import sum_counts
from tallyhouse.operators.validation import is_late
from tallyhouse.tables import FILE_COUNT_COLUMNS


def additive_counts() -> list[Column]:
    """Return the count aggregates over validated lines that are additive across parts of a file."""
    return [
        expr("count(*) AS raw_count"),
        expr("count_if(error_reason IS NULL) AS valid_count"),
        expr("count(error_reason) AS error_count"),
        count_if(is_late()).alias("late_record_count"),
    ]


def compute_file_counts(validated: DataFrame) -> DataFrame:
    """Count each file's raw, valid, rejected, duplicate and late lines.

    Valid and late lines are counted before deduplication, and duplicates within the file only.
    Spark first aggregates the distinct count by file and id, spreading a large file across tasks.
    """
    valid_id = "CASE WHEN error_reason IS NULL THEN transaction_id END"
    return (
        validated.groupBy("source_file")
        .agg(*additive_counts(), expr(f"count(DISTINCT {valid_id}) AS distinct_ids"))
        .withColumn("duplicate_count", expr("valid_count - distinct_ids"))
        .selectExpr("source_file", *FILE_COUNT_COLUMNS)
    )


def with_empty_files(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Add a row of zeros for each `source_file` that has no counts, such as a header-only file."""
    combined = counts.unionByName(files.select("source_file"), allowMissingColumns=True)
    return combined.groupBy("source_file").agg(*sum_counts(*FILE_COUNT_COLUMNS))
