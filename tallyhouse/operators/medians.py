"""Exact medians that, unlike Spark's `median`, never buffer a group's values in one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.running import group_sum, running_sum, with_window_columns


def compute_lower_medians(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each key's lower median (position ceil(n / 2) of n sorted values) as `output_col`."""
    histogram = df.groupBy(key_col, value_col).agg(count("*").alias("rows"))
    cumulative_counts = with_window_columns(
        histogram,
        [key_col],
        [value_col],
        rows_so_far=running_sum("rows"),
        total=group_sum("rows"),
    )
    contains_median = "2 * rows_so_far >= total AND 2 * (rows_so_far - rows) < total"
    return cumulative_counts.filter(contains_median).select(
        key_col, col(value_col).alias(output_col)
    )
