"""Reconstruct version history and per-line load outcomes, which the merge does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.execution import materialize
from tallyhouse.operators.merge import MERGE_KEY, union_versions
from tallyhouse.operators.running import (
    group_max,
    max_before,
    next_value,
    running_row_number,
    previous_value,
    with_window_columns,
)


def build_version_history(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per transaction, each version valid until the next begins."""
    versions = (
        union_versions(facts, sales)
        .groupBy(MERGE_KEY, col("sold_at").alias("valid_from"))
        .agg(
            expr(
                "min_by(struct(store_id, sku, quantity, price, source_file), arrival) AS sale"
            )
        )
    )
    history = with_window_columns(
        versions,
        [MERGE_KEY],
        ["valid_from"],
        version_no=running_row_number(),
        valid_to=next_value("valid_from"),
    )
    return history.select(MERGE_KEY, "version_no", "valid_from", "valid_to", "sale.*")


def classify_line_outcomes(facts: DataFrame, validated: DataFrame) -> DataFrame:
    """Classify each line's outcome as if the files were loaded sequentially in name order.

    A line is `QUARANTINED`, a `DUPLICATE` within its file, `INSERTED`, `UPDATED` or `IGNORED`;
    `is_final` marks those that end up in the fact table. Duplicates are identified explicitly,
    because deriving them as a remainder would always reconcile and hide lost lines.
    """
    lines = materialize(
        validated.selectExpr(
            "source_file",
            "line_no",
            MERGE_KEY,
            "sold_at",
            "error_reason IS NULL AS is_valid",
        )
    )
    existing = facts.selectExpr(
        "source_file", "0L AS line_no", MERGE_KEY, "sold_at", "false AS is_line"
    )
    versions = (
        lines.filter("is_valid")
        .withColumnRenamed("is_valid", "is_line")
        .unionByName(existing)
        .selectExpr(
            MERGE_KEY,
            "struct(is_line, source_file) AS delivery",
            "-unix_micros(sold_at) AS age",
            "line_no",
            "sold_at",
        )
    )
    # Within each key and file, the line that deduplication keeps sorts first.
    replayed = with_window_columns(
        versions,
        [MERGE_KEY],
        ["delivery", "age", "line_no"],
        previous_delivery=previous_value("delivery"),
        time_so_far=max_before("sold_at"),
        final_time=group_max("sold_at"),
    )
    disposition = (
        when(expr("previous_delivery = delivery"), "DUPLICATE")
        .when(expr("time_so_far IS NULL"), "INSERTED")
        .when(expr("sold_at > time_so_far"), "UPDATED")
        .otherwise("IGNORED")
    )
    merged = (
        replayed.filter("delivery.is_line")
        .withColumn("disposition", disposition)
        .selectExpr(
            "delivery.source_file",
            "line_no",
            "disposition",
            "disposition IN ('INSERTED', 'UPDATED') AND sold_at = final_time AS is_final",
        )
    )
    rejected = lines.filter("NOT is_valid").selectExpr(
        "source_file", "line_no", "'QUARANTINED' AS disposition", "false AS is_final"
    )
    return merged.unionByName(rejected)
