"""Pre-publish checks for the fact table's constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.feed import FIELD_COUNT, MAX_SKU_LENGTH
from tallyhouse.functions.coercion import is_number
from tallyhouse.operators.merge import MERGE_KEY
from tallyhouse.operators.validation import clean_sales, split_fields, cast_fields
from tallyhouse.tables import SALE_COLUMNS


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Parse staged lines without validating them. `is_candidate` marks the well-formed ones."""
    parsed = clean_sales(cast_fields(split_fields(lines)))
    return parsed.select(
        "source_file",
        "line_no",
        *SALE_COLUMNS,
        (col("field_count") == FIELD_COUNT).alias("is_candidate"),
        (col("price").isNull() & is_number(col("price_text"))).alias("overflows"),
    )


def count_constraint_violations(parsed: DataFrame, facts: DataFrame) -> DataFrame:
    """Count violations per file and constraint among the candidates from `parse_staged_lines`.

    A file is `publishable` if it can be inserted as is: no nulls, no overlong SKUs, no price
    overflows, and no ids that already exist in `facts` or are duplicated among the candidates.
    """
    has_null = (
        "sold_at IS NULL OR quantity IS NULL OR (price IS NULL AND NOT overflows)"
    )
    value_violations = parsed.groupBy("source_file").agg(
        expr("count_if(is_candidate) AS candidate_rows"),
        expr(f"count_if(is_candidate AND ({has_null})) AS null_rows"),
        expr(
            f"count_if(is_candidate AND length(sku) > {MAX_SKU_LENGTH}) AS long_sku_rows"
        ),
        expr("count_if(is_candidate AND overflows) AS overflow_rows"),
    )
    # Count the non-conflicting ids to avoid joining a hot key back to all of its rows.
    unique_id_counts = (
        parsed.filter("is_candidate")
        .groupBy(MERGE_KEY)
        .agg(expr("count(*) AS uses"), expr("min(source_file) AS source_file"))
        .filter("uses = 1")
        .join(facts, MERGE_KEY, "left_anti")
        .groupBy("source_file")
        .agg(expr("count(*) AS unique_rows"))
    )
    return (
        value_violations.join(unique_id_counts, "source_file", "left")
        .selectExpr(
            *value_violations.columns,
            "candidate_rows - coalesce(unique_rows, 0) key_clash_rows",
        )
        .selectExpr(
            "*",
            "null_rows + long_sku_rows + overflow_rows + key_clash_rows = 0 AS publishable",
        )
    )
