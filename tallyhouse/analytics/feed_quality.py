"""Pre-load data quality metrics for the staged feed, by field, store and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from tallyhouse.execution import materialize
from tallyhouse.feed import FIELD_COUNT
from tallyhouse.functions.coercion import is_number, read_quantity, read_time
from tallyhouse.functions.dates import file_date
from tallyhouse.functions.measures import sum_counts
from tallyhouse.functions.text import first_field
from tallyhouse.operators.validation import (
    TEXT_FIELDS,
    field_rules,
    is_late,
    cast_fields,
    split_well_formed_lines,
)

# 2^15 registers give the distinct counts a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15

# At this sketch size, the count error for any id, tracked or not, is at most 0.022% of its input.
_MAX_TRACKED_IDS = 24_000
_FREQUENCY_ERROR = 0.00025
_FREQUENCY_SKETCHES = 256


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each raw field of well-formed lines: blanks, padding, cardinality and parse errors.

    Values are aggregated first, so each distinct value is measured and parsed only once.
    """
    value_counts = (
        split_well_formed_lines(lines)
        .selectExpr("posexplode(fields) AS (field, text)")
        .groupBy("field", trim("text").alias("value"))
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(startswith(text, ' ') OR endswith(text, ' ')) AS padded"),
        )
    )
    field, value = col("field"), col("value")
    is_unparseable = (
        when(value == "", False)
        .when(field == TEXT_FIELDS.index("time_text"), read_time(value).isNull())
        .when(
            field == TEXT_FIELDS.index("quantity_text"), read_quantity(value).isNull()
        )
        .when(field == TEXT_FIELDS.index("price_text"), ~is_number(value))
    )
    return (
        value_counts.withColumn("unreadable", is_unparseable)
        .groupBy((field + 1).alias("field_no"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(IF(value = '', lines, 0)) AS empty_count"),
            expr("sum(padded) AS padded_count"),
            expr("count_if(value != '') AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr("sum(IF(unreadable, lines, 0)) AS unreadable_count"),
            expr("min(IF(value != '', struct(-lines AS rarity, value), NULL)) AS top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "nvl(-top.rarity, 0) AS top_count",
        )
    )


def count_rule_violation_sets(lines: DataFrame) -> DataFrame:
    """Count well-formed lines by the full set of validation rules they violate.

    Relaxing a rule only recovers lines that violate no other rule. The quarantine cannot show
    this because it records only the first violation.
    """
    violations = array(
        *(when(is_violated, name) for name, is_violated in field_rules().items())
    )
    return (
        cast_fields(split_well_formed_lines(lines))
        .groupBy(array_join(violations, "+").alias("broken_rules"))
        .agg(count("*").alias("line_count"))
        .filter("broken_rules != ''")
    )


def build_store_scorecard(validated_lines: DataFrame) -> DataFrame:
    """Summarize well-formed lines per store: errors, late records and the top error reason."""
    counts_by_reason = (
        validated_lines.filter(col("field_count") == FIELD_COUNT)
        .groupBy("store_id", "error_reason")
        .agg(count("*").alias("lines"), count_if(is_late()).alias("late"))
    )
    error_count_sql = "sum(IF(error_reason IS NULL, 0, lines))"
    return counts_by_reason.groupBy("store_id").agg(
        expr("sum(lines) AS line_count"),
        expr(f"{error_count_sql} AS error_count"),
        expr(f"{error_count_sql} / sum(lines) AS error_rate"),
        expr("sum(late) AS late_count"),
        expr(
            "min_by(error_reason, struct(-lines, error_reason))"
            " FILTER (WHERE error_reason IS NOT NULL) AS top_reason"
        ),
    )


def detect_error_spikes(
    validated_lines: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Flag file dates whose error rate exceeds `factor` times the trailing baseline rate."""
    daily_counts = (
        validated_lines.groupBy("source_file")
        .agg(count("*").alias("raw_count"), count("error_reason").alias("error_count"))
        .groupBy(file_date("source_file").alias("day"))
        .agg(*sum_counts("raw_count", "error_count"))
        .filter("day IS NOT NULL")
    )
    # Explode each day into the dates whose baseline includes it, to avoid an unpartitioned window.
    with_baseline = (
        daily_counts.selectExpr("*", f"explode(sequence(0, {baseline_days})) AS age")
        .groupBy(expr("day + age AS file_date"))
        .agg(
            expr("sum(raw_count) FILTER (WHERE age = 0) AS raw_count"),
            expr("sum(error_count) FILTER (WHERE age = 0) AS error_count"),
            expr("sum(raw_count) FILTER (WHERE age > 0) AS baseline_raw"),
            expr("sum(error_count) FILTER (WHERE age > 0) AS baseline_errors"),
        )
    )
    spike_condition = (
        "CAST(error_count AS decimal(18)) * baseline_raw"
        f" > CAST({factor} * baseline_errors AS decimal(18)) * raw_count"
    )
    return with_baseline.filter("raw_count IS NOT NULL").selectExpr(
        "file_date",
        "raw_count",
        "error_count",
        "error_count / raw_count AS error_rate",
        "baseline_errors / baseline_raw AS baseline_rate",
        f"({spike_condition}) IS TRUE AS is_spike",
    )


def estimate_distinct_ids(lines: DataFrame) -> DataFrame:
    """Estimate distinct id counts of well-formed lines per store and overall, in one scan.

    Only HyperLogLog sketches are shuffled. The overall estimate merges the per-store sketches.
    """
    store_sketches = (
        split_well_formed_lines(lines)
        .filter("transaction_id != ''")
        .groupBy("store_id")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64("transaction_id"), _HLL_REGISTER_BITS).alias("ids"),
        )
    )
    overall_sketch = store_sketches.agg(
        *sum_counts("line_count"), hll_union_agg("ids").alias("ids")
    )
    return store_sketches.unionByName(
        overall_sketch, allowMissingColumns=True
    ).selectExpr(
        "IF(store_id IS NULL, 'all', 'store') AS scope",
        "store_id",
        "line_count",
        "coalesce(hll_sketch_estimate(ids), 0) AS distinct_ids",
    )


def find_frequent_ids(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: ids on at least `share` of the lines with a non-empty id.

    To avoid shuffling the ids, each input slice is reduced to a frequent-items sketch and the
    counts are summed. The combined error is below 0.025% of all lines, and the threshold is
    lowered by that margin to prevent false negatives.
    """
    if share <= _FREQUENCY_ERROR:
        raise ValueError(f"share must be above {_FREQUENCY_ERROR}")
    sketches = materialize(
        lines.select(first_field("raw_line").alias("id"))
        .filter("id != ''")
        .withColumn("slice", spark_partition_id() % _FREQUENCY_SKETCHES)
        .groupBy("slice")
        .agg(
            expr("count(*) AS lines"),
            expr(f"approx_top_k(id, {_MAX_TRACKED_IDS}, {_MAX_TRACKED_IDS}) AS top"),
        )
    )
    total_lines = sketches.select(F.sum("lines")).scalar()
    return (
        sketches.select(inline("top"))
        .groupBy(col("item").alias("transaction_id"))
        .agg(F.sum("count").alias("line_count"))
        .filter(col("line_count") >= total_lines * (share - _FREQUENCY_ERROR))
    )
