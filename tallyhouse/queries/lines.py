"""Queries for parsing, casting and validating staged lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.analytics import feed_quality
from tallyhouse.functions.coercion import read_time
from tallyhouse.functions.free_form_time import read_free_form_time
from tallyhouse.operators import quarantine, validation
from tallyhouse.operators.metrics import compute_file_counts
from tallyhouse.plans.merging import publish_clean_files
from tallyhouse.plans.writes import quarantine_rejects
from tallyhouse.sources.snapshot import read_table, read_tables, create_temp_warehouse
from tallyhouse.tables import FACTS, FREE_FORM_LINES, QUARANTINE, SALE_COLUMNS, STAGING

_POSITION_COLUMNS = ("source_file", "line_no")


def flag_malformed(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the staged lines with the wrong number of fields."""
    malformed = validation.find_malformed_lines(_read_staged_lines(spark, snapshot))
    return malformed.selectExpr(
        *_POSITION_COLUMNS, "raw_line AS raw_data", "error_reason"
    )


def parse_fields(spark: SparkSession, snapshot: str) -> DataFrame:
    """Split the well-formed staged lines into seven string columns."""
    fields = validation.split_well_formed_lines(_read_staged_lines(spark, snapshot))
    return fields.select(*_POSITION_COLUMNS, *validation.TEXT_FIELDS)


def coerce_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cast the fields of the well-formed staged lines. Unparseable values become null."""
    typed = validation.cast_fields(
        validation.split_well_formed_lines(_read_staged_lines(spark, snapshot))
    )
    return typed.select(
        *_POSITION_COLUMNS, *(name for name in SALE_COLUMNS if name != "business_date")
    )


def coerce_free_form_timestamps(
    spark: SparkSession, snapshot: str, zone: str = "UTC", date_order: str = "MDY"
) -> DataFrame:
    """Parse free-form timestamps in well-formed lines; `is_iso` flags those the feed accepts."""
    time_text = col("time_text")
    return validation.split_well_formed_lines(
        _read_staged_lines(spark, snapshot)
    ).select(
        *_POSITION_COLUMNS,
        time_text,
        read_free_form_time(time_text, zone, date_order).alias("sold_at"),
        read_time(time_text).isNotNull().alias("is_iso"),
    )


def site_timestamps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse site-specific timestamp formats using each site's declared date order."""
    lines = validation.split_well_formed_lines(
        read_table(spark, snapshot, FREE_FORM_LINES)
    )
    sold_at = read_free_form_time(
        col("time_text"), date_order=expr("nvl(date_order, 'MDY')")
    )
    return lines.select(
        *_POSITION_COLUMNS, "time_text", "date_order", sold_at.alias("sold_at")
    )


def validate_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Tag every staged line with the first validation rule it fails, or null if it is valid."""
    return _read_validated_lines(spark, snapshot).select(
        *_POSITION_COLUMNS, "error_reason"
    )


def quarantine_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine the invalid staged lines with their first error reason, and return them."""
    warehouse = create_temp_warehouse(spark, snapshot)
    with warehouse.change() as txn:
        quarantine_rejects(
            txn, validation.get_rejected_lines(_read_validated_lines(spark, snapshot))
        )
    return warehouse.read(QUARANTINE).drop("id", "quarantined_at")


def normalize_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert valid staged lines to clean, typed sales, with the UTC sale date as business date."""
    return validation.parse_valid_sales(_read_staged_lines(spark, snapshot))


def late_arrivals(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the valid sales whose business date differs from their file date, and by how many days."""
    return validation.filter_late_sales(normalize_sales(spark, snapshot)).select(
        *_POSITION_COLUMNS, "transaction_id", "file_date", "business_date", "days_late"
    )


def file_run_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each staged file's raw, valid, rejected, duplicate and late lines without loading."""
    return compute_file_counts(_read_validated_lines(spark, snapshot))


def fact_constraints(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check each staged file against the fact table's constraints, and publish those that pass."""
    return publish_clean_files(
        create_temp_warehouse(spark, snapshot, FACTS),
        _read_staged_lines(spark, snapshot),
    )


def accepted_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the well-formed staged lines that have no matching quarantine row."""
    return quarantine.get_unquarantined_lines(
        *read_tables(spark, snapshot, STAGING, QUARANTINE)
    )


def quarantine_resolution(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which rejected lines were resolved by a valid version, and which are still open."""
    return quarantine.classify_resolution_state(
        *read_tables(spark, snapshot, QUARANTINE, FACTS, STAGING)
    )


def quarantine_review_sample(
    spark: SparkSession, snapshot: str, size: int = 20
) -> DataFrame:
    """Draw a reproducible random sample of the rejected lines, stratified by error reason."""
    return quarantine.sample_per_reason(read_table(spark, snapshot, QUARANTINE), size)


def field_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the seven raw fields, as a basis for choosing validation rules."""
    return feed_quality.profile_fields(_read_staged_lines(spark, snapshot))


def rule_failure_combinations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count staged lines per combination of failed rules, to show the impact of relaxing a rule."""
    return feed_quality.count_rule_violation_sets(_read_staged_lines(spark, snapshot))


def store_quality_scorecard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each store's feed by rejected and late lines, with its most common error."""
    return feed_quality.build_store_scorecard(_read_validated_lines(spark, snapshot))


def error_rate_spikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag the daily files whose error rate is more than twice that of the preceding week."""
    return feed_quality.detect_error_spikes(_read_validated_lines(spark, snapshot))


def approx_distinct_transactions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how many distinct transactions are staged, per store and overall."""
    return feed_quality.estimate_distinct_ids(_read_staged_lines(spark, snapshot))


def frequent_transaction_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect placeholder or stuck ids, which would cause many sales to be deduplicated into one."""
    return feed_quality.find_frequent_ids(_read_staged_lines(spark, snapshot))


def _read_staged_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, STAGING)


def _read_validated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    return validation.validate_lines(_read_staged_lines(spark, snapshot))
