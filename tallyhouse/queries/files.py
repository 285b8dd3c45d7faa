"""Queries on landed files, routing rules and the ingestion ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import redeliveries
from tallyhouse.functions.dates import file_date
from tallyhouse.operators import admission, registry
from tallyhouse.plans.setup import register_rules
from tallyhouse.plans.writes import record_events
from tallyhouse.sources.archive import (
    describe_archived_files,
    extract_numbered_data_lines,
)
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.snapshot import (
    read_table,
    read_tables,
    create_temp_landing_folder,
    create_temp_warehouse,
)
from tallyhouse.tables import (
    LANDING_ARCHIVE,
    LEDGER,
    REGISTRY,
    RULE_REQUESTS,
    STAGING,
    STATUS_EVENTS,
)


def file_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the landing folder's CSV files with size, date and load order."""
    return admission.build_manifest(
        list_files(spark, create_temp_landing_folder(spark, snapshot))
    )


def file_business_date(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the business date from each landed file's name, or null if it is not a daily file."""
    return _read_landed_files(spark, snapshot).select(
        "file_name", file_date("file_name").alias("file_date")
    )


def route_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match each landed CSV file to its rule, with nulls if no rule matches."""
    file_names = admission.filter_csv_files(_read_landed_files(spark, snapshot)).select(
        "file_name"
    )
    return registry.route_files(file_names, read_table(spark, snapshot, REGISTRY))


def pending_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the landed CSV files that have not been loaded with the same name and size."""
    files = admission.filter_csv_files(_read_landed_files(spark, snapshot))
    flagged_files = admission.mark_loaded(files, read_table(spark, snapshot, LEDGER))
    return flagged_files.filter("NOT is_loaded").select("file_name", "file_size")


def header_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare the actual and expected header of each landed CSV file that matches a rule."""
    files = admission.get_files_with_rules(
        _read_landed_files(spark, snapshot), read_table(spark, snapshot, REGISTRY)
    )
    return files.select(
        "file_name",
        "header",
        "expected_cols",
        admission.header_matches().alias("header_ok"),
    )


def admit_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report, as a dry run, whether each file would be ignored, skipped, rejected or loaded."""
    decisions = admission.decide_file_admission(
        _read_landed_files(spark, snapshot),
        *read_tables(spark, snapshot, REGISTRY, LEDGER)
    )
    return decisions.select("file_name", "name_pattern", "column_count", "decision")


def header_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the missing and unexpected columns of each rejected header."""
    return admission.find_header_mismatches(
        _read_landed_files(spark, snapshot), read_table(spark, snapshot, REGISTRY)
    )


def raw_line_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Number the stripped, non-blank lines after the header of every landed CSV file."""
    archive = read_table(spark, snapshot, LANDING_ARCHIVE)
    files = admission.filter_csv_files(describe_archived_files(archive)).select(
        "file_name", "header_pos"
    )
    return extract_numbered_data_lines(archive, files).selectExpr(
        "file_name AS source_file", "line_no", "raw_line"
    )


def identical_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find landed files that duplicate another file's data under a different name."""
    return redeliveries.find_duplicate_files(
        read_table(spark, snapshot, LANDING_ARCHIVE)
    )


def redelivery_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Diff redelivered files against their staged lines, catching edits that preserve file size."""
    return redeliveries.find_changed_lines(
        *read_tables(spark, snapshot, LANDING_ARCHIVE, STAGING, LEDGER)
    )


def register_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the requested rules, then count the landed files routed to each rule."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY)
    rules = register_rules(warehouse, read_table(spark, snapshot, RULE_REQUESTS))
    return registry.count_files_per_rule(
        rules, admission.filter_csv_files(_read_landed_files(spark, snapshot))
    )


def ingestion_ledger(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply the pending status events and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, snapshot, LEDGER)
    with warehouse.change() as txn:
        record_events(txn, read_table(spark, snapshot, STATUS_EVENTS))
    return warehouse.read(LEDGER)


def _read_landed_files(spark: SparkSession, snapshot: str) -> DataFrame:
    return describe_archived_files(read_table(spark, snapshot, LANDING_ARCHIVE))
