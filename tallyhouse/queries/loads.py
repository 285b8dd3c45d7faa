"""Run the ingestion and correction jobs against a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.reconciliation import count_rows_per_file
from tallyhouse.execution import materialize, new_scratch_path
from tallyhouse.operators.admission import filter_csv_files
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.plans import corrections
from tallyhouse.plans.export import export_daily_files, read_exported_records
from tallyhouse.plans.load import (
    load_folder,
    plan_loads,
    process_staged,
    screen_listed_files,
    stage_folder,
)
from tallyhouse.plans.merging import rebuild_store_summary
from tallyhouse.plans.setup import full_run
from tallyhouse.plans.writes import upsert_sales
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.snapshot import (
    read_table,
    create_temp_landing_folder,
    create_temp_warehouse,
)
from tallyhouse.tables import (
    CORE_TABLES,
    FACTS,
    LEDGER,
    QUARANTINE,
    REGISTRY,
    RUN_LOG,
    STAGING,
)


def full_run_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Initialize an empty warehouse, load the daily files and reconcile the line counts."""
    return full_run(
        create_temp_warehouse(spark, snapshot),
        create_temp_landing_folder(spark, snapshot),
    )


def ingest_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all pending landing files into the existing warehouse and return the fact table."""
    warehouse = create_temp_warehouse(spark, snapshot, *CORE_TABLES)
    load_folder(warehouse, create_temp_landing_folder(spark, snapshot))
    return warehouse.read(FACTS).drop("processed_at")


def ingest_rerun(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the load twice and compare per-file results to show that it is idempotent."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY, LEDGER, FACTS)
    landing_path = create_temp_landing_folder(spark, snapshot)
    first_run, second_run = (
        filter_csv_files(load_folder(warehouse, landing_path)).selectExpr(
            "file_name", f"outcome AS {run}_outcome", f"row_count AS {run}_rows"
        )
        for run in ("first", "second")
    )
    fact_counts = count_rows_per_file(warehouse.read(FACTS), "fact_rows")
    return (
        first_run.join(second_run, "file_name")
        .join(fact_counts, "file_name", "left")
        .fillna(0)
    )


def ingest_resume(spark: SparkSession, snapshot: str) -> DataFrame:
    """Abort a load between write and commit, rerun it and count the stored rows per file."""
    warehouse = create_temp_warehouse(
        spark, snapshot, REGISTRY, LEDGER, FACTS, QUARANTINE, RUN_LOG
    )
    landing_path = create_temp_landing_folder(spark, snapshot)
    base_version = warehouse.version()

    for load in plan_loads(
        screen_listed_files(base_version, list_files(spark, landing_path))
    ):
        with warehouse.change() as start_txn:
            load.announce(start_txn)
        uncommitted_txn = warehouse.change()
        load.write(uncommitted_txn)
    load_folder(warehouse, landing_path)

    final_version = warehouse.version()
    report = final_version.read(LEDGER).select(
        "file_name", "file_size", "status", "row_count"
    )
    for counts in (
        count_rows_per_file(
            final_version.read_appended(RUN_LOG, since=base_version), "log_rows_added"
        ),
        count_rows_per_file(
            final_version.read_appended(QUARANTINE, since=base_version),
            "quarantine_rows_added",
        ),
        count_rows_per_file(final_version.read(FACTS), "fact_rows"),
    ):
        report = report.join(counts, "file_name", "left")
    return report.fillna(0)


def stage_replace(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stage the accepted files, replacing their existing rows, and return the staging table."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY, LEDGER, STAGING)
    stage_folder(warehouse, create_temp_landing_folder(spark, snapshot))
    return warehouse.read(STAGING)


def process_staged_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate and upsert every staged file and return its run log counts."""
    warehouse = create_temp_warehouse(
        spark, snapshot, STAGING, FACTS, QUARANTINE, RUN_LOG
    )
    return process_staged(warehouse).drop("run_id", "run_at")


def landing_to_store_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load raw landing files into an empty warehouse and build the daily store revenue summary."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY)
    load_folder(warehouse, create_temp_landing_folder(spark, snapshot))
    return rebuild_store_summary(warehouse)


def reload_changed_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload files redelivered with a different size and report the changes per file."""
    warehouse = create_temp_warehouse(spark, snapshot, REGISTRY, LEDGER, STAGING, FACTS)
    return corrections.reload_resized(
        warehouse, create_temp_landing_folder(spark, snapshot)
    )


def back_out_file(
    spark: SparkSession, snapshot: str, file_name: str = "sales_day_73.csv"
) -> DataFrame:
    """Merge all staged sales, then roll back one file and report the effect on its fact rows."""
    warehouse = create_temp_warehouse(spark, snapshot, STAGING, FACTS)
    base_version = warehouse.version()
    with warehouse.change() as txn:
        upsert_sales(txn, materialize(parse_valid_sales(txn.read(STAGING))))
    return corrections.roll_back_file(
        warehouse, file_name, earlier=base_version
    ).select(
        "transaction_id",
        "action",
        "sold_at",
        "store_id",
        "quantity",
        "price",
        "source_file",
    )


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill missing product names from known sales and release lines that become valid."""
    return corrections.reprocess_missing_name_rejects(
        create_temp_warehouse(spark, snapshot, QUARANTINE, FACTS)
    )


def repair_repeated_attempts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove double counting caused by retried loads and report the corrected counts per file."""
    warehouse = create_temp_warehouse(spark, snapshot, RUN_LOG, QUARANTINE)
    return corrections.purge_superseded_attempts(warehouse).select(
        "source_file",
        "attempts",
        "run_id",
        "raw_count",
        "valid_count",
        "error_count",
        "stale_quarantine_rows",
        "overcounted_raw",
    )


def daily_csv_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the fact table as one feed file per business day and read the records back."""
    export_path = new_scratch_path(spark, "export")
    export_daily_files(read_table(spark, snapshot, FACTS), export_path)
    return read_exported_records(spark, export_path)
