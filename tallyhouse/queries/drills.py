"""Queries that inject known faults into the sales facts to test the load's error handling at scale."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import new_scratch_path
from tallyhouse.operators import faults
from tallyhouse.plans.drill import run_fault_injection
from tallyhouse.sources.snapshot import read_table, create_temp_warehouse
from tallyhouse.tables import FACTS


def inject_field_faults(spark: SparkSession, snapshot: str) -> DataFrame:
    """Corrupt one field in a known fraction of the sales."""
    return faults.corrupt_fields(read_table(spark, snapshot, FACTS)).select(
        "source_id", "fault", "transaction_id", "sku", "sku_name", "price_text"
    )


def inject_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create duplicates by turning a known fraction of the sales into later versions of others."""
    return faults.plant_duplicates(read_table(spark, snapshot, FACTS)).select(
        "source_id",
        "is_duplicate",
        "transaction_id",
        "sold_at",
        "store_id",
        "sku",
        "sku_name",
        "quantity",
        "price",
    )


def inject_late_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate late-arriving data by backdating some sales without changing their daily file."""
    return faults.backdate_rows(read_table(spark, snapshot, FACTS)).select(
        "transaction_id", "file_day", "sold_at", "is_late"
    )


def fault_drill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the sales with every fault type, load them, and compare detected and injected faults."""
    facts = read_table(spark, snapshot, FACTS)
    return run_fault_injection(
        facts, new_scratch_path(spark, "feed"), create_temp_warehouse(spark, snapshot)
    )
