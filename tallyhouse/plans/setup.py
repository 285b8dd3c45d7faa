"""Warehouse setup, and an end-to-end entry point that sets up, loads and reconciles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.analytics.reconciliation import reconcile_line_counts
from tallyhouse.functions.coercion import TimestampParser, read_time
from tallyhouse.operators.registry import build_daily_rule_request, get_new_rules
from tallyhouse.plans.load import load_folder
from tallyhouse.plans.views import serve_views
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.tables import CORE_TABLES, FACTS, REGISTRY, RUN_LOG


def set_up(warehouse: Warehouse) -> None:
    """Create the tables, the daily file rule and the views, preserving existing tables and rules."""
    with warehouse.change() as txn:
        for table in CORE_TABLES:
            txn.create(table)
        _add_rules(txn, build_daily_rule_request(warehouse.spark))
    serve_views(warehouse)


def register_rules(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add the requested rules and return the full registry, with added rules flagged `is_new`."""
    with warehouse.change() as txn:
        existing_rules = txn.read(REGISTRY).selectExpr(
            "name_pattern", "false AS is_new"
        )
        _add_rules(txn, requests)
    return (
        txn.read(REGISTRY)
        .join(existing_rules, "name_pattern", "left")
        .fillna({"is_new": True})
    )


def full_run(
    warehouse: Warehouse, folder: str, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Set up the warehouse, load a folder, and reconcile run-log line counts with the facts."""
    set_up(warehouse)
    load_folder(warehouse, folder, time_reader)
    version = warehouse.version()
    return reconcile_line_counts(version.read(RUN_LOG), version.read(FACTS))


def _add_rules(txn: Transaction, requests: DataFrame) -> None:
    # Evaluate each pattern once so that an invalid regex fails this job, not every later load.
    pattern_compiles = expr("regexp_count(expected_cols, name_pattern) >= 0")
    existing_rules = txn.read(REGISTRY)
    rules = existing_rules.unionByName(
        get_new_rules(existing_rules, requests).filter(pattern_compiles)
    )
    txn.overwrite(REGISTRY, rules)
