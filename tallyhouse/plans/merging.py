"""Jobs that merge staged sales into the fact table, each returning a different report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.execution import materialize, materialize_as_table, run_concurrently
from tallyhouse.operators.constraints import (
    count_constraint_violations,
    parse_staged_lines,
)
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.operators.merge import MERGE_KEY, VERSION_COLUMNS, build_change_images
from tallyhouse.operators.summary import (
    build_restatements,
    compute_store_day_deltas,
    aggregate_store_days,
)
from tallyhouse.plans.writes import (
    apply_fact_changes,
    find_fact_changes,
    restate_summary,
    upsert_sales,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import FACTS, DAILY_SUMMARY


def merge_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Upsert sales and return the resulting facts, labelled `INSERTED`, `UPDATED` or `KEPT`."""
    with warehouse.change() as txn:
        changes = upsert_sales(txn, materialize_as_table(sales))
    updated_keys = Lookup(
        changes.filter("stored IS NOT NULL").selectExpr(MERGE_KEY, "true AS was_stored")
    )
    action = (
        when(col("was_stored"), "UPDATED")
        .when(col("processed_at") == txn.time, "INSERTED")
        .otherwise("KEPT")
    )
    merged = updated_keys.join_unique(txn.read(FACTS), [MERGE_KEY], "left")
    return merged.select(MERGE_KEY, *VERSION_COLUMNS, action.alias("action"))


def rebuild_store_summary(warehouse: Warehouse) -> DataFrame:
    """Fully rebuild the store-day summary table from the facts and return it."""
    with warehouse.change() as txn:
        txn.overwrite(DAILY_SUMMARY, aggregate_store_days(txn.read(FACTS)))
    return txn.read(DAILY_SUMMARY)


def merge_and_restate(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Upsert sales, incrementally update the summary table, and return the restated figures.

    The summary must already be up to date with the facts.
    """
    with warehouse.change() as txn:
        old_summary = txn.read(DAILY_SUMMARY)
        sales = materialize_as_table(sales)
        changes = materialize(find_fact_changes(txn, sales, *VERSION_COLUMNS))
        deltas = materialize(compute_store_day_deltas(build_change_images(changes)))
        run_concurrently(
            warehouse.spark,
            lambda: apply_fact_changes(txn, changes),
            lambda: restate_summary(txn, deltas),
        )
    return build_restatements(old_summary, txn.read(DAILY_SUMMARY), deltas)


def publish_clean_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert the staged files that satisfy all fact table constraints, and report on every file.

    Each file is all-or-nothing. Use this for feeds that are validated upstream and never send
    corrections.
    """
    with warehouse.change() as txn:
        parsed = materialize(parse_staged_lines(lines))
        report = materialize(count_constraint_violations(parsed, txn.read(FACTS)))
        clean_files = report.filter("publishable").select("source_file")
        clean_rows = join_lookup(
            parsed.filter("is_candidate"), clean_files, ["source_file"], "left_semi"
        )
        txn.append(FACTS, clean_rows.withColumn("processed_at", lit(txn.time)))
    return report
