"""Jobs that correct data written by earlier loads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.analytics.products import build_product_catalog
from tallyhouse.execution import materialize, run_concurrently
from tallyhouse.functions.coercion import TimestampParser, read_time
from tallyhouse.operators.admission import find_resized_files
from tallyhouse.operators.attempts import (
    count_released_as_valid,
    drop_stale_rejects,
    get_latest_attempts,
    recount_errors,
)
from tallyhouse.operators.ledger import FAILED, SUCCESS
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.merge import (
    MERGE_KEY,
    union_versions,
    compare_redelivered_sales,
    deduplicate_versions,
)
from tallyhouse.operators.quarantine import backfill_missing_names
from tallyhouse.operators.staging import filter_lines_by_ids
from tallyhouse.operators.validation import clean_sales, get_valid_sales
from tallyhouse.plans.load import validate_staged_lines, load_files
from tallyhouse.plans.writes import upsert_sales
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.warehouse import Transaction, Version, Warehouse
from tallyhouse.tables import (
    FACTS,
    FILE_COUNT_COLUMNS,
    LEDGER,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    Table,
)


def reload_resized(
    warehouse: Warehouse, folder: str, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Reload only the files redelivered with a different size, and report the changes per file.

    Facts are never deleted, so sales missing from a redelivery remain and count as `orphan_facts`.
    """
    before = warehouse.version()
    resized = find_resized_files(
        list_files(warehouse.spark, folder), before.read(LEDGER)
    )
    outcomes = load_files(warehouse, resized, time_reader)
    attempted = outcomes.filter(col("outcome").isin(SUCCESS, FAILED))
    reloaded = Lookup(
        attempted.filter(col("outcome") == SUCCESS).selectExpr(
            "file_name AS source_file"
        )
    )
    after = warehouse.version()
    lines = reloaded.join(after.read(STAGING), ["source_file"], "left_semi")
    sales = get_valid_sales(validate_staged_lines(after, lines, time_reader))
    change_counts = compare_redelivered_sales(before.read(FACTS), sales, reloaded)
    return (
        attempted.join(resized.select("file_name", "old_size", "old_rows"), "file_name")
        .selectExpr(
            "file_name",
            "old_size",
            "file_size AS new_size",
            "outcome AS status",
            "old_rows",
            "row_count AS new_rows",
        )
        .join(
            change_counts.withColumnRenamed("source_file", "file_name"),
            "file_name",
            "left",
        )
        .fillna(0)
    )


def roll_back_file(
    warehouse: Warehouse,
    file_name: str,
    earlier: Version | None = None,
    time_reader: TimestampParser = read_time,
) -> DataFrame:
    """Roll back the facts loaded from a file, and report each as `RESTORED` or `DELETED`.

    Superseded versions are restored from other files' staged lines and, if given, from the facts
    of an `earlier` version. The file's staged and quarantined lines are deleted, but it remains
    recorded as loaded with zero rows, so counts still reconcile and the next load skips it.
    """
    is_from_file = col("source_file") == file_name
    with warehouse.change() as txn:
        affected_ids = Lookup(txn.read(FACTS).filter(is_from_file).select(MERGE_KEY))
        lines = filter_lines_by_ids(
            txn.read(STAGING).filter(~is_from_file), affected_ids
        )
        old_facts = earlier.read(FACTS) if earlier else txn.read(FACTS, files=[])
        superseded = union_versions(
            affected_ids.join_unique(
                old_facts.filter(~is_from_file), [MERGE_KEY], "left_semi"
            ),
            get_valid_sales(validate_staged_lines(txn, lines, time_reader)),
        )
        restored = materialize(deduplicate_versions(superseded))
        run_concurrently(
            warehouse.spark,
            lambda: txn.delete(FACTS, is_from_file),
            lambda: txn.delete(STAGING, is_from_file),
            lambda: txn.delete(QUARANTINE, is_from_file),
            lambda: _reset_counts(
                txn, RUN_LOG, "source_file", file_name, FILE_COUNT_COLUMNS
            ),
            lambda: _reset_counts(txn, LEDGER, "file_name", file_name, ["row_count"]),
        )
        txn.append(FACTS, restored.withColumn("processed_at", lit(txn.time)))
    return affected_ids.table.join(restored, MERGE_KEY, "left").selectExpr(
        MERGE_KEY,
        "IF(sold_at IS NULL, 'DELETED', 'RESTORED') AS action",
        f"* EXCEPT ({MERGE_KEY})",
    )


def reprocess_missing_name_rejects(warehouse: Warehouse) -> DataFrame:
    """Backfill lines rejected for a missing name, and move those that now pass into the facts.

    In the run log, each released line is recounted as valid for the attempt that rejected it.
    """
    with warehouse.change() as txn:
        catalog = build_product_catalog(txn.read(FACTS))
        backfilled = materialize(backfill_missing_names(txn.read(QUARANTINE), catalog))
        released = clean_sales(backfilled).filter("error_reason IS NULL")
        ids = released.select("id")
        files = released.select("source_file")
        run_concurrently(
            warehouse.spark,
            lambda: upsert_sales(txn, get_valid_sales(released)),
            lambda: txn.update(
                QUARANTINE,
                ids,
                lambda quarantine: quarantine.join(ids, "id", "left_anti"),
            ),
            lambda: txn.update(
                RUN_LOG,
                files,
                lambda run_log: count_released_as_valid(run_log, released),
            ),
        )
    return backfilled.selectExpr(
        "id",
        MERGE_KEY,
        "sku",
        "current_name AS sku_name",
        "error_reason AS remaining_reason",
        "error_reason IS NULL AS released",
    )


def purge_superseded_attempts(warehouse: Warehouse) -> DataFrame:
    """Keep only each file's latest attempt in the run log and quarantine; return the corrected log."""
    with warehouse.change() as txn:
        attempts = materialize(get_latest_attempts(txn.read(RUN_LOG)))
        corrected = materialize(recount_errors(attempts, txn.read(QUARANTINE)))
        retried = corrected.filter("stale_quarantine_rows > 0")
        run_concurrently(
            warehouse.spark,
            lambda: txn.overwrite(RUN_LOG, corrected),
            lambda: txn.update(
                QUARANTINE,
                retried.select("source_file"),
                lambda quarantine: drop_stale_rejects(quarantine, retried),
            ),
        )
    return corrected


def _reset_counts(
    txn: Transaction,
    table: Table,
    key_col: str,
    file_name: str,
    count_cols: Iterable[str],
) -> None:
    zeroed = {
        c: when(col(key_col) == file_name, 0).otherwise(col(c)) for c in count_cols
    }
    keys = txn.spark.range(1).select(lit(file_name).alias(key_col))
    txn.update(table, keys, lambda df: df.withColumns(zeroed))
