"""Table writes shared by the jobs. Each runs inside an uncommitted `Transaction`."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ledger import apply_status_events
from tallyhouse.operators.lookup import join_lookup, prune_by_keys
from tallyhouse.operators.merge import MERGE_KEY, compute_fact_changes
from tallyhouse.operators.running import running_row_number, with_window_columns
from tallyhouse.operators.summary import STORE_DAY_KEYS, apply_deltas
from tallyhouse.sources.warehouse import DATA_FILE, DATA_ROW, Transaction
from tallyhouse.tables import (
    FACTS,
    LEDGER,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    DAILY_SUMMARY,
    Table,
)


def record_events(txn: Transaction, events: DataFrame) -> None:
    """Apply status events to the ledger table."""
    txn.update(
        LEDGER,
        events.select("file_name"),
        lambda ledger: apply_status_events(ledger, events),
    )


def unstage_files(txn: Transaction, files: DataFrame) -> None:
    """Delete the staged lines of `files`, whose `source_file` values must be distinct."""
    source_files = files.select("source_file")
    if data_files := txn.files_holding(STAGING, source_files):
        remaining_lines = join_lookup(
            txn.read(STAGING, data_files), source_files, ["source_file"], "left_anti"
        )
        txn.replace(STAGING, data_files, remaining_lines)


def quarantine_rejects(
    txn: Transaction, rejected: DataFrame, max_rows: float = math.inf
) -> None:
    """Append rejected lines to the quarantine table, with an id and a rejection timestamp."""
    timestamped = rejected.withColumn("quarantined_at", lit(txn.time))
    _append_with_ids(txn, QUARANTINE, "id", timestamped, max_rows)


def log_attempts(
    txn: Transaction, counts: DataFrame, max_rows: float = math.inf
) -> None:
    """Append per-file counts to the run log."""
    timestamped = counts.withColumn("run_at", lit(txn.time))
    _append_with_ids(txn, RUN_LOG, "run_id", timestamped, max_rows)


def find_fact_changes(
    txn: Transaction, sales: DataFrame, *stored_columns: str
) -> DataFrame:
    """Run `compute_fact_changes` on materialized sales, including `stored_columns` in `stored`."""
    columns = dict.fromkeys(
        [MERGE_KEY, "sold_at", DATA_FILE, DATA_ROW, *stored_columns]
    )
    return compute_fact_changes(
        find_merge_candidates(txn, FACTS, sales).select(*columns), sales
    )


def find_merge_candidates(
    txn: Transaction,
    table: Table,
    sales: DataFrame,
    data_files: Sequence[str] | None = None,
) -> DataFrame:
    """Return a superset of the existing rows that match `sales` on the merge key.

    Each row includes its data file and row position. `sales` must be materialized.
    """
    existing_rows = txn.read_located(table, data_files)
    return (
        prune_by_keys(existing_rows, sales.select(MERGE_KEY))
        if txn.files_of(table)
        else existing_rows
    )


def apply_fact_changes(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Upsert and return the changed facts, setting `processed_at` on those rows only."""
    return txn.upsert(FACTS, changes.withColumn("processed_at", lit(txn.time)))


def upsert_sales(txn: Transaction, sales: DataFrame) -> DataFrame:
    """Upsert materialized sales and return the changed facts. `stored` is null for inserts."""
    return apply_fact_changes(txn, find_fact_changes(txn, sales))


def restate_summary(txn: Transaction, deltas: DataFrame) -> None:
    """Apply store-day deltas to the summary table."""
    txn.update(
        DAILY_SUMMARY,
        deltas.select(*STORE_DAY_KEYS),
        lambda summary: apply_deltas(summary, deltas),
    )


def _append_with_ids(
    txn: Transaction, table: Table, id_column: str, df: DataFrame, max_rows: float
) -> None:
    """Append rows in clustered order, with consecutive ids starting after the current maximum.

    `max_rows` is a known upper bound on the number of rows in `df`.
    """
    max_id = lit(0)
    if txn.files_of(table):
        max_id = txn.read(table).selectExpr(f"coalesce(max({id_column}), 0)").scalar()
    numbered = with_window_columns(
        df, [], table.cluster_by, max_rows, number=running_row_number()
    )
    txn.append(
        table, numbered.withColumn(id_column, max_id + col("number")), clustered=True
    )
