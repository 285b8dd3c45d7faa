"""A live view of load attempts, built from status events that may be out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.execution import materialize, run_concurrently
from tallyhouse.operators.ledger import pair_load_attempts
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.sink import build_warehouse_writer
from tallyhouse.tables import Table

SEEN_EVENTS = Table(
    "live_status_events",
    {
        "event_id": "bigint",
        "file_name": "string",
        "status": "string",
        "event_at": "timestamp",
    },
    cluster_by=("file_name", "event_id"),
)

ATTEMPTS = Table(
    "live_load_attempts",
    {
        "event_id": "bigint",
        "file_name": "string",
        "attempt_no": "int",
        "started_at": "timestamp",
        "outcome": "string",
        "duration_us": "bigint",
    },
    cluster_by=("file_name", "event_id"),
)


def track_attempts(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `ATTEMPTS` from a stream of status events.

    A late event can renumber all attempts for its file, so each file in a batch is recomputed
    from its full event history. Other files are unaffected.
    """
    return build_warehouse_writer(
        SEEN_EVENTS.conform(events), warehouse, "attempts", _update_load_attempts
    )


def _update_load_attempts(change: Transaction, batch: DataFrame) -> None:
    batch = materialize(batch.distinct())
    batch_files = Lookup(batch.select("file_name").distinct())
    seen_events_df = batch_files.join(
        change.read(SEEN_EVENTS), ["file_name"], "left_semi"
    )
    new_events_df = batch.join(seen_events_df, "event_id", "left_anti")

    def recompute_attempts(existing_df: DataFrame) -> DataFrame:
        attempts_df = pair_load_attempts(seen_events_df.unionByName(new_events_df))
        return batch_files.join(existing_df, ["file_name"], "left_anti").unionByName(
            attempts_df
        )

    run_concurrently(
        change.spark,
        lambda: change.append(SEEN_EVENTS, new_events_df),
        lambda: change.update(ATTEMPTS, batch_files.table, recompute_attempts),
    )
