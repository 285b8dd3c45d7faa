"""The file ledger, which tracks load status with one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from tallyhouse.operators.running import next_value, running_sum, with_window_columns

PROCESSING = "PROCESSING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

MAX_MESSAGE_LENGTH = 300


def apply_status_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert status events into the ledger in `event_id` order.

    Each file keeps its first path and start time; all other fields come from its latest event.
    The existing row is treated as the earliest event, so the upsert is a single aggregation.
    """
    existing = ledger.selectExpr(
        "*", "struct(false AS is_event, 0L AS event_id) AS sequence"
    )
    updates = events.selectExpr(
        "file_name",
        "file_path",
        "file_size",
        "coalesce(row_count, 0) AS row_count",
        "status",
        f"left(error_message, {MAX_MESSAGE_LENGTH}) AS error_message",
        "event_at AS started_at",
        "event_at AS ingested_at",
        "struct(true AS is_event, event_id) AS sequence",
    )
    merged = (
        existing.unionByName(updates)
        .groupBy("file_name")
        .agg(
            min_by(struct("file_path", "started_at"), "sequence").alias("first"),
            max_by(
                struct("file_size", "row_count", "status", "error_message"), "sequence"
            ).alias("last"),
            max_by("ingested_at", "sequence").alias("ingested_at"),
        )
    )
    return merged.select(
        "file_name", "first.file_path", "last.*", "first.started_at", "ingested_at"
    )


def get_loaded_files(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("status") == SUCCESS)


def pair_load_attempts(events: DataFrame) -> DataFrame:
    """Pair each start event with the next event for the same file. Expects deduplicated events.

    An attempt is `OPEN` if there is no next event, and `ABANDONED` if the next is another start.
    """
    status_events = events.selectExpr(
        "event_id",
        "file_name",
        f"int(status = '{PROCESSING}') AS starts",
        "struct(status, event_at) AS step",
    )
    paired = with_window_columns(
        status_events,
        ["file_name"],
        ["event_id"],
        number=running_sum("starts"),
        next=next_value("step"),
    )
    is_finished = f"next.status IN ('{SUCCESS}', '{FAILED}')"
    return paired.filter("starts = 1").selectExpr(
        "event_id",
        "file_name",
        "int(number) AS attempt_no",
        "step.event_at AS started_at",
        f"CASE WHEN {is_finished} THEN next.status WHEN next IS NULL THEN 'OPEN' ELSE 'ABANDONED' END"
        " AS outcome",
        f"CASE WHEN {is_finished} THEN unix_micros(next.event_at) - unix_micros(step.event_at) END"
        " AS duration_us",
    )
