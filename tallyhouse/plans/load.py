"""Load landed files into the staging, quarantine, fact, run log and ledger tables.

Pending files are processed as a batch in a single plan, with two commits. The first marks the
files as `PROCESSING` in the ledger. The second commits their data and final statuses atomically,
so a load that is interrupted at any point is safe to rerun. A file that cannot be fully read, is
not UTF-8 or has the wrong header fails without affecting the others, and none of its rows load.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, format_string, lit, when

from tallyhouse.execution import (
    materialize,
    materialize_as_table,
    run_concurrently,
    scratch_scope,
)
from tallyhouse.feed import FIELD_COUNT
from tallyhouse.functions.coercion import TimestampParser, read_time
from tallyhouse.operators.admission import PENDING, header_matches, screen_files
from tallyhouse.operators.ledger import FAILED, PROCESSING, SUCCESS
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.metrics import compute_file_counts, with_empty_files
from tallyhouse.operators.registry import route_files
from tallyhouse.operators.validation import (
    check_field_count,
    check_fields,
    validate_lines,
    get_rejected_lines,
    get_valid_sales,
)
from tallyhouse.plans.writes import (
    log_attempts,
    quarantine_rejects,
    record_events,
    unstage_files,
    upsert_sales,
)
from tallyhouse.sources.landing import (
    FILES_PER_PAGE,
    ScannedFiles,
    list_files,
    scan_files,
)
from tallyhouse.sources.warehouse import Transaction, Version, Warehouse
from tallyhouse.tables import LEDGER, REGISTRY, RUN_LOG, STAGING

_UNREADABLE_MESSAGE = "the file is gone or could not be read to its end"
_NOT_UTF8_MESSAGE = "the file is not UTF-8"
_EMPTY_FILE_MESSAGE = "the file is empty"
_BAD_HEADER_MESSAGE = "the header must be '%s' but is '%s'"


@dataclass(frozen=True)
class LoadBatch:
    """A batch of pending files: their rows from `screen_listed_files` and their sizes by path."""

    pending: DataFrame
    sizes: Mapping[str, int]

    def announce(self, txn: Transaction) -> None:
        """Mark the files as `PROCESSING` in the ledger."""
        statuses = self.pending.selectExpr(
            "*",
            f"'{PROCESSING}' AS status",
            "0L AS row_count",
            "string(NULL) AS error_message",
        )
        _record_statuses(txn, statuses)

    @scratch_scope()
    def write(self, txn: Transaction, time_reader: TimestampParser = read_time) -> None:
        """Write the files' data and their final statuses."""
        parse = partial(check_fields, time_reader=time_reader)
        scanned = scan_files(
            txn.spark, self.sizes, parse, partial(_with_statuses, self.pending)
        )
        file_count, line_count = (
            scanned.files().agg(count_if(_is_admitted()), F.sum("row_count")).first()
        )
        if not file_count:
            _record_statuses(txn, scanned.files())
            return
        files, lines = _get_admitted_files_and_lines(scanned)
        validated = check_field_count(lines, col("column_count"))
        run_concurrently(
            txn.spark,
            lambda: _write_validated_lines(
                txn, validated, files, most_lines=line_count, most_files=file_count
            ),
            lambda: _stage_lines(txn, lines, files),
            lambda: _record_statuses(txn, scanned.files()),
        )

    @scratch_scope()
    def stage(self, txn: Transaction) -> None:
        """Replace the staged lines of files that pass the file checks, writing no other table."""
        scanned = scan_files(
            txn.spark, self.sizes, judge=partial(_with_statuses, self.pending)
        )
        files, lines = _get_admitted_files_and_lines(scanned)
        _stage_lines(txn, lines, files)


def load_folder(
    warehouse: Warehouse, folder: str, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Load a folder's pending CSV files (non-recursively) and return the outcome of every file."""
    return load_files(warehouse, list_files(warehouse.spark, folder), time_reader)


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    time_reader: TimestampParser = read_time,
    files_per_load: int = FILES_PER_PAGE,
) -> DataFrame:
    """Load the pending files in a file listing. Nothing is written if none are pending.

    Returns one row per file with `row_count`, `error_message` and an `outcome`: `NOT_CSV`,
    `SKIPPED`, `UNKNOWN_TYPE`, `FAILED` or `SUCCESS`.
    """
    # Each transaction builds on the last, so this job fails if another loads the files concurrently.
    current = warehouse.version()
    screened = screen_listed_files(current, files)
    for batch in plan_loads(screened, files_per_load):
        with warehouse.change(after=current) as status_txn:
            batch.announce(status_txn)
        with warehouse.change(after=status_txn) as current:
            batch.write(current, time_reader)
    ledger = current.read(LEDGER).selectExpr(
        "file_name", f"'{PENDING}' AS decision", "status", "row_count", "error_message"
    )
    return screened.join(ledger, ["file_name", "decision"], "left").selectExpr(
        "file_name",
        "file_size",
        "coalesce(status, decision) AS outcome",
        "coalesce(row_count, 0) AS row_count",
        "error_message",
    )


def stage_folder(warehouse: Warehouse, folder: str) -> None:
    """Stage a folder's loadable files, leaving the rest of the load to `process_staged`."""
    with warehouse.change() as txn:
        for batch in plan_loads(
            screen_listed_files(txn, list_files(warehouse.spark, folder))
        ):
            batch.stage(txn)


def screen_listed_files(version: Version, files: DataFrame) -> DataFrame:
    """Check the listed files against the registry and ledger to determine which are pending."""
    return materialize(
        screen_files(files, version.read(REGISTRY), version.read(LEDGER))
    )


def plan_loads(
    screened: DataFrame, files_per_load: int = FILES_PER_PAGE
) -> Iterator[LoadBatch]:
    """Split the pending files into batches, because Spark's readers take their paths as a list.

    One batch is usually enough. Batches are ordered by file name, so splitting gives the same result.
    """
    file_name = col("file_name")
    pending = screened.filter(col("decision") == PENDING)
    remaining = pending
    while (
        page := remaining.select(file_name, "file_path", "file_size")
        .orderBy(file_name)
        .take(files_per_load)
    ):
        last_file_name = page[-1].file_name
        yield LoadBatch(
            remaining.filter(file_name <= last_file_name),
            {path: size for _, path, size in page},
        )
        if len(page) < files_per_load:
            return
        remaining = pending.filter(file_name > last_file_name)


def process_staged(
    warehouse: Warehouse, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Validate, quarantine, merge and log all staged files, and return the new run-log rows."""
    with scratch_scope(), warehouse.change() as txn:
        lines = txn.read(STAGING)
        validated = materialize_as_table(validate_staged_lines(txn, lines, time_reader))
        _write_validated_lines(txn, validated, lines.select("source_file").distinct())
    return txn.read(RUN_LOG).filter(col("run_at") == txn.time)


def validate_staged_lines(
    version: Version, lines: DataFrame, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Validate staged lines using the field count of their file's rule (default `FIELD_COUNT`)."""
    routed = route_files(lines, version.read(REGISTRY), name="source_file")
    return validate_lines(
        routed, expr(f"coalesce(column_count, {FIELD_COUNT})"), time_reader
    )


def failure_cause() -> Column:
    """Classify a load's `error_message` as `UNREADABLE`, `NOT_UTF8` or `BAD_HEADER`."""
    message = col("error_message")
    return (
        when(message == _UNREADABLE_MESSAGE, "UNREADABLE")
        .when(message == _NOT_UTF8_MESSAGE, "NOT_UTF8")
        .when(message.isNotNull(), "BAD_HEADER")
    )


def _with_statuses(pending: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the file's final status to each split, plus one row for each file that yielded no lines."""
    error_message = (
        when(expr("NOT coalesce(is_whole, file_size = 0)"), _UNREADABLE_MESSAGE)
        .when(~col("is_utf8"), _NOT_UTF8_MESSAGE)
        .when(col("header").isNull(), _EMPTY_FILE_MESSAGE)
        .when(
            ~header_matches(),
            format_string(_BAD_HEADER_MESSAGE, "expected_cols", "header"),
        )
    )
    return (
        pending.join(splits, "file_name", "left")
        .fillna({"is_first": True})
        .withColumn("error_message", error_message)
        .selectExpr(
            "*",
            f"IF(error_message IS NULL, '{SUCCESS}', '{FAILED}') AS status",
            "IF(error_message IS NULL, data_lines, 0) AS row_count",
        )
    )


def _is_admitted() -> Column:
    return col("status") == SUCCESS


def _get_admitted_files_and_lines(scanned: ScannedFiles) -> tuple[DataFrame, DataFrame]:
    """Return the files that passed all checks, as `source_file`, and their data lines."""
    files = (
        scanned.files().filter(_is_admitted()).selectExpr("file_name AS source_file")
    )
    splits = Lookup(
        scanned.numbering(_is_admitted(), "column_count"), is_materialized=True
    )
    return files, scanned.data_lines(splits)


def _record_statuses(txn: Transaction, statuses: DataFrame) -> None:
    event_columns = {"event_id": expr("0L"), "event_at": lit(txn.time)}
    record_events(txn, statuses.withColumns(event_columns))


def _stage_lines(txn: Transaction, lines: DataFrame, files: DataFrame) -> None:
    unstage_files(txn, files)
    txn.append(STAGING, lines, clustered=True)


def _write_validated_lines(
    txn: Transaction,
    validated: DataFrame,
    files: DataFrame,
    most_lines: float = math.inf,
    most_files: float = math.inf,
) -> None:
    """Write the facts, quarantine rows and run-log counts for materialized, validated lines."""
    run_concurrently(
        txn.spark,
        lambda: upsert_sales(txn, get_valid_sales(validated)),
        lambda: quarantine_rejects(txn, get_rejected_lines(validated), most_lines),
        lambda: log_attempts(
            txn, with_empty_files(compute_file_counts(validated), files), most_files
        ),
    )
