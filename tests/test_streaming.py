"""Tests for streaming output across micro-batches and for crash recovery."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import set_up
from tallyhouse.execution import materialize
from tallyhouse.streaming.attempts import ATTEMPTS, track_attempts
from tallyhouse.streaming.landing import watch_folder
from tallyhouse.streaming.quality import (
    CLEAN_LINES,
    FILE_COUNTS,
    LINE_OUTCOMES,
    route_lines,
    track_file_counts,
)
from tallyhouse.streaming.sales import LIVE_SALES, track_latest_sales, track_store_days
from tallyhouse.streaming.sink import run_available_now
from tallyhouse.tables import (
    FACTS,
    LEDGER,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    STATUS_EVENTS,
    DAILY_SUMMARY,
)
from tests.support import (
    make_csv_text,
    make_df,
    write_landing_files,
    make_csv_line,
    collect_sorted_rows,
    parse_utc,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends source rows and runs a streaming job on all available data."""
    source_dir = str(tmp_path / "inbox")

    def append_and_run(job, *rows, table=STAGING) -> None:
        if rows:
            make_df(spark, table.schema, rows).write.mode("append").parquet(source_dir)
        run_available_now(
            job(spark.readStream.schema(table.schema).parquet(source_dir), warehouse)
        )

    return append_and_run


def crash(_warehouse) -> None:
    raise RuntimeError("power cut, made up for the test")


def test_committed_batch_is_not_reapplied_after_crash(warehouse, deliver):
    deliver(route_lines, ("f", 5, make_csv_line("a")))
    warehouse.on_publish.add(crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(route_lines, ("f", 2, make_csv_line("b")), ("f", 3, make_csv_line("")))
    warehouse.on_publish.remove(crash)
    deliver(route_lines)

    assert collect_sorted_rows(warehouse.read(LINE_OUTCOMES)) == [
        ("f", "NULL_TRANSACTION_ID", 1, 3),
        ("f", "VALID", 2, 2),
    ]
    assert collect_sorted_rows(warehouse.read(CLEAN_LINES), "line_no") == [(2,), (5,)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "line_no", "raw_data") == [
        (3, make_csv_line(""))
    ]


def test_duplicates_are_counted_across_batches(warehouse, deliver):
    file_name = "sales_day_1.csv"
    deliver(
        track_file_counts,
        (file_name, 1, make_csv_line("a")),
        ("other", 1, make_csv_line("a")),
    )
    assert collect_sorted_rows(warehouse.read(FILE_COUNTS))[1] == (
        file_name,
        1,
        1,
        0,
        0,
        0,
    )
    deliver(
        track_file_counts,
        (file_name, 2, make_csv_line("a", "2020-01-01")),
        (file_name, 3, "TOTAL"),
    )
    assert collect_sorted_rows(warehouse.read(FILE_COUNTS)) == [
        ("other", 1, 1, 0, 0, 0),
        (file_name, 3, 2, 1, 1, 1),
    ]


def test_timestamp_tie_keeps_earliest_line_regardless_of_arrival_order(
    warehouse, deliver
):
    deliver(track_latest_sales, ("b", 1, make_csv_line("t", price="1")))
    deliver(track_latest_sales, ("a", 2, make_csv_line("t", price="2")))
    deliver(track_latest_sales, ("a", 3, make_csv_line("t", price="3")))
    assert collect_sorted_rows(warehouse.read(LIVE_SALES), "price", "line_count") == [
        (Decimal(2), 3)
    ]


def test_batch_with_many_files_filters_ids_with_broadcast_semi_join(
    deliver, configure, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deliver(track_file_counts, ("earlier", 1, make_csv_line("t")))
    monkeypatch.setattr(
        "tallyhouse.streaming.quality.materialize", explain_and_materialize
    )
    deliver(track_file_counts, *((f"f{n}", 1, make_csv_line("t")) for n in range(600)))
    assert re.search(
        r"BroadcastHashJoin \[source_file.*LeftSemi", capsys.readouterr().out
    )


def test_correction_retracts_sale_from_previous_daily_summary(warehouse, deliver):
    deliver(track_store_days, ("f", 1, make_csv_line("t", store="wrong")))
    assert collect_sorted_rows(
        warehouse.read(DAILY_SUMMARY), "store_id", "total_units"
    ) == [("wrong", 1)]
    deliver(
        track_store_days,
        ("f", 2, make_csv_line("t", "2030-01-01", "right", quantity=4)),
    )
    assert collect_sorted_rows(
        warehouse.read(DAILY_SUMMARY), "store_id", "total_units"
    ) == [("right", 4)]


def test_late_event_renumbers_and_closes_attempts(warehouse, deliver):
    def make_event(event_id: int, status: str) -> tuple:
        return (
            event_id,
            "f",
            "/f",
            1,
            status,
            None,
            None,
            parse_utc(f"2026-01-01T00:00:0{event_id}"),
        )

    def read_attempts() -> list:
        return collect_sorted_rows(
            warehouse.read(ATTEMPTS), "event_id", "attempt_no", "outcome", "duration_us"
        )

    deliver(track_attempts, make_event(3, "PROCESSING"), table=STATUS_EVENTS)
    assert read_attempts() == [(3, 1, "OPEN", None)]
    late_events = [
        make_event(1, "PROCESSING"),
        make_event(3, "PROCESSING"),
        make_event(5, "FAILED"),
    ]
    deliver(track_attempts, *late_events, table=STATUS_EVENTS)
    assert read_attempts() == [(1, 1, "ABANDONED", None), (3, 2, "FAILED", 2_000_000)]


def test_watch_folder_loads_files_exactly_once_despite_crash(warehouse, tmp_path):
    set_up(warehouse)
    files = {
        "sales_day_1.csv": make_csv_text(make_csv_line("a"), "TOTAL"),
        "sales_day_2.csv": "",
    }
    landing_dir = write_landing_files(
        tmp_path / "in box", files | {"note at 10:30.txt": "ignored"}
    )
    write_landing_files(
        tmp_path / "in box" / "day=9",
        {"sales_day_9.csv": make_csv_text(make_csv_line("nested"))},
    )
    warehouse.on_publish.add(crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(watch_folder(warehouse, landing_dir))
    warehouse.on_publish.remove(crash)
    write_landing_files(
        tmp_path / "in box",
        {"sales_day_3.csv": make_csv_text(make_csv_line("a", "2026-01-03"))},
    )
    run_available_now(watch_folder(warehouse, landing_dir))

    assert collect_sorted_rows(warehouse.read(LEDGER), "file_name", "status") == [
        ("sales_day_1.csv", "SUCCESS"),
        ("sales_day_2.csv", "FAILED"),
        ("sales_day_3.csv", "SUCCESS"),
    ]
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "run_id", "raw_count") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(warehouse.read(FACTS), "source_file") == [
        ("sales_day_3.csv",)
    ]
    assert warehouse.read(QUARANTINE).count() == 1


def test_watch_folder_reloads_only_corrected_or_resized_files(warehouse, tmp_path):
    def ingest_files(files: dict[str, str]) -> list[tuple]:
        run_available_now(
            watch_folder(warehouse, write_landing_files(tmp_path / "in", files))
        )
        return collect_sorted_rows(warehouse.read(LEDGER), "status", "row_count")

    set_up(warehouse)
    valid_csv = make_csv_text(make_csv_line("a"))
    bad_header_csv = valid_csv.replace("sku", "SKU")
    initial_files = {
        "sales_day_1.csv": bad_header_csv,
        "sales_day_2.csv": make_csv_text(make_csv_line("b")),
    }
    assert ingest_files(initial_files) == [("FAILED", 0), ("SUCCESS", 1)]
    version = warehouse.version().number
    ingest_files({})
    assert warehouse.version().number == version
    updated_files = {
        "sales_day_1.csv": valid_csv,
        "sales_day_2.csv": make_csv_text(make_csv_line("b"), make_csv_line("c")),
    }
    assert ingest_files(updated_files) == [("SUCCESS", 1), ("SUCCESS", 2)]
    assert warehouse.read(FACTS).count() == 3
