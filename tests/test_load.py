"""End-to-end load tests using hand-written input files and manually computed expected results."""

from datetime import date
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest

from tallyhouse import Warehouse, full_run, load_folder, set_up
from tallyhouse.feed import HEADER
from tallyhouse.functions.free_form_time import read_free_form_time
from tallyhouse.operators.registry import route_files, build_rule_request
from tallyhouse.plans.corrections import purge_superseded_attempts
from tallyhouse.plans.export import export_daily_files
from tallyhouse.plans.load import (
    failure_cause,
    load_files,
    process_staged,
    stage_folder,
)
from tallyhouse.plans.setup import register_rules
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.warehouse import ConcurrentCommitError
from tallyhouse.tables import (
    CORE_TABLES,
    FACTS,
    LEDGER,
    QUARANTINE,
    REGISTRY,
    RUN_LOG,
    STAGING,
)
from tests.support import (
    make_csv_text,
    make_df,
    write_landing_files,
    make_csv_line,
    collect_sorted_rows,
    parse_utc,
)

# Synthetic data designed to cover every rejection reason and every merge outcome.
FILES = {
    "sales_day_1.csv": make_csv_text(
        "t1,2026-01-01T09:00:00,north,A,mug,2,10.00",
        "t1 ,2026-01-01T10:00:00, north,A,  mug ,3,10.005",
        "",
        "t2,2026-01-01T11:00:00,north,B,lamp,1,20.00",
        "t3,2026-01-01T12:00:00,south,C,belt,1,5.00",
        "t4,2026-01-01T23:30:00-05:00,south,C,belt,2,5.00",
        "t5,2026-01-01T13:00:00,,,cap,1,0.004",
        ",bad,north,A,mug,0,x",
        "t6,2026-02-30T00:00:00,north,A,mug,1,1.00",
        f"t7,2026-01-01T14:00:00,north,{'X' * 51},mug,1,1.00",
        "t8,2026-01-01T14:00:00,north,A, ,1,1.00",
        "t9,2026-01-01T14:00:00,north,A,mug,2.0,1.00",
        "t1,2026-01-01T14:00:00,north,A,mug,1,",
        't10,2026-01-01T14:00:00,north,A,"mug, blue",1,1.00',
        "t11,2026-01-01T14:00:00,north",
    ),
    "sales_day_10.csv": make_csv_text("t20,2026-01-02T08:00:00,west,D,pen,1,2.00"),
    "sales_day_2.csv": make_csv_text(
        "t2,2026-01-02T01:00:00,south,B,lamp,2,21.00",
        "t3,2026-01-01T08:00:00,north,C,belt,9,5.00",
        "t20,2026-01-02T08:00:00,north,D,pen,5,2.00",
        "t21,2026-01-02T09:00:00,north,D,pen,1,3.00",
        "t21,2026-01-02T09:00:00,north,D,pen,4,3.00",
    ),
    "sales_day_3.csv": make_csv_text(),
    "sales_day_4.csv": make_csv_text(make_csv_line("t30", "2026-01-04T09:00")).replace(
        "transaction_id", "id"
    ),
    "sales_day_5.csv": "",
    "returns.csv": make_csv_text(),
    "notes.txt": "ignored\n",
}

AUDIT_TIMESTAMP_COLUMNS = (
    "processed_at",
    "quarantined_at",
    "run_at",
    "started_at",
    "ingested_at",
)
JANUARY_1 = date(2026, 1, 1)
JANUARY_2 = date(2026, 1, 2)


def collect_tables(warehouse: Warehouse) -> dict[str, list]:
    """Collect the rows of each core table, excluding file paths and audit timestamps."""
    return {
        table.name: collect_sorted_rows(
            warehouse.read(table).drop("file_path", *AUDIT_TIMESTAMP_COLUMNS)
        )
        for table in CORE_TABLES
    }


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("first load [1]")
    warehouse = Warehouse(spark, str(root / "ware house [é%]"))
    return warehouse, full_run(warehouse, write_landing_files(root / "landing", FILES))


@pytest.fixture
def loaded(first_load, warehouse) -> Warehouse:
    """Return a per-test shallow clone of the warehouse after the first load."""
    with warehouse.change() as transaction:
        transaction.files.update(first_load[0].version().files)
    return warehouse


def test_row_counts_reconcile(first_load):
    assert collect_sorted_rows(first_load[1]) == [
        ("TOTAL", 20, 12, 8, 7, 5, 3),
        ("sales_day_1.csv", 14, 6, 8, 5, 1, 1),
        ("sales_day_10.csv", 1, 1, 0, 1, 0, 1),
        ("sales_day_2.csv", 5, 5, 0, 4, 1, 1),
        ("sales_day_3.csv", 0, 0, 0, 0, 0, 0),
    ]


def test_invalid_lines_are_quarantined_with_first_error_reason(loaded):
    assert collect_sorted_rows(
        loaded.read(QUARANTINE), "id", "line_no", "error_reason"
    ) == [
        (1, 7, "NULL_TRANSACTION_ID"),
        (2, 8, "INVALID_TIMESTAMP"),
        (3, 9, "SKU_TOO_LONG"),
        (4, 10, "NULL_SKU_NAME"),
        (5, 11, "INVALID_QUANTITY"),
        (6, 12, "INVALID_PRICE"),
        (7, 13, "COLUMN_COUNT_MISMATCH(8 cols, expected 7)"),
        (8, 14, "COLUMN_COUNT_MISMATCH(3 cols, expected 7)"),
    ]


def test_keeps_latest_valid_record_per_transaction(loaded):
    assert collect_sorted_rows(
        loaded.read(FACTS).drop("sold_at", "sku", "processed_at")
    ) == [
        ("t1", JANUARY_1, "north", "MUG", 3, Decimal("10.01"), "sales_day_1.csv"),
        ("t2", JANUARY_2, "south", "LAMP", 2, Decimal("21.00"), "sales_day_2.csv"),
        ("t20", JANUARY_2, "west", "PEN", 1, Decimal("2.00"), "sales_day_10.csv"),
        ("t21", JANUARY_2, "north", "PEN", 1, Decimal("3.00"), "sales_day_2.csv"),
        ("t3", JANUARY_1, "south", "BELT", 1, Decimal("5.00"), "sales_day_1.csv"),
        ("t4", JANUARY_2, "south", "BELT", 2, Decimal("5.00"), "sales_day_1.csv"),
        ("t5", JANUARY_1, "", "CAP", 1, Decimal("0.00"), "sales_day_1.csv"),
    ]


def test_invalid_files_fail_in_isolation_and_unknown_files_are_not_logged(loaded):
    assert collect_sorted_rows(
        loaded.read(LEDGER), "file_name", "status", "row_count"
    ) == [
        ("sales_day_1.csv", "SUCCESS", 14),
        ("sales_day_10.csv", "SUCCESS", 1),
        ("sales_day_2.csv", "SUCCESS", 5),
        ("sales_day_3.csv", "SUCCESS", 0),
        ("sales_day_4.csv", "FAILED", 0),
        ("sales_day_5.csv", "FAILED", 0),
    ]
    error_messages = dict(
        collect_sorted_rows(loaded.read(LEDGER), "file_name", "error_message")
    )
    assert "but is 'id,timestamp" in error_messages["sales_day_4.csv"]
    assert error_messages["sales_day_5.csv"] == "the file is empty"


def test_views_start_empty_and_refresh_after_load(spark, warehouse, tmp_path):
    set_up(warehouse)
    assert collect_sorted_rows(spark.table("vw_reconciliation")) == [(0, 0, 0, 0, 0)]
    assert collect_sorted_rows(spark.table("vw_file_reconciliation")) == []

    load_folder(warehouse, write_landing_files(tmp_path / "landing", FILES))
    assert collect_sorted_rows(spark.table("vw_reconciliation")) == [(20, 7, 8, 5, 3)]
    assert spark.sql("SELECT * FROM vw_store_daily_summary").collect() == [
        ("", JANUARY_1, Decimal("0.00"), 1, 1),
        ("north", JANUARY_1, Decimal("30.03"), 1, 3),
        ("north", JANUARY_2, Decimal("3.00"), 1, 1),
        ("south", JANUARY_1, Decimal("5.00"), 1, 1),
        ("south", JANUARY_2, Decimal("52.00"), 2, 4),
        ("west", JANUARY_2, Decimal("2.00"), 1, 1),
    ]


def test_rerun_is_idempotent(loaded, tmp_path):
    tables_before = collect_tables(loaded)
    set_up(loaded)
    outcomes_df = load_folder(loaded, write_landing_files(tmp_path / "landing", FILES))
    assert dict(collect_sorted_rows(outcomes_df.groupBy("outcome").count())) == {
        "SKIPPED": 4,
        "FAILED": 2,
        "UNKNOWN_TYPE": 1,
        "NOT_CSV": 1,
    }
    assert collect_tables(loaded) == tables_before


def test_modified_file_with_same_size_is_skipped_without_commit(loaded, tmp_path):
    modified_files = {
        "sales_day_1.csv": FILES["sales_day_1.csv"].replace("lamp", "lump")
    }
    version = loaded.version().number
    assert collect_sorted_rows(
        load_folder(loaded, write_landing_files(tmp_path / "in", modified_files)),
        "outcome",
    ) == [("SKIPPED",)]
    assert loaded.version().number == version


def test_corrected_file_loads_and_keeps_original_path_and_start_time(loaded, tmp_path):
    def get_ledger_entry():
        entry_df = loaded.read(LEDGER).filter("file_name = 'sales_day_4.csv'")
        return collect_sorted_rows(
            entry_df, "file_path", "started_at", "status", "error_message"
        )[0]

    path, started_at, _, _ = get_ledger_entry()
    load_folder(
        loaded,
        write_landing_files(
            tmp_path / "in", {"sales_day_4.csv": make_csv_text(make_csv_line("t30"))}
        ),
    )
    assert get_ledger_entry() == (path, started_at, "SUCCESS", None)


def test_reload_logs_new_attempt_and_purge_removes_superseded_attempt(loaded, tmp_path):
    resized_files = {
        "sales_day_1.csv": FILES["sales_day_1.csv"].replace(",2.0,", ",2,")
    }
    load_folder(loaded, write_landing_files(tmp_path / "in", resized_files))

    def get_attempts():
        run_log_df = loaded.read(RUN_LOG).filter("source_file = 'sales_day_1.csv'")
        return collect_sorted_rows(
            run_log_df, "run_id", "raw_count", "valid_count", "error_count"
        )

    assert get_attempts() == [(1, 14, 6, 8), (5, 14, 7, 7)]
    assert loaded.read(STAGING).count() == 20
    purge_superseded_attempts(loaded)
    assert get_attempts() == [(5, 14, 7, 7)]
    assert collect_sorted_rows(loaded.read(QUARANTINE), "id") == [
        (row_id,) for row_id in range(9, 16)
    ]


def test_upsert_moves_rows_to_new_date_and_updates_only_their_processed_at(
    loaded, tmp_path
):
    timestamps_before = set(
        collect_sorted_rows(loaded.read(FACTS), "transaction_id", "processed_at")
    )
    updates_csv = make_csv_text(
        *(make_csv_line(key, "2026-01-02T20:00") for key in ("t1", "t3", "t5"))
    )
    load_folder(
        loaded, write_landing_files(tmp_path / "in", {"sales_day_6.csv": updates_csv})
    )
    facts_df = loaded.read(FACTS)
    assert collect_sorted_rows(facts_df.groupBy("business_date").count()) == [
        (JANUARY_2, 7)
    ]
    updated_rows = (
        set(collect_sorted_rows(facts_df, "transaction_id", "processed_at"))
        - timestamps_before
    )
    assert {key for key, _ in updated_rows} == {"t1", "t3", "t5"}


def test_interrupted_load_commits_no_data_and_can_restart(
    first_load, warehouse, tmp_path, monkeypatch
):
    set_up(warehouse)
    folder = write_landing_files(tmp_path / "landing", FILES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            "tallyhouse.plans.load.log_attempts", Mock(side_effect=OSError("disk full"))
        )
        load_folder(warehouse, folder)
    assert list(tmp_path.glob("warehouse/fact_sales/*/*.parquet"))
    assert collect_sorted_rows(warehouse.read(LEDGER).select("status").distinct()) == [
        ("PROCESSING",)
    ]
    assert all(
        warehouse.read(table).isEmpty()
        for table in (STAGING, FACTS, QUARANTINE, RUN_LOG)
    )

    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root.path)
    load_folder(reopened_warehouse, folder)
    assert collect_tables(reopened_warehouse) == collect_tables(first_load[0])


def test_concurrent_load_conflict_does_not_double_count(warehouse, tmp_path):
    set_up(warehouse)
    folder = write_landing_files(
        tmp_path / "landing", {"sales_day_1.csv": make_csv_text(make_csv_line("a"))}
    )
    concurrent_writer = Warehouse(warehouse.spark, warehouse.root.path)
    warehouse.on_publish.add(lambda _: load_folder(concurrent_writer, folder))
    with pytest.raises(ConcurrentCommitError):
        load_folder(warehouse, folder)
    assert warehouse.read(RUN_LOG).count() == 1


def test_batch_load_matches_sequential_loads_in_name_order(
    first_load, warehouse, tmp_path
):
    set_up(warehouse)
    files_df = list_files(
        warehouse.spark, write_landing_files(tmp_path / "landing", FILES), page_size=3
    )
    load_files(warehouse, files_df, files_per_load=1)
    assert warehouse.version().number == 1 + 2 * 6
    assert collect_tables(warehouse) == collect_tables(first_load[0])


def test_staged_files_are_processed_with_matching_rule(spark, warehouse, tmp_path):
    register_rules(warehouse, build_rule_request(spark, "kiosk", f"{HEADER},terminal"))
    kiosk_files = {
        "kiosk.csv": f"{HEADER},terminal\n{make_csv_line('k1')},7\n{make_csv_line('k2')}\n"
    }
    stage_folder(warehouse, write_landing_files(tmp_path / "in", kiosk_files))
    assert collect_sorted_rows(
        process_staged(warehouse), "raw_count", "valid_count"
    ) == [(2, 1)]
    assert collect_sorted_rows(warehouse.read(FACTS), "transaction_id") == [("k1",)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "error_reason") == [
        ("COLUMN_COUNT_MISMATCH(7 cols, expected 8)",)
    ]


def test_loads_hidden_files_and_names_with_special_characters(
    spark, warehouse, tmp_path
):
    register_rules(warehouse, build_rule_request(spark, ".*", HEADER))
    names = [
        ".b.csv",
        "_a.csv",
        "_é %41+[1]${x}.csv",
        "plain.csv",
        "sales_popup_10:30.csv",
    ]
    files = {
        name: make_csv_text(make_csv_line(f"t{i}")) for i, name in enumerate(names)
    }
    write_landing_files(
        tmp_path / "in" / "folder.csv",
        {"nested.csv": make_csv_text(make_csv_line("nested"))},
    )
    outcomes_df = load_folder(warehouse, write_landing_files(tmp_path / "in", files))
    assert dict(
        collect_sorted_rows(outcomes_df, "file_name", "outcome")
    ) == dict.fromkeys(files, "SUCCESS")
    assert collect_sorted_rows(
        warehouse.read(FACTS), "transaction_id", "source_file"
    ) == [(f"t{i}", name) for i, name in enumerate(names)]


def test_corrupt_file_fails_in_isolation_and_adds_no_rows(spark, warehouse, tmp_path):
    register_rules(warehouse, build_rule_request(spark, ".*", HEADER))
    # Synthetic data: includes a file with the wrong encoding and one with a checksum mismatch.
    files = {
        "corrupt.csv": make_csv_text(make_csv_line("a")),
        ".corrupt.csv.crc": b"crc\0\0\0\2\0wrong sum",
        "gone.csv": make_csv_text(make_csv_line("b")),
        "latin.csv": make_csv_text(
            make_csv_line("café"), make_csv_line("cafè"), "TOTAL"
        ).encode("latin-1"),
        "replacement.csv": make_csv_text(make_csv_line("caf\ufffd")),
        "returns.csv": make_csv_text(make_csv_line("c"), make_csv_line("d")).replace(
            "\n", "\r"
        ),
    }
    files_df = list_files(spark, write_landing_files(tmp_path / "in", files))
    (tmp_path / "in" / "gone.csv").unlink()
    load_files(warehouse, files_df)
    assert collect_sorted_rows(
        warehouse.read(LEDGER), "file_name", "status", failure_cause(), "row_count"
    ) == [
        ("corrupt.csv", "FAILED", "UNREADABLE", 0),
        ("gone.csv", "FAILED", "UNREADABLE", 0),
        ("latin.csv", "FAILED", "NOT_UTF8", 0),
        ("replacement.csv", "SUCCESS", None, 1),
        ("returns.csv", "SUCCESS", None, 2),
    ]
    assert collect_sorted_rows(warehouse.read(FACTS), "transaction_id") == [
        ("c",),
        ("caf\ufffd",),
        ("d",),
    ]
    assert [
        warehouse.read(table).count() for table in (STAGING, QUARANTINE, RUN_LOG)
    ] == [3, 0, 2]


def test_load_completes_when_only_file_is_missing_and_retry_succeeds(
    spark, warehouse, tmp_path
):
    register_rules(warehouse, build_rule_request(spark, ".*", HEADER))
    files = {"_only.csv": make_csv_text(make_csv_line("a"))}
    files_df = list_files(spark, write_landing_files(tmp_path / "in", files))
    (tmp_path / "in" / "_only.csv").unlink()
    assert collect_sorted_rows(load_files(warehouse, files_df), "outcome") == [
        ("FAILED",)
    ]
    write_landing_files(tmp_path / "in", files)
    assert collect_sorted_rows(load_files(warehouse, files_df), "outcome") == [
        ("SUCCESS",)
    ]


def test_large_registry_routes_by_priority(spark, warehouse):
    requests_df = spark.range(1001).selectExpr(
        "id AS request_id",
        "concat('(?:all|f', id, ')[.]') AS name_pattern",
        "string(id) AS expected_cols",
        "'' AS description",
    )
    registry_df = register_rules(warehouse, requests_df)
    files_df = make_df(
        spark,
        "file_name string",
        [(f"{stem}.csv",) for stem in ("all", "f1000", "f500", "x")],
    )
    assert collect_sorted_rows(
        route_files(files_df, registry_df), "file_name", "expected_cols"
    ) == [
        ("all.csv", "0"),
        ("f1000.csv", "1000"),
        ("f500.csv", "500"),
        ("x.csv", None),
    ]


def test_invalid_regex_is_not_registered(spark, warehouse):
    with pytest.raises(Exception, match="sales_\\("):
        register_rules(warehouse, build_rule_request(spark, "sales_(", HEADER))
    assert warehouse.read(REGISTRY).isEmpty()


def test_load_parses_local_free_form_timestamps(warehouse, tmp_path):
    files = {"sales_day_2.csv": make_csv_text(make_csv_line("t", "2.1.2026 00:30"))}
    timestamp_parser = partial(
        read_free_form_time, zone="Europe/Berlin", date_order="DMY"
    )
    full_run(warehouse, write_landing_files(tmp_path / "in", files), timestamp_parser)
    assert collect_sorted_rows(warehouse.read(FACTS), "sold_at") == [
        (parse_utc("2026-01-01T23:30"),)
    ]


def test_load_and_export_support_hadoop_file_systems(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.test.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    warehouse = Warehouse(spark, "viewfs://test/data/warehouse")
    write_landing_files(tmp_path / "in" / "sales_day_3.csv", {"nested": ""})
    for day in (1, 2):
        write_landing_files(
            tmp_path / "in",
            {
                f"sales_day_{day}.csv": make_csv_text(
                    make_csv_line("t", f"2026-01-0{day}")
                )
            },
        )
        full_run(warehouse, "viewfs://test/data/in")
    assert collect_sorted_rows(warehouse.read(FACTS), "source_file") == [
        ("sales_day_2.csv",)
    ]
    export_daily_files(warehouse.read(FACTS), "viewfs://test/data/out")
    expected_csv = make_csv_text(make_csv_line("t", "2026-01-02T00:00:00", name="MUG"))
    assert (tmp_path / "out" / "sales_day_2.csv").read_text() == expected_csv
