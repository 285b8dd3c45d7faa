"""Tests for the warehouse state after merge and correction jobs."""

from decimal import Decimal

from tallyhouse import full_run
from tallyhouse.analytics.audits import audit_file_consistency
from tallyhouse.analytics.reconciliation import warehouse_totals
from tallyhouse.operators.summary import aggregate_store_days
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.plans.corrections import roll_back_file, reprocess_missing_name_rejects
from tallyhouse.plans.merging import (
    merge_and_restate,
    publish_clean_files,
    rebuild_store_summary,
)
from tallyhouse.tables import FACTS, LEDGER, QUARANTINE, RUN_LOG, DAILY_SUMMARY
from tests.support import (
    make_fact_row,
    make_csv_text,
    make_df,
    write_landing_files,
    make_csv_line,
    collect_sorted_rows,
    make_staging_df,
    parse_utc,
)


def append_rows(warehouse, table, rows) -> None:
    with warehouse.change() as txn:
        txn.append(table, make_df(warehouse.spark, table.schema, rows))


def test_successive_rollbacks_never_restore_rolled_back_file(warehouse, tmp_path):
    files = {
        f"sales_day_{day}.csv": make_csv_text(
            make_csv_line("shared", f"2026-01-0{day}"), make_csv_line(f"only{day}")
        )
        for day in (1, 2, 3)
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    full_run(warehouse, landing_dir)

    assert collect_sorted_rows(
        roll_back_file(warehouse, "sales_day_2.csv"), "action"
    ) == [("DELETED",)]
    assert collect_sorted_rows(
        roll_back_file(warehouse, "sales_day_3.csv"), "transaction_id", "action"
    ) == [
        ("only3", "DELETED"),
        ("shared", "RESTORED"),
    ]
    full_run(warehouse, landing_dir)
    assert collect_sorted_rows(
        warehouse.read(FACTS), "transaction_id", "source_file"
    ) == [
        ("only1", "sales_day_1.csv"),
        ("shared", "sales_day_1.csv"),
    ]


def test_reprocessed_rows_move_from_quarantine_to_facts(warehouse):
    append_rows(
        warehouse,
        FACTS,
        [make_fact_row("known", "2026-01-05", name="NEW MUG"), make_fact_row("older")],
    )
    missing_name_lines = [
        make_csv_line("mended", name="", price="2"),
        make_csv_line("mended", "2026-01-02", name="", price="3"),
        make_csv_line("known", name="", price="4"),
        make_csv_line("free", name="", price="0"),
        make_csv_line("unknown", name="", sku="Z"),
    ]
    quarantined_rows = [
        (row_id, "f.csv", None, text, "NULL_SKU_NAME", parse_utc("2026-02-01"))
        for row_id, text in enumerate(missing_name_lines)
    ]
    append_rows(warehouse, QUARANTINE, quarantined_rows)

    assert collect_sorted_rows(
        reprocess_missing_name_rejects(warehouse), "id", "remaining_reason"
    ) == list(enumerate([None, None, None, "INVALID_PRICE", "NULL_SKU_NAME"]))
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == quarantined_rows[3:]
    assert collect_sorted_rows(
        warehouse.read(FACTS), "transaction_id", "sku_name", "price"
    ) == [
        ("known", "NEW MUG", Decimal(1)),
        ("mended", "NEW MUG", Decimal(3)),
        ("older", "MUG", Decimal(1)),
    ]


def test_counts_reconcile_after_reprocessing_and_rollback(warehouse, tmp_path):
    def audit_and_get_totals() -> tuple:
        ledger, run_log, quarantine, facts = map(
            warehouse.read, (LEDGER, RUN_LOG, QUARANTINE, FACTS)
        )
        assert set(
            collect_sorted_rows(
                audit_file_consistency(ledger, run_log, quarantine, facts), "finding"
            )
        ) == {("OK",)}
        return tuple(warehouse_totals(run_log, facts).first())

    files = {
        "sales_day_1.csv": make_csv_text(
            make_csv_line("a"), make_csv_line("b", "2026-01-09", name="")
        ),
        "sales_day_2.csv": make_csv_text(
            make_csv_line("c"), make_csv_line("d"), "TOTAL"
        ),
    }
    full_run(warehouse, write_landing_files(tmp_path / "in", files))
    # Counts of raw, clean, rejected, duplicate and late rows.
    assert audit_and_get_totals() == (5, 3, 2, 0, 2)
    reprocess_missing_name_rejects(warehouse)
    assert audit_and_get_totals() == (5, 4, 1, 0, 3)
    roll_back_file(warehouse, "sales_day_2.csv")
    assert audit_and_get_totals() == (2, 2, 0, 0, 1)


def test_restated_summary_matches_full_recompute(spark, warehouse):
    append_rows(
        warehouse,
        FACTS,
        [
            make_fact_row("moves", store="closing"),
            make_fact_row("stays"),
            make_fact_row("same"),
        ],
    )
    rebuild_store_summary(warehouse)
    lines = [
        make_csv_line("moves", "2026-01-02", quantity=2),
        make_csv_line("same", "2026-01-01T13:00"),
    ]
    summary_changes = merge_and_restate(
        warehouse, parse_valid_sales(make_staging_df(spark, {"f.csv": lines}))
    )
    assert collect_sorted_rows(
        summary_changes, "store_id", "old_units", "new_units"
    ) == [
        ("closing", 1, 0),
        ("north", 0, 2),
    ]
    assert collect_sorted_rows(warehouse.read(DAILY_SUMMARY)) == collect_sorted_rows(
        aggregate_store_days(warehouse.read(FACTS))
    )


def test_only_files_without_violations_are_published(spark, warehouse):
    append_rows(warehouse, FACTS, [make_fact_row("stored")])
    files = {
        "clean.csv": [make_csv_line("a"), make_csv_line("b", quantity=-1), "TOTAL"],
        "clash.csv": [make_csv_line("c"), make_csv_line("stored")],
        "null.csv": [make_csv_line("d"), make_csv_line("e", price="x")],
        "overflow.csv": [make_csv_line("f", price="1e8")],
    }
    report = publish_clean_files(warehouse, make_staging_df(spark, files))
    assert collect_sorted_rows(report.filter("publishable"), "source_file") == [
        ("clean.csv",)
    ]
    assert collect_sorted_rows(warehouse.read(FACTS), "transaction_id") == [
        ("a",),
        ("b",),
        ("stored",),
    ]
