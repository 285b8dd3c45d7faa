"""Query tests on small synthetic datasets, with hand-computed results for ties and boundaries."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.feed import HEADER
from tallyhouse.queries.catalog import all_queries
from tests.support import (
    make_fact_row,
    make_csv_line,
    collect_sorted_rows,
    make_staging_rows,
    parse_utc,
    write_snapshot,
)

RULES = [("sales_", HEADER, None, 1)]
NOON = parse_utc("2026-01-01T12:00")


def january(day: int) -> date:
    return date(2026, 1, day)


def make_landing_rows(files: dict[str, list]) -> list[tuple]:
    return [
        (name, 10 * n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]


def make_ledger_row(
    file_name: str, size: int = 1, rows: int = 1, status: str = "SUCCESS"
) -> tuple:
    return (file_name, f"/old/{file_name}", size, rows, status, None, NOON, NOON)


def make_quarantine_row(
    row_id: int, source_file: str, line_no: int | None, raw_data: str = "x"
) -> tuple:
    return (row_id, source_file, line_no, raw_data, "INVALID_PRICE", NOON)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        write_snapshot(tmp_path, tables)
        return collect_sorted_rows(
            all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def test_ledger_applies_events_in_id_order_and_truncates_messages(run):
    earlier_ts = parse_utc("2026-02-01")
    later_ts = parse_utc("2026-02-02")
    events = [
        (9, "new", "/second", 20, "FAILED", None, "😀" * 301, earlier_ts),
        (9, "new", "/second", 20, "FAILED", None, "😀" * 301, earlier_ts),
        (2, "new", "/first", 10, "SUCCESS", 4, None, later_ts),
        (1, "old", "/moved", 7, "PROCESSING", 3, None, earlier_ts),
    ]
    ledger = [
        ("old", "/old", 1, 1, "FAILED", "why", NOON, None),
        make_ledger_row("quiet"),
    ]
    assert run(
        "ingestion_ledger", file_ingestion_log=ledger, file_status_events=events
    ) == [
        ("new", "/first", 20, 0, "FAILED", "😀" * 300, later_ts, earlier_ts),
        ("old", "/old", 7, 3, "PROCESSING", None, NOON, earlier_ts),
        make_ledger_row("quiet"),
    ]


def test_accepted_lines_excludes_quarantined_rows_by_file_and_line_number(run):
    lines = make_staging_rows(
        {
            "f": [
                ",,,,,,",
                make_csv_line("hidden"),
                make_csv_line('"a,b"'),
                make_csv_line("shown"),
            ]
        }
    )
    quarantine = [
        make_quarantine_row(1, "f", 2),
        make_quarantine_row(2, "f", 2),
        make_quarantine_row(3, "f", None),
        make_quarantine_row(4, "F", 4),
    ]
    assert run("accepted_lines", stg_raw_lines=lines, error_quarantine=quarantine) == [
        ("f", 1, ",,,,,,"),
        ("f", 4, make_csv_line("shown")),
    ]


def test_dedup_keeps_latest_record_within_file_and_first_line_on_ties(run):
    versions = [
        make_csv_line("t", "2026-01-01T14:00+03"),
        make_csv_line(" t ", "2026-01-01T12:00", price="1.005"),
        make_csv_line("t", "2026-01-01T13:00+01:00", store="south"),
        make_csv_line("t", "2027-01-01", quantity=0),
        make_csv_line("T"),
    ]
    lines = make_staging_rows({"f": versions, "g": [make_csv_line("t", "2020-01-01")]})
    columns = ("source_file", "line_no", "transaction_id", "price", "dropped_lines")
    assert run("dedup_latest", *columns, stg_raw_lines=lines) == [
        ("f", 2, "t", Decimal("1.01"), 2),
        ("f", 5, "T", 1, 0),
        ("g", 1, "t", 1, 0),
    ]


def test_late_arrivals_reports_late_and_early_sales_by_utc_date(run):
    timestamps = [
        "2026-01-02T00:30+01",
        "2026-01-01T23:30-01",
        "2026-01-02T23:59:59.999",
        "2026-01-03",
    ]
    lines = [
        *(make_csv_line("t", ts) for ts in timestamps),
        make_csv_line("bad", "2020-01-01", price="0"),
    ]
    files = {"sales_day_02.csv": lines, "sales_day_2.csv.bak": lines}
    assert run("late_arrivals", stg_raw_lines=make_staging_rows(files)) == [
        ("sales_day_02.csv", 1, "t", january(2), january(1), 1),
        ("sales_day_02.csv", 4, "t", january(2), january(3), -1),
    ]


def test_manifest_counts_bytes_and_orders_by_code_point(run):
    files = {
        "sales_day_92.csv": ["\ufeffé\r", "", None],
        "sales_day_100.csv": [None],
        "sales_day_9999999.csv": ["a"],
        "a (1).csv": ["ab"],
        "b.CSV": ["a"],
    }
    assert run("file_manifest", landing_lines=make_landing_rows(files)) == [
        ("a (1).csv", 3, None, 1),
        ("sales_day_100.csv", 0, date(2026, 4, 10), 2),
        ("sales_day_92.csv", 8, date(2026, 4, 2), 3),
        ("sales_day_9999999.csv", 2, None, 4),
    ]


def test_reload_counts_inserted_updated_ignored_and_orphaned_sales(run):
    updated_lines = [make_csv_line("newer"), make_csv_line("newer", "2026-01-02")]
    lines = [
        make_csv_line("new"),
        *updated_lines,
        make_csv_line("same", price="9"),
        "gone",
    ]
    files = {
        "sales_a.csv": [HEADER, *lines],
        "sales_b.csv": ["id", "x"],
        "sales_c.csv": ["abc"],
    }
    assert run(
        "reload_changed_files",
        landing_lines=make_landing_rows(files),
        file_schema_master=RULES,
        file_ingestion_log=[make_ledger_row(name, size=4, rows=3) for name in files],
        fact_sales=[
            make_fact_row(key, file="sales_a.csv") for key in ("newer", "same", "gone")
        ],
    ) == [
        (
            "sales_a.csv",
            4,
            len("\n".join(files["sales_a.csv"])) + 1,
            "SUCCESS",
            3,
            5,
            1,
            1,
            1,
            1,
        ),
        ("sales_b.csv", 4, 5, "FAILED", 3, 0, 0, 0, 0, 0),
    ]


def test_line_disposition_matches_sequential_file_load(run):
    files = {
        "day_10": [
            make_csv_line("a"),
            make_csv_line("a"),
            make_csv_line("stored"),
            "TOTAL",
        ],
        "day_2": [
            make_csv_line("a", "2026-01-02"),
            make_csv_line("stored", "2026-01-02"),
        ],
        "day_3": [make_csv_line("a", "2026-01-02"), make_csv_line("b")],
    }
    tables = {
        "stg_raw_lines": make_staging_rows(files),
        "fact_sales": [make_fact_row("stored")],
    }
    assert run("line_disposition", **tables) == [
        ("day_10", 1, "INSERTED", False),
        ("day_10", 2, "DUPLICATE", False),
        ("day_10", 3, "IGNORED", False),
        ("day_10", 4, "QUARANTINED", False),
        ("day_2", 1, "UPDATED", True),
        ("day_2", 2, "UPDATED", True),
        ("day_3", 1, "IGNORED", False),
        ("day_3", 2, "INSERTED", True),
    ]


def test_history_has_one_version_per_timestamp(run):
    files = {
        "a": [
            make_csv_line("t"),
            make_csv_line("t", "2026-01-02", quantity=2),
            make_csv_line("t", "2026-01-02", quantity=3),
        ],
        "b": [
            make_csv_line("t", "2026-01-02", quantity=4),
            make_csv_line("t", "2025-12-31", quantity=5),
        ],
    }
    columns = ("version_no", "valid_from", "valid_to", "quantity", "source_file")
    tables = {
        "stg_raw_lines": make_staging_rows(files),
        "fact_sales": [make_fact_row("t", file="z")],
    }
    assert run("transaction_history", *columns, **tables) == [
        (1, parse_utc("2025-12-31"), NOON, 5, "b"),
        (2, NOON, parse_utc("2026-01-02"), 1, "z"),
        (3, parse_utc("2026-01-02"), None, 2, "a"),
    ]


def test_quarantine_resolution_uses_first_field_as_transaction_id(run):
    rejected_lines = [" ,x", " both ", "staged,1", "invalid,1", "Both,1"]
    staged_lines = [
        make_csv_line("both"),
        make_csv_line("staged"),
        make_csv_line("invalid", price=""),
    ]
    assert run(
        "quarantine_resolution",
        *("id", "transaction_id", "state"),
        error_quarantine=[
            make_quarantine_row(n, "f", None, line)
            for n, line in enumerate(rejected_lines)
        ],
        stg_raw_lines=make_staging_rows({"g": staged_lines}),
        fact_sales=[make_fact_row("both")],
    ) == [
        (0, None, "NO_ID"),
        (1, "both", "LOADED"),
        (2, "staged", "STAGED"),
        (3, "invalid", "OPEN"),
        (4, "Both", "OPEN"),
    ]


def test_header_drift_reports_missing_and_unexpected_columns(run):
    files = {
        "empty.csv": [None],
        "fine.csv": [" a,b\r", "1"],
        "marked.csv": ["\ufeffa, b, b", "1", " ", "2"],
        "turned.csv": ["b,a,a", "1"],
    }
    rules = [("", "a,b", None, 1)]
    assert run(
        "header_drift", landing_lines=make_landing_rows(files), file_schema_master=rules
    ) == [
        ("empty.csv", "", ["a", "b"], [], 0),
        ("marked.csv", "\ufeffa, b, b", ["a", "b"], [" b", "\ufeffa"], 2),
        ("turned.csv", "b,a,a", [], [], 1),
    ]


def test_duplicates_are_classified_as_repeat_correction_or_conflict(run):
    files = {
        "a": [
            make_csv_line("repeat", price="1.004"),
            make_csv_line("fix", price="2"),
            make_csv_line("clash", price="3"),
        ],
        "b": [
            make_csv_line("repeat", name="MUG"),
            make_csv_line("fix", "2026-01-02"),
            make_csv_line("clash", quantity=5),
        ],
        "c": [make_csv_line("fix", price="4")],
    }
    assert run("duplicate_conflicts", stg_raw_lines=make_staging_rows(files)) == [
        ("clash", 2, 2, "CONFLICT", 5),
        ("fix", 3, 3, "CORRECTION", 6),
        ("repeat", 2, 2, "REPEAT", 1),
    ]


def test_overlap_counts_distinct_valid_ids(run):
    ids_by_file = {"a": "wxyzz", "B": "xq", "c": "x", "d": "r"}
    lines = make_staging_rows(
        {
            name: [make_csv_line(key) for key in keys]
            for name, keys in ids_by_file.items()
        }
    )
    assert run("file_overlap", stg_raw_lines=lines) == [
        ("B", "a", 1, 2, 4, 0.5),
        ("B", "c", 1, 2, 1, 1.0),
        ("a", "c", 1, 4, 1, 1.0),
    ]


def test_feed_gaps_are_detected_from_store_first_date_to_global_last_date(run):
    store_days = [("", 1), ("", 3), ("new", 5), ("new", 6)]
    facts = [
        make_fact_row(f"{store}{day}", f"2026-01-0{day}", store)
        for store, day in store_days
    ]
    assert run("store_feed_gaps", fact_sales=facts) == [
        ("", january(2), january(2), 1, False),
        ("", january(4), january(6), 3, True),
    ]


def test_tied_products_rank_by_sku(run):
    prices = {"": "99", "z": "2", "a": "1", "B": "1", "c": "1", "d": "1", "e": "1"}
    facts = [
        make_fact_row(f"t{sku}", sku=sku, price=price) for sku, price in prices.items()
    ]
    actual = run("top_products_per_store", "product_rank", "sku", fact_sales=facts)
    assert actual == list(enumerate("zBacd", 1))


def test_revenue_trend_fills_missing_dates_and_uses_seven_day_window(run):
    facts = [make_fact_row("a", price="5"), make_fact_row("b", "2026-01-08", price="2")]
    columns = ("business_date", "revenue", "revenue_7d", "week_change")
    assert run("store_revenue_trend", *columns, fact_sales=facts) == [
        (january(1), 5, 5, None),
        *((january(day), 0, 5, None) for day in range(2, 8)),
        (january(8), 2, 2, -3),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_three(run):
    facts = [
        make_fact_row(price, price=price)
        for price in ("0.99", "1.00", "3.00", "4.00", "9.00", "9.01")
    ]
    columns = ("transaction_id", "median_price", "direction")
    assert run("price_outliers", *columns, fact_sales=facts) == [
        ("0.99", 3, "LOW"),
        ("9.01", 3, "HIGH"),
    ]


def test_sku_catalog_uses_latest_name_and_breaks_ties_lexicographically(run):
    facts = [
        make_fact_row("a", name="A"),
        make_fact_row("b", "2026-01-03", name="mug"),
        make_fact_row("c", "2026-01-03"),
    ]
    assert run("sku_catalog", fact_sales=[*facts, make_fact_row("d", sku="")]) == [
        ("A", "MUG", 3, january(1), january(3), 3)
    ]


def test_rollup_distinguishes_empty_store_id_from_subtotal(run):
    facts = [
        make_fact_row("a", "2026-01-31T23:59", "", quantity=2),
        make_fact_row("b", "2026-02-01", "", price="5"),
    ]
    assert run("sales_rollup", fact_sales=facts) == [
        ("month", None, january(1), 2, 1, 2),
        ("month", None, date(2026, 2, 1), 5, 1, 1),
        ("store", "", None, 7, 2, 3),
        ("store_month", "", january(1), 2, 1, 2),
        ("store_month", "", date(2026, 2, 1), 5, 1, 1),
        ("total", None, None, 7, 2, 3),
    ]


def test_warehouse_audit_reports_first_failed_check(run):
    logged_counts = {
        "ROW_COUNT": (2, 0, 2, 0),
        "ERROR_COUNT": (1, 0, 1, 0),
        "EXTRA_FACTS": (1, 1, 0, 1),
    }
    attempts = [("OK", (9, 9, 9, 9)), ("OK", (1, 1, 0, 0)), *logged_counts.items()]
    actual = run(
        "warehouse_audit",
        *("file_name", "finding"),
        file_ingestion_log=[
            *(make_ledger_row(name) for name in ("NO_LOG", "OK", *logged_counts)),
            make_ledger_row("UNFINISHED", status="FAILED"),
        ],
        load_run_log=[
            (n, name, *counts, 0, NOON) for n, (name, counts) in enumerate(attempts)
        ],
        fact_sales=[
            make_fact_row(name, file=name)
            for name in ("NO_LEDGER", "EXTRA_FACTS", "OK")
        ],
    )
    assert len(actual) == 7 and all(name == finding for name, finding in actual)


def test_error_spike_requires_more_than_twice_previous_week_rate(run):
    counts_by_day = {1: (3, 1), 8: (1, 1), 16: (1, 0), 17: (9, 1)}
    files = {
        f"sales_day_{day}.csv": [make_csv_line("t")] * valid_count
        + ["TOTAL"] * invalid_count
        for day, (valid_count, invalid_count) in counts_by_day.items()
    }
    columns = ("file_date", "error_rate", "baseline_rate", "is_spike")
    assert run(
        "error_rate_spikes", *columns, stg_raw_lines=make_staging_rows(files)
    ) == [
        (january(1), 0.25, None, False),
        (january(8), 0.5, 0.25, False),
        (january(16), 0.0, None, False),
        (january(17), 0.1, 0.0, True),
    ]


def test_identical_files_have_the_same_data_lines_in_the_same_order(run):
    files = {
        "b": ["h", "1", "2"],
        "Z": ["other", "1\r", "", " 2"],
        "c": ["h", "2", "1"],
    }
    header_only_files = {"d": ["h"], "e": ["h"]}
    assert run(
        "identical_files", landing_lines=make_landing_rows(files | header_only_files)
    ) == [
        ("Z", "Z", 2, 2),
        ("b", "Z", 2, 2),
    ]


def test_arrival_completeness_accumulates_by_utc_load_date(run):
    def make_loaded_fact(transaction_id: str, loaded_at: str) -> tuple:
        *sale_fields, _, source_file = make_fact_row(
            transaction_id, "2026-01-02T12:00", quantity=2, price="1.25"
        )
        return (*sale_fields, parse_utc(loaded_at), source_file)

    load_times = [
        "2026-01-01T23:59",
        "2026-01-02T00:00",
        "2026-01-02T23:59",
        "2026-01-05T00:00",
    ]
    facts = [
        make_loaded_fact(str(n), loaded_at) for n, loaded_at in enumerate(load_times)
    ]
    assert run("arrival_completeness", fact_sales=facts) == [
        (january(2), -1, 1, Decimal("2.50"), 0.25),
        (january(2), 0, 2, Decimal("5.00"), 0.75),
        (january(2), 3, 1, Decimal("2.50"), 1.0),
    ]


def test_file_calendar_reports_highest_priority_state_per_day(run):
    ledger = [
        make_ledger_row("sales_day_1.csv", status="FAILED"),
        make_ledger_row("sales_day_001.csv"),
        make_ledger_row("sales_day_2.csv", status="PROCESSING"),
        make_ledger_row("sales_day_9.csv.bak"),
    ]
    landing_rows = make_landing_rows(
        {"sales_day_2.csv": [HEADER], "sales_day_4.csv": [None]}
    )
    facts = [
        make_fact_row("own", file="sales_day_01.csv"),
        make_fact_row("undated", file="till.csv"),
        make_fact_row("early", "2026-01-03T00:00"),
        make_fact_row("beyond", "2026-01-05T00:00"),
    ]
    tables = {
        "file_ingestion_log": ledger,
        "landing_lines": landing_rows,
        "fact_sales": facts,
    }
    assert run("daily_file_calendar", **tables) == [
        (january(1), "LOADED", 2, 1),
        (january(2), "UNFINISHED", 0, 0),
        (january(3), "MISSING", 1, 1),
        (january(4), "LANDED", 0, 0),
    ]


def test_product_daily_summary_includes_empty_store_id_and_zero_price(run):
    facts = [
        make_fact_row("a", quantity=3, price="2.50"),
        make_fact_row("b", name="CUP", price="4.00"),
        make_fact_row("c", store="", quantity=2, price="0.00"),
        make_fact_row("d", sku=""),
    ]
    default_price = Decimal("1.00")
    assert run("product_daily_summary", fact_sales=facts) == [
        ("", january(1), default_price, 1, 1, 1, default_price, default_price),
        ("A", january(1), Decimal("11.50"), 3, 6, 2, Decimal("0.00"), Decimal("4.00")),
    ]


def test_alias_groups_link_skus_transitively_by_non_empty_names(run):
    sku_names = [
        ("a", "MUG"),
        ("B", "MUG"),
        ("B", "CUP"),
        ("c", "CUP"),
        ("c", ""),
        ("d", ""),
    ]
    sku_names += [("", "MUG"), ("", "Mug"), ("e", "Mug")]
    facts = [
        make_fact_row(str(n), sku=sku, name=name)
        for n, (sku, name) in enumerate(sku_names)
    ]
    assert run("product_alias_groups", fact_sales=facts) == [
        *((sku, "B", 3, Decimal("5.00")) for sku in "Bac"),
        ("d", "d", 1, Decimal("1.00")),
        ("e", "e", 1, Decimal("1.00")),
    ]


def test_elasticity_requires_thirty_positive_price_sales_and_two_distinct_prices(run):
    sales_by_sku = {
        "halves": [("1.00", 8), ("4.00", 2)] * 15,
        "flat": [("1.00", 3), ("2.00", 3)] * 15,
        "few": [("1.00", 8), ("4.00", 2)] * 14 + [("2.00", 4), ("0.00", 1)],
        "one price": [("1.00", 8), ("1.00", 2)] * 15,
    }
    facts = [
        make_fact_row(f"{sku}{n}", sku=sku, price=price, quantity=quantity)
        for sku, sales in sales_by_sku.items()
        for n, (price, quantity) in enumerate(sales)
    ]
    assert run("price_elasticity", fact_sales=facts) == [
        ("flat", 30, 0.0, pytest.approx(math.log(3))),
        ("halves", 30, pytest.approx(-1), pytest.approx(math.log(8))),
    ]


def test_lineage_audit_compares_fact_with_all_valid_lines_in_source_file(run):
    source_lines = [
        make_csv_line("same", price="9"),
        make_csv_line("same"),
        make_csv_line("edited", quantity=2),
        make_csv_line("bad", price=""),
    ]
    source_lines += [
        make_csv_line("lost"),
        make_csv_line("lost"),
        make_csv_line("moved"),
    ]
    lines = make_staging_rows({"f": source_lines, "g": [make_csv_line("new")]})
    facts = [make_fact_row(key, file="f") for key in ("same", "edited", "bad")] + [
        make_fact_row("moved", file="h")
    ]
    ledger = [make_ledger_row("f"), make_ledger_row("g", status="PROCESSING")]
    tables = {"stg_raw_lines": lines, "fact_sales": facts, "file_ingestion_log": ledger}
    assert run("fact_lineage_audit", **tables) == [
        ("f", "bad", "NO_LINE"),
        ("f", "edited", "DIFFERS"),
        ("f", "lost", "LOST"),
    ]


def test_field_profile_counts_code_points_and_parses_negative_numbers(run):
    lines = make_staging_rows(
        {"f": ["b,2026-01-01, x ,,😀😀,-1,1e2", "B,soon,x,,,1.5,free", "too,few"]}
    )
    assert run("field_profile", stg_raw_lines=lines) == [
        (1, 2, 0, 0, 2, 1, 0, "B", 1),
        (2, 2, 0, 0, 2, 10, 1, "2026-01-01", 1),
        (3, 2, 0, 1, 1, 1, 0, "x", 2),
        (4, 2, 2, 0, 0, 0, 0, None, 0),
        (5, 2, 1, 0, 1, 2, 0, "😀😀", 1),
        (6, 2, 0, 0, 2, 3, 1, "-1", 1),
        (7, 2, 0, 0, 2, 4, 1, "1e2", 1),
    ]


def test_scorecard_counts_only_valid_lines_of_daily_files_as_late(run):
    late_ts = "2026-01-02T00:00"
    daily_lines = [
        make_csv_line("a", late_ts),
        make_csv_line("", late_ts),
        make_csv_line("b", price="0"),
        make_csv_line("c", store=""),
        ",,north",
    ]
    lines = make_staging_rows(
        {
            "sales_day_1.csv": daily_lines,
            "till.csv": [make_csv_line("d", late_ts, store=" north ")],
        }
    )
    assert run("store_quality_scorecard", stg_raw_lines=lines) == [
        ("", 1, 0, 0.0, 0, None),
        ("north", 4, 2, 0.5, 1, "INVALID_PRICE"),
    ]


def test_replay_groups_link_files_transitively_by_valid_ids_only(run):
    files = {
        "day_9": [make_csv_line("x")],
        "day_2": [make_csv_line("x"), make_csv_line("y"), make_csv_line("z")],
        "day_10": [make_csv_line("y")],
        "other": [make_csv_line("X"), make_csv_line("z", quantity=0)],
        "junk": ["x"],
    }
    assert run("file_replay_groups", stg_raw_lines=make_staging_rows(files)) == [
        *((name, "day_10", 3) for name in ("day_10", "day_2", "day_9")),
        ("junk", "junk", 1),
        ("other", "other", 1),
    ]


def test_redelivery_diff_detects_same_size_edits_and_ignores_reordering(run):
    lines = make_staging_rows(
        {"edited": ["é1", "k"], "grown": ["a"], "turned": ["a", "b"], "old": ["a"]}
    )
    files = {
        "edited": ["h", "é2", "k"],
        "grown": ["h", "a", " a\r"],
        "turned": ["h", "b", "", "a"],
    }
    ledger = [make_ledger_row("edited", size=8), make_ledger_row("grown", size=4)]
    tables = {
        "stg_raw_lines": lines,
        "landing_lines": make_landing_rows(files),
        "file_ingestion_log": ledger,
    }
    assert run("redelivery_diff", **tables) == [
        ("edited", "é1", 1, 0, True),
        ("edited", "é2", 0, 1, True),
        ("grown", "a", 1, 2, False),
    ]


def test_reconciliation_includes_every_attempt_with_counts_as_logged(run):
    run_log = [(1, "f", 5, 4, 1, 1, 2, NOON), (2, "f", 5, 4, 1, 1, 2, NOON)]
    run_log += [(3, "g", 1, -1, 2, 0, 0, NOON)]
    facts = [make_fact_row("a"), make_fact_row("b"), make_fact_row("c")]
    assert run("reconciliation", load_run_log=run_log, fact_sales=facts) == [
        (11, 3, 4, 4, 4)
    ]
    assert run("file_reconciliation", load_run_log=run_log) == [
        ("f", 5, 4, 1, 1, 2),
        ("f", 5, 4, 1, 1, 2),
        ("g", 1, -1, 2, 0, 0),
    ]


def test_error_reasons_are_counted_per_attempt_including_null_line_numbers(run):
    mismatch_reason = "COLUMN_COUNT_MISMATCH(1 cols, expected 7)"
    quarantine = [
        make_quarantine_row(1, "f", 1),
        make_quarantine_row(2, "f", 1),
        make_quarantine_row(3, "f", None),
    ]
    quarantine += [(4, "f", 2, "x", mismatch_reason, NOON)]
    assert run("error_reason_counts", error_quarantine=quarantine) == [
        (mismatch_reason, 1),
        ("INVALID_PRICE", 3),
    ]
