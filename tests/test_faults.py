"""Fault injection tests. The corrupted values are synthetic and deliberate."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tallyhouse.operators.faults import (
    backdate_rows,
    corrupt_fields,
    planned_fault,
    plant_duplicates,
)
from tallyhouse.plans.drill import run_fault_injection
from tests.support import (
    LARGE_DATA_CONF,
    make_fact_row,
    make_facts_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def originals(sample_facts) -> dict[str, dict]:
    return {row["transaction_id"]: row for row in sample_facts.toArrow().to_pylist()}


def approx_count(expected: float):
    return pytest.approx(expected, abs=4 * expected**0.5)


def get_changed_columns(row: dict, original: dict) -> set[str]:
    return {name for name, value in original.items() if row[name] != value}


def test_each_field_fault_occurs_at_expected_rate_and_changes_one_value(
    sample_facts, originals
):
    changes = Counter()
    for row in corrupt_fields(sample_facts).toArrow().to_pylist():
        original = originals[row["source_id"]]
        changed = get_changed_columns(
            row, original | {"price_text": str(original["price"])}
        )
        changes[row["fault"], *((name, row[name]) for name in changed)] += 1
    rows_per_fault = len(originals) / 80
    assert changes == {
        ("none",): approx_count(77 * rows_per_fault),
        ("data_type_mismatch", ("price_text", "12.O0")): approx_count(rows_per_fault),
        ("schema_violation", ("sku", "A" * 55)): approx_count(rows_per_fault),
        ("null_required_field", ("transaction_id", "")): approx_count(
            rows_per_fault / 2
        ),
        ("null_required_field", ("sku_name", "")): approx_count(rows_per_fault / 2),
    }


def test_duplicates_are_later_versions_of_unmodified_older_sales(
    sample_facts, originals
):
    rows = plant_duplicates(sample_facts).toArrow().to_pylist()
    duplicate_source_ids = {row["source_id"] for row in rows if row["is_duplicate"]}
    assert sorted(row["source_id"] for row in rows) == sorted(originals)
    assert len(duplicate_source_ids) == approx_count(len(rows) / 80)
    for row in rows:
        source_row = originals[row["source_id"]]
        base_sale = originals[row["transaction_id"]]
        if not row["is_duplicate"]:
            assert not get_changed_columns(row, source_row)
            continue
        assert base_sale["transaction_id"] not in duplicate_source_ids
        assert base_sale["business_date"] <= source_row["business_date"]
        assert (row["sold_at"] - base_sale["sold_at"]) / timedelta(minutes=1) in range(
            1, 721
        )
        assert row["quantity"] - base_sale["quantity"] in (1, 2, 3)
        assert 1 <= row["price"] - base_sale["price"] <= 10
        assert row["store_id"] != base_sale["store_id"]
        assert (row["sku"], row["sku_name"]) == (
            source_row["sku"],
            source_row["sku_name"],
        )


def test_duplicates_require_base_sale_and_second_store(spark):
    candidates = make_facts_df(spark, [make_fact_row(str(n)) for n in range(999)])
    target_id = candidates.filter(planned_fault() == "duplicate").first().transaction_id
    base_sale = make_fact_row("donor", quantity=2**31 - 1, price="99999999.99")

    def get_duplicate_stores(*facts) -> list:
        injected = plant_duplicates(make_facts_df(spark, facts))
        return collect_sorted_rows(injected.filter("is_duplicate"), "store_id")

    assert get_duplicate_stores(base_sale, make_fact_row(target_id, store="south")) == [
        ("south",)
    ]
    assert get_duplicate_stores(base_sale, make_fact_row(target_id)) == []
    assert (
        get_duplicate_stores(
            base_sale, make_fact_row(target_id, "2025-12-31", store="south")
        )
        == []
    )
    assert get_duplicate_stores() == []


def test_late_rows_are_backdated_but_stay_in_original_file(sample_facts, originals):
    late_counts = Counter()
    for row in backdate_rows(sample_facts).toArrow().to_pylist():
        changed = get_changed_columns(row, originals[row["transaction_id"]])
        assert changed == ({"sold_at"} if row["is_late"] else set())
        if row["is_late"]:
            assert row["sold_at"].microsecond == 0
            late_counts[row["file_day"], row["sold_at"].date()] += 1
    assert set(late_counts) == {
        (day, date(2026, 1, day - lag)) for day in (3, 6) for lag in (1, 2)
    }
    for day in (3, 6):
        assert (
            50
            <= sum(
                count for (file_day, _), count in late_counts.items() if file_day == day
            )
            <= 100
        )


def test_backdates_all_rows_of_small_file(spark):
    facts = make_facts_df(
        spark, [make_fact_row("a", "2026-01-03"), make_fact_row("b", "2025-12-30")]
    )
    assert collect_sorted_rows(backdate_rows(facts), "file_day", "is_late") == [
        (-1, False),
        (3, True),
    ]


@pytest.mark.parametrize("inject", [corrupt_fields, plant_duplicates, backdate_rows])
def test_faults_do_not_depend_on_partitioning(sample_facts, configure, inject):
    baseline = collect_sorted_rows(inject(sample_facts))
    configure(LARGE_DATA_CONF)
    assert collect_sorted_rows(inject(sample_facts.repartition(5))) == baseline


def test_load_detects_exactly_the_injected_faults(sample_facts, warehouse, tmp_path):
    report = collect_sorted_rows(
        run_fault_injection(sample_facts, str(tmp_path / "feed"), warehouse)
    )
    assert len(report) == 6
    assert all(injected == detected > 0 for _, injected, detected in report), report
