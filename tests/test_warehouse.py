from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.execution import (
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.plans.merging import merge_sales
from tallyhouse.plans.upkeep import compact, find_unreferenced_files
from tallyhouse.sources.warehouse import ConcurrentCommitError, Warehouse
from tallyhouse.tables import FACTS
from tests.support import (
    make_fact_row,
    make_facts_df,
    make_csv_line,
    collect_sorted_rows,
    make_staging_df,
)


def append_facts(warehouse, *transaction_ids: str) -> None:
    """Append one data file per transaction ID."""
    with warehouse.change() as txn:
        for transaction_id in transaction_ids:
            txn.append(
                FACTS, make_facts_df(warehouse.spark, [make_fact_row(transaction_id)])
            )


def read_transaction_ids(source) -> list[str]:
    return [
        transaction_id
        for transaction_id, in collect_sorted_rows(source.read(FACTS), "transaction_id")
    ]


def test_failed_transaction_is_not_committed(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.append(FACTS, make_facts_df(spark, [make_fact_row("a")]))
        assert read_transaction_ids(txn) == ["a"]
        raise ZeroDivisionError
    assert read_transaction_ids(warehouse) == []


def test_conflicting_commit_is_rejected(spark, warehouse):
    stale_txn = warehouse.change()
    stale_txn.append(FACTS, make_facts_df(spark, [make_fact_row("slow")]))
    append_facts(warehouse, "quick")
    with pytest.raises(ConcurrentCommitError):
        warehouse.publish(stale_txn)
    assert read_transaction_ids(warehouse) == ["quick"]


def test_snapshot_is_isolated_from_later_commits(warehouse):
    append_facts(warehouse, "a", "b")
    snapshot = warehouse.version()
    with warehouse.change() as txn:
        txn.delete(FACTS, col("transaction_id") == "a")
    assert read_transaction_ids(warehouse) == ["b"]
    assert (
        read_transaction_ids(snapshot)
        == read_transaction_ids(warehouse.version(1))
        == ["a", "b"]
    )


def test_upsert_does_not_rewrite_existing_files(spark, warehouse):
    append_facts(warehouse, "updated", "stale", "untouched")
    files_before = warehouse.version().files_of(FACTS)
    lines = [
        make_csv_line("updated", "2026-02-01"),
        make_csv_line("stale", "2025-01-01"),
        make_csv_line("new"),
    ]
    merged_df = merge_sales(
        warehouse, parse_valid_sales(make_staging_df(spark, {"f.csv": lines}))
    )
    assert dict(collect_sorted_rows(merged_df, "transaction_id", "action")) == {
        "updated": "UPDATED",
        "stale": "KEPT",
        "untouched": "KEPT",
        "new": "INSERTED",
    }
    assert set(files_before) < set(warehouse.version().files_of(FACTS))


def test_sparse_updates_have_low_write_amplification_and_survive_compaction(
    spark, warehouse
):
    def make_sales_df(step: int, hour: int):
        timestamp_expr = (
            f"concat(date_add('2026-01-01', int(id DIV 2000)), 'T{hour}:00')"
        )
        line_expr = (
            f"concat_ws(',', md5(string(id)), {timestamp_expr}, 'north,A,mug,{hour},1')"
        )
        ids_df = spark.range(0, 80_000, step)
        return parse_valid_sales(
            ids_df.selectExpr("'f' source_file", "id line_no", f"{line_expr} raw_line")
        )

    def get_stored_bytes() -> int:
        files = Path(warehouse.root.path.removeprefix("file:")).rglob("*.parquet")
        return sum(file.stat().st_size for file in files)

    def count_by_quantity(source) -> list[tuple]:
        return collect_sorted_rows(source.read(FACTS).groupBy("quantity").count())

    merge_sales(warehouse, make_sales_df(1, 10))
    initial_snapshot = warehouse.version()
    initial_bytes = get_stored_bytes()
    merge_sales(warehouse, make_sales_df(500, 11))
    merge_sales(warehouse, make_sales_df(1000, 12))
    assert get_stored_bytes() - initial_bytes < 0.02 * initial_bytes
    assert count_by_quantity(initial_snapshot) == [(10, 80_000)]
    assert count_by_quantity(warehouse) == [(10, 79_840), (11, 80), (12, 80)]
    compact(warehouse, FACTS)
    assert count_by_quantity(warehouse) == [(10, 79_840), (11, 80), (12, 80)]
    assert list(warehouse.version().files) == [FACTS.name]


def test_exactly_one_concurrent_writer_commits_each_version(spark, warehouse):
    def try_commit(txn) -> bool:
        try:
            warehouse.publish(txn)
        except ConcurrentCommitError:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        for expected_version in range(1, 38):
            assert sum(pool.map(try_commit, [warehouse.change()] * 8)) == 1
            assert (
                Warehouse(spark, warehouse.root.path).version().number
                == expected_version
            )


def test_compaction_preserves_rows_and_leaves_old_files_unreferenced(warehouse):
    append_facts(warehouse, "a", "b", "c")
    files_before = warehouse.version().files_of(FACTS)
    compact(warehouse, FACTS)
    assert read_transaction_ids(warehouse) == ["a", "b", "c"]
    assert len(warehouse.version().files_of(FACTS)) == 1
    assert find_unreferenced_files(warehouse, keep_versions=2).isEmpty()
    assert collect_sorted_rows(
        find_unreferenced_files(warehouse, keep_versions=1), "path"
    ) == sorted(zip(files_before))


def test_scratch_scope_cleans_up_only_its_own_paths(spark):
    scratch_root = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parents[
        1
    ]
    outer_df = materialize(spark.range(3))
    paths_before = set(scratch_root.iterdir())
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: new_scratch_path(spark, "x"),
        )
        assert len(set(scratch_root.iterdir()) - paths_before) == 2
    assert set(scratch_root.iterdir()) == paths_before
    assert outer_df.count() == 3
