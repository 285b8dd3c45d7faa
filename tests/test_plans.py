"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tallyhouse.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyhouse.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, str(data_dir / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["normalize_sales", "coerce_columns", "late_arrivals"])
def test_validation_splits_and_casts_once_without_python_udf_or_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == plan.count("as timestamp_ntz") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("name", ["dedup_latest", "fact_change_feed"])
def test_deduplication_uses_partial_aggregation_and_one_shuffle_per_scan(plan_of, name):
    plan = plan_of(name)
    assert "partial_min_by" in plan
    assert "Window" not in plan
    assert plan.count("Exchange") == plan.count("FileScan")


@pytest.mark.parametrize("name", ["top_products_per_store", "quarantine_review_sample"])
def test_rank_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["reconciliation", "store_feed_gaps", "admit_files"])
def test_totals_and_rule_matching_avoid_cross_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_store_summary_prunes_unused_columns(plan_of):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of("store_daily_summary")
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "business_date",
        "store_id",
        "quantity",
        "price",
    ]


def test_inject_late_rows_pushes_down_date_filter(plan_of):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(business_date", plan_of("inject_late_rows")
    )


def test_file_overlap_explodes_pairs_once_with_broadcast_disabled(plan_of, configure):
    configure({BROADCAST_LIMIT_SETTING: -1})
    assert plan_of("file_overlap").count("Generate explode(those") == 1
