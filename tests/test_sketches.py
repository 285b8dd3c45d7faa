"""Check that approximate reports match exact results within their documented error bounds."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.analytics.feed_quality import estimate_distinct_ids, find_frequent_ids
from tallyhouse.analytics.products import estimate_price_percentiles
from tallyhouse.analytics.timeliness import estimate_load_latency
from tests.support import (
    make_fact_row,
    make_facts_df,
    make_csv_line,
    collect_sorted_rows,
    make_staging_df,
)


@pytest.fixture(scope="module")
def many_lines(spark):
    """Build lines with far more IDs than a sketch holds, a few near the frequency threshold."""
    return spark.range(300_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3000 IN (1, 2, 4) THEN 'on the limit'"
        " WHEN id < 210 THEN 'too rare' ELSE string(id) END AS key",
        "string(int(log10(id + 1))) AS store",
        "concat(key, ' ,time,', store, ',,,,') AS raw_line",
    )


def assert_quantile(
    values: np.ndarray, estimate, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (values <= estimate).mean() >= quantile - rank_error
    assert (values < estimate).mean() <= quantile + rank_error


def test_finds_all_frequent_ids_with_counts_within_tolerance(many_lines):
    exact_counts = Counter(many_lines.select("key").toArrow()["key"].to_pylist())
    expected = {key: exact_counts[key] for key in ("hot", "on the limit")}
    assert expected["on the limit"] == 0.001 * exact_counts.total()
    assert dict(collect_sorted_rows(find_frequent_ids(many_lines))) == pytest.approx(
        expected, abs=75
    )


def test_distinct_ids_are_estimated_within_three_percent(many_lines):
    many_lines.createOrReplaceTempView("many_lines")
    exact_df = many_lines.sparkSession.sql(
        "SELECT store, count(*), count(DISTINCT key) FROM many_lines GROUP BY ROLLUP (store)"
    )
    estimates_df = estimate_distinct_ids(many_lines.select("raw_line")).drop("scope")
    assert collect_sorted_rows(estimates_df) == [
        (store, line_count, pytest.approx(id_count, rel=0.03))
        for store, line_count, id_count in collect_sorted_rows(exact_df)
    ]


def test_sketches_handle_malformed_lines_and_empty_input(spark):
    edge_case_df = make_staging_df(
        spark,
        {
            "f": [
                make_csv_line(" "),
                "TOTAL",
                make_csv_line("a", store=""),
                make_csv_line("a ", "never"),
            ]
        },
    )
    assert collect_sorted_rows(find_frequent_ids(edge_case_df)) == [
        ("TOTAL", 1),
        ("a", 2),
    ]
    assert collect_sorted_rows(estimate_distinct_ids(edge_case_df)) == [
        ("all", None, 2, 1),
        ("store", "", 1, 1),
        ("store", "north", 1, 1),
    ]
    empty_df = make_staging_df(spark, {})
    assert collect_sorted_rows(find_frequent_ids(empty_df)) == []
    assert collect_sorted_rows(estimate_distinct_ids(empty_df)) == [("all", None, 0, 0)]


@pytest.fixture(scope="module")
def many_facts(spark):
    return spark.range(60_000, numPartitions=7).selectExpr(
        "string(int(log10(id + 1))) AS sku",
        "sku AS store_id",
        "CAST(pmod(xxhash64(id), 9999999999) / 100 AS decimal(10,2)) AS price",
        "pmod(hash(id), 100000) - 500 AS delay",
        "timestamp_seconds(0) AS sold_at",
        "timestamp_millis(delay * 1000 + 999) AS processed_at",
    )


def test_price_percentiles_are_within_rank_error(many_facts):
    prices_by_sku = many_facts.select("sku", "price").toPandas().groupby("sku").price
    for sku, transaction_count, *estimates in collect_sorted_rows(
        estimate_price_percentiles(many_facts)
    ):
        assert transaction_count == len(prices_by_sku.get_group(sku))
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(
                prices_by_sku.get_group(sku).values, estimate, quantile, 0.002
            )


def test_load_latencies_are_floored_and_within_rank_error(many_facts):
    latencies_by_store = (
        many_facts.select("store_id", "delay").toPandas().groupby("store_id").delay
    )
    for store, transaction_count, *estimates, max_latency in collect_sorted_rows(
        estimate_load_latency(many_facts)
    ):
        latencies = latencies_by_store.get_group(store).values
        assert (transaction_count, max_latency) == (len(latencies), latencies.max())
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(latencies, estimate, quantile, 0.001)


def test_quantiles_handle_single_sale_with_zero_price_and_negative_latency(spark):
    facts_df = make_facts_df(
        spark, [make_fact_row("early", "2026-03-01T00:00:00.5", store="", price="0")]
    )
    assert collect_sorted_rows(estimate_load_latency(facts_df)) == [
        ("", 1, -1, -1, -1, -1)
    ]
    assert collect_sorted_rows(estimate_price_percentiles(facts_df)) == [
        ("A", 1, *[Decimal(0)] * 3)
    ]
