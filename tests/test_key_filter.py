"""Tests for joins where the smaller side is too large to broadcast but its Bloom filter is not."""

import pytest

from tallyhouse.operators.key_filter import KeyBloomFilter
from tallyhouse.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, prune_by_keys
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def room_for_128_words(configure):
    configure(
        {BROADCAST_LIMIT_SETTING: 4096, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def test_bloom_filter_splits_all_rows_without_false_negatives(spark):
    keys = make_df(spark, "id int", [(1,), (1,), (-5,)])
    rows = [(n, "own", "own") for n in (None, -5, 1, 1, 2, 3)]
    df = make_df(spark, "id bigint, _slot string, _word string", rows)
    candidates, unmatched = KeyBloomFilter(keys, words=4).divide(df)
    assert collect_sorted_rows(candidates) == rows[1:4]
    assert collect_sorted_rows(unmatched) == [rows[0], *rows[4:]]


@pytest.mark.parametrize(
    ("count", "most_strangers"), [(1024, 0.05), (2048, 0.2), (2049, 1.0)]
)
def test_large_batch_pruning_bounds_false_positive_rate(
    spark, room_for_128_words, count, most_strangers
):
    stored = spark.range(count + 20_000).selectExpr(
        "id", "concat('T', id) AS transaction_id"
    )
    pruned = prune_by_keys(
        stored, stored.filter(f"id < {count}").select("transaction_id")
    )
    assert pruned.columns == stored.columns
    true_positives, total = pruned.selectExpr(
        f"count_if(id < {count})", "count(*)"
    ).first()
    assert true_positives == count
    assert total - true_positives <= most_strangers * 20_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_wide_join_matches_standard_join(spark, room_for_128_words, how):
    left_df = spark.range(5000).selectExpr(
        "repeat(id, 3) AS text", "nullif(id DIV 2, 0) AS id"
    )
    lookup_df = spark.range(1000).selectExpr("id DIV 2 * 7 AS id", "id AS mark")
    actual = Lookup(lookup_df).join_wide(left_df, ["id"], how)
    expected = left_df.join(lookup_df, "id", how)
    assert actual.dtypes == expected.dtypes
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
