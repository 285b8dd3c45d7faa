"""Tests that skew-resistant operators match their reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, lit, nullif, row_number, spark_partition_id

from tallyhouse.analytics.duplicates import find_overlapping_files
from tallyhouse.operators import running
from tallyhouse.operators.components import label_components
from tallyhouse.operators.lookup import join_lookup
from tests.support import LARGE_DATA_CONF, make_df, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 20,000 rows, 80% of which share a single hot key."""
    return spark.range(20_000).selectExpr(
        "IF(id % 5 > 0, 'hot', string(id % 700)) AS key",
        "id AS place",
        "pmod(xxhash64(id), 1000000) AS value",
    )


def largest_task_share(df) -> float:
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_rows", [1, 200, 10**6])
def test_window_columns_match_native_window_functions(
    skewed, configure, keys, block_rows
):
    configure({running.BLOCK_ROWS_SETTING: block_rows})
    window = Window.partitionBy(*keys).orderBy("place")
    expected = skewed.withColumns(
        {
            "a": row_number().over(window),
            "b": F.sum("value").over(window),
            "c": F.sum("value").over(Window.partitionBy(*keys)),
            "d": F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            "e": F.max("value").over(Window.partitionBy(*keys)),
            "f": lag("value").over(window),
            "g": lead("value").over(window),
        }
    )
    actual = running.with_window_columns(
        skewed,
        keys,
        ["place"],
        a=running.running_row_number(),
        b=running.running_sum("value"),
        c=running.group_sum("value"),
        d=running.max_before("value"),
        e=running.group_max("value"),
        f=running.previous_value("value"),
        g=running.next_value("value"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_window_spreads_hot_key_across_partitions(skewed, configure):
    configure({running.BLOCK_ROWS_SETTING: 200} | NO_COALESCE_CONF)
    numbered_df = running.with_window_columns(
        skewed, ["key"], ["place"], number=running.running_row_number()
    )
    assert largest_task_share(numbered_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, configure, how):
    configure(LARGE_DATA_CONF | NO_COALESCE_CONF)
    df = skewed.withColumn("key", nullif("key", lit("10")))
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("5", None), ("x", 3), (None, 4)]
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, capsys, edges_per_task
):
    chain = random.Random(2).sample(range(100), 100)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [*zip(chain, chain[1:], strict=False), *star_edges, (250, 299), (150, 150)]
    expected = (
        dict.fromkeys(chain, 0) | dict.fromkeys(range(200, 300), 200) | {150: 150}
    )
    components_df = label_components(
        make_df(spark, "node int", list(zip(expected))),
        "node",
        make_df(spark, "a int, b int", edges),
        edges_per_task,
    )
    assert dict(collect_sorted_rows(components_df)) == expected
    components_df.explain("cost")
    assert "E+" not in capsys.readouterr().out, "size estimates grew with the passes"


@pytest.mark.parametrize("files_per_tile", [1, 3, 100])
def test_overlaps_match_set_intersections_for_any_tile_size(spark, files_per_tile):
    rng = random.Random(3)
    ids = {f"f{n:02d}": {str(rng.randrange(60)) for _ in range(5)} for n in range(15)}
    ids |= {f"copy{n}": {"0", "1", "placeholder"} for n in range(8)}
    sales = [(name, key) for name, keys in ids.items() for key in keys] * 2
    overlaps_df = find_overlapping_files(
        make_df(spark, "source_file string, transaction_id string", sales),
        files_per_tile,
    )
    assert collect_sorted_rows(overlaps_df, "file_a", "file_b", "shared_ids") == [
        (a, b, len(ids[a] & ids[b]))
        for a, b in combinations(sorted(ids), 2)
        if ids[a] & ids[b]
    ]
