"""Connected components, for grouping nodes that are linked directly or transitively.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with each task also contracting the components within its own partition. The
number of edges never grows, and the number of iterations is polylogarithmic.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.operators.lookup import join_lookup

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def build_shared_value_edges(
    pairs: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Link nodes that share a value to the smallest such node, avoiding pairwise edges."""
    hubs = (
        pairs.groupBy(value_col)
        .agg(F.min(node_col).alias("hub"), F.max(node_col).alias("last"))
        .filter("hub != last")
    )
    return join_lookup(pairs, hubs.drop("last"), [value_col]).select(node_col, "hub")


def label_components(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `component` to distinct nodes: the smallest node reachable via two-column `edges`."""
    stars = _contract_to_stars(edges, edges_per_task).toDF(node_col, "component")
    return nodes.join(stars, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def with_component_totals(labelled: DataFrame, *aggregates) -> DataFrame:
    """Add per-component aggregates with a join, as a component may be too large for a window."""
    labelled = materialize(labelled)
    return join_lookup(
        labelled, labelled.groupBy("component").agg(*aggregates), ["component"]
    )


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each node's smallest reachable index in memory. `endpoints` has one column per edge."""
    parents = np.arange(num_nodes)
    while not np.array_equal(*(roots := parents[endpoints])):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def _contract_to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract the graph until every edge points directly to its component's smallest node."""
    edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    # A hub may start with any number of parents, so partition by both columns to avoid skew. After
    # the first iteration it has at most one parent per task, so partitioning by node is safe.
    partition_cols = ["node", "parent"]
    while True:
        num_partitions = edges.count() // edges_per_task + 1
        partitioned = edges.repartition(num_partitions, *partition_cols)
        edges = materialize(partitioned.mapInArrow(_contract_partition, edges.schema))
        if _is_star_forest(edges):
            return edges
        edges = materialize_as_table(_compress_paths(edges))
        partition_cols = ["node"]


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count(*) AS n"), expr("any(is_child) AS is_child")
    )
    return degrees.filter("is_child AND n > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return (
        join_lookup(edges, grandparents, ["parent"], "left")
        .selectExpr("node", "coalesce(grandparent, parent) AS parent")
        .distinct()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_batches = list(batches)
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, node_ids).to_numpy() for column in edges.columns]
    )
    roots = find_component_roots(endpoints, len(node_ids))
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
    )
