"""Segment stores by their hourly sales profiles using k-means.

Multiple restarts are initialized and evaluated together on all stores. The best is then refined
with Lloyd's algorithm, run as Spark aggregations, until the centres converge. Unlike MLlib's
k-means, the result does not depend on the input partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, xxhash64

from tallyhouse.execution import materialize
from tallyhouse.functions.dates import utc_hour
from tallyhouse.models.restarts import find_best_initial_centres

_SHARE_COLUMNS = [f"share_{hour}" for hour in range(24)]
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 0.0002


def build_hourly_profiles(facts: DataFrame, min_sales: int) -> DataFrame:
    """Compute sales shares by UTC hour for stores with a non-empty id and at least `min_sales`."""
    shares = (
        expr(f"sum(IF(hour = {hour}, count, 0)) / sum(count) AS {name}")
        for hour, name in enumerate(_SHARE_COLUMNS)
    )
    return (
        facts.filter("store_id != ''")
        .groupBy("store_id", utc_hour("sold_at").alias("hour"))
        .count()
        .groupBy("store_id")
        .agg(F.sum("count").alias("transactions"), *shares)
        .filter(col("transactions") >= min_sales)
    )


def segment_stores(
    facts: DataFrame, num_segments: int = 4, min_sales: int = 20
) -> DataFrame:
    """Return each store's `segment` (its cluster's lowest store id) and `distance` to the centre."""
    profiles = materialize(build_hourly_profiles(facts, min_sales))
    points = profiles.select(
        xxhash64("store_id").alias("lot"), array(*_SHARE_COLUMNS).alias("point")
    )
    centres = find_best_initial_centres(points, num_segments)
    if not len(centres):
        return profiles.selectExpr(
            "store_id", "transactions", "store_id segment", "0D distance"
        )

    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centres)
        labels, means = _compute_segment_means(assignments)
        if len(means) < len(centres):
            farthest = (
                assignments.orderBy(desc("distance"), "store_id")
                .select(*_SHARE_COLUMNS)
                .first()
            )
            centres = np.vstack([means, [farthest] * (len(centres) - len(means))])
        elif np.linalg.norm(means - centres, axis=1).max() > _CONVERGENCE_TOLERANCE:
            centres = means
        else:
            return assignments.select(
                "store_id",
                "transactions",
                lit(labels)[col("centre")].alias("segment"),
                _distances_to_centres(means)[col("centre")].alias("distance"),
            )
    raise RuntimeError(f"the segments did not settle within {_MAX_ITERATIONS} passes")


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    return profiles.withColumn("distances", _distances_to_centres(centres)).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS centre",
    )


def _distances_to_centres(centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        squared_diffs = (
            f"pow({name} - {x!r}D, 2)"
            for name, x in zip(_SHARE_COLUMNS, centre, strict=True)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")


def _compute_segment_means(assignments: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the lowest store id and the mean profile of each non-empty segment."""
    # Decimal sums are order-independent.
    means = (
        expr(f"double(avg(CAST({name} AS decimal(15,14))))") for name in _SHARE_COLUMNS
    )
    rows = sorted(
        assignments.groupBy("centre").agg(F.min("store_id"), *means).collect()
    )
    return [row[1] for row in rows], np.array([row[2:] for row in rows])
