"""K-means initialization using multiple k-means++ restarts that share each pass over the data."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, xxhash64

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_RESTARTS = 64
_MAX_ITERATIONS = 30
_MIN_IMPROVEMENT = 0.001
# Fixed-point resolution. Summing integer multiples of it makes the result order-independent.
_UNIT = 2.0**-32


def find_best_initial_centres(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the centres of the restart with the lowest within-cluster sum of squares.

    Each row needs a `point` with coordinates in [0, 1] and a `lot` hash used as its random seed.
    If there are fewer than `num_clusters` distinct points, each becomes a centre.
    """
    centres = _init_kmeans_plus_plus(points, num_clusters)
    if not centres.size:
        return centres[0]
    best_cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        partial_sums = points.mapInArrow(
            partial(_compute_cluster_sums, centres), "slot long, term long"
        )
        sums = (
            partial_sums.groupBy("slot")
            .sum("term")
            .toArrow()
            .sort_by("slot")[1]
            .to_numpy()
        )
        sizes, squared_errors, point_sums = np.split(
            sums.reshape(*centres.shape[:2], -1), [1, 2], axis=2
        )
        centres = np.where(sizes > 0, point_sums / np.maximum(sizes, 1), centres)
        costs = squared_errors.sum(axis=(1, 2))
        if costs.min() >= best_cost * (1 - _MIN_IMPROVEMENT):
            break
        best_cost = costs.min()
    return centres[costs.argmin()]


def _init_kmeans_plus_plus(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample each restart's centres, weighting points by squared distance to the nearest centre."""
    hashes = array(
        *(xxhash64("lot", "draw", lit(restart)) for restart in range(_NUM_RESTARTS))
    )
    centres: list[list] = [[] for _ in range(_NUM_RESTARTS)]
    for draw in range(num_clusters):
        hashed_points = points.withColumn("draw", lit(draw)).select(
            "point", hashes.alias("lots")
        )
        candidates = hashed_points.mapInArrow(
            partial(_sample_weighted_candidates, np.array(centres)),
            "restart long, bid double, point array<double>",
        )
        samples = (
            candidates.filter("bid > 0")
            .groupBy("restart")
            .agg(F.max(struct("bid", "point")))
        )
        for restart, sample in samples.collect():
            centres[restart].append(sample.point)
    return np.array(centres)


def _sample_weighted_candidates(
    centres: np.ndarray, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Draw one weighted sample per batch and restart as the argmax of weight / Exp(1) variate."""
    for batch in batches:
        points = _to_matrix(batch["point"])
        uniform = (_to_matrix(batch["lots"]) % 2**52 + 0.5) / 2**52
        weights = (
            [
                _squared_distances(points, restart_centres).min(axis=1)
                for restart_centres in centres
            ]
            if centres.size
            else 1.0
        )
        scores = weights / -np.log(uniform.T)
        candidates = list(points[scores.argmax(axis=1)])
        yield pa.record_batch(
            {
                "restart": range(_NUM_RESTARTS),
                "bid": scores.max(axis=1),
                "point": candidates,
            }
        )


def _compute_cluster_sums(
    centres: np.ndarray, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Sum point counts, squared distances and coordinates per restart and cluster."""
    num_restarts, num_clusters, num_dimensions = centres.shape
    sums = np.zeros((num_restarts, num_clusters, num_dimensions + 2), np.int64)
    for batch in batches:
        points = _to_matrix(batch["point"])
        for restart_sums, restart_centres in zip(sums, centres, strict=True):
            sq_distances = _squared_distances(points, restart_centres)
            terms = np.column_stack(
                [np.ones(len(points)), sq_distances.min(axis=1), points]
            )
            np.add.at(
                restart_sums,
                sq_distances.argmin(axis=1),
                np.rint(terms / _UNIT).astype(np.int64),
            )
    yield pa.record_batch({"slot": np.arange(sums.size), "term": sums.ravel()})


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
