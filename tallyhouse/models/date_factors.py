"""Fit the date factors of a store-by-date count model using Newton's method.

Given the date factors, each store's factor is determined by its total. Store data therefore stays
distributed, and each pass aggregates it into an exact gradient (one entry per date) and a sparse
approximate Hessian. The exact Hessian links every pair of a store's dates; here each date keeps a
few links, sampled to preserve the expected weight. This slows convergence slightly but does not
change the solution. Plain iterative proportional fitting would need thousands of passes when
stores overlap little in time.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_PER_CELL = 16
_CELL_BATCH_SIZE = 50_000
_GOLDEN_RATIO = (1 + 5**0.5) / 2
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1_000
_MAX_STEP_SIZE = 20
# The factors are identifiable only up to a common scale, so the unregularized Hessian is singular.
_RIDGE = 1e-9


def fit_date_factors(stores: DataFrame, day_totals: np.ndarray) -> np.ndarray:
    """Fit date factors so that each day's modelled total matches its entry in `day_totals`.

    Each row of `stores` has a `total` and, in `days`, the indices of the days it was observed.
    """
    num_days = len(day_totals)
    if not num_days:
        return day_totals
    # Stores with the same sales days can be merged into one row, and most have sales every day.
    patterns = materialize(stores.groupBy("days").agg(F.sum("total").alias("total")))

    # Warm-start with one proportional fitting step to avoid overshooting.
    _, fitted, _ = _aggregate_store_patterns(patterns, day_totals)
    log_factors = np.log(day_totals / fitted * day_totals)
    step = np.zeros(num_days)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = log_factors + step
        log_exposure, fitted, links = _aggregate_store_patterns(
            patterns, np.exp(candidate)
        )
        log_likelihood = day_totals @ candidate - log_exposure
        if log_likelihood < best_log_likelihood - _TOLERANCE * day_totals.sum():
            step /= 4
        elif np.abs(fitted / day_totals - 1).max() < _TOLERANCE:
            return np.exp(candidate)
        else:
            log_factors = candidate - candidate.mean()
            best_log_likelihood = log_likelihood
            step = _solve_newton_step(day_totals, fitted, *links)
    raise RuntimeError(
        f"the date factors did not settle within {_MAX_ITERATIONS} passes"
    )


def _solve_newton_step(
    actual: np.ndarray,
    fitted: np.ndarray,
    day: np.ndarray,
    other_day: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, with the link Laplacian as the Hessian."""
    num_days, ridge = len(actual), _RIDGE * fitted
    diagonal = (
        np.bincount(day, weight, num_days)
        + np.bincount(other_day, weight, num_days)
        + ridge
    )
    step = np.zeros(num_days)
    direction = np.zeros(num_days)
    residual = actual - fitted
    prev_norm_sq = np.inf
    tolerance = 1e-10 * residual @ (residual / diagonal)
    for _ in range(10 * num_days):
        if (norm_sq := residual @ (residual / diagonal)) <= tolerance:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        flow = weight * (direction[day] - direction[other_day])
        hessian_product = (
            np.bincount(day, flow, num_days)
            - np.bincount(other_day, flow, num_days)
            + ridge * direction
        )
        alpha = norm_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_norm_sq = norm_sq
    return step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)


def _aggregate_store_patterns(
    patterns: DataFrame, factors: np.ndarray
) -> tuple[float, np.ndarray, list]:
    """Return the log exposure, fitted day totals, and links as (day, other day, weight) arrays."""
    terms = patterns.mapInArrow(
        partial(_compute_matrix_batches, factors), "day long, other long, term double"
    )
    sums = terms.groupBy("day", "other").sum("term").toArrow()
    day, other_day, term = (column.to_numpy() for column in sums.columns)
    fitted = np.bincount(day[day == other_day], term[day == other_day], len(factors))
    return (
        term[day > other_day].sum(),
        fitted,
        [column[day < other_day] for column in (day, other_day, term)],
    )


def _compute_matrix_batches(
    factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse matrix: links above its diagonal, fitted totals on it, log exposure below."""
    for batch in batches:
        stride = _CELL_BATCH_SIZE // pc.max(batch["days"].value_lengths()).as_py() + 1
        for start in range(0, len(batch), stride):
            entries = _generate_matrix_entries(factors, batch.slice(start, stride))
            day, other_day, term = map(np.hstack, zip(*entries, strict=True))
            flat_idx, inverse_idx = np.unique(
                day * (len(factors) + 1) + other_day, return_inverse=True
            )
            day, other_day = np.divmod(flat_idx, len(factors) + 1)
            yield pa.record_batch(
                {"day": day, "other": other_day, "term": np.bincount(inverse_idx, term)}
            )


def _generate_matrix_entries(
    factors: np.ndarray, patterns: pa.RecordBatch
) -> Iterator[tuple]:
    totals = patterns["total"].to_numpy()
    days = patterns["days"].flatten().to_numpy().astype(np.int64)
    lengths = patterns["days"].value_lengths().to_numpy()
    store_idx, last_idx = np.repeat(
        [np.arange(len(totals)), np.cumsum(lengths) - 1], lengths, axis=1
    )
    exposure = np.bincount(store_idx, factors[days])
    shares = factors[days] / exposure[store_idx]
    fitted = shares * totals[store_idx]
    yield 1, 0, totals @ np.log(exposure)
    yield days, days, fitted

    # Sample linked days at evenly spaced quantiles of the store's shares. The quantiles depend only
    # on the day, so similar stores sample the same few links.
    cumulative_shares = np.cumsum(shares)
    for link in range(_LINKS_PER_CELL):
        quantile = (link + (days + 1) * _GOLDEN_RATIO % 1) / _LINKS_PER_CELL
        linked_idx = np.minimum(
            np.searchsorted(cumulative_shares, store_idx + quantile), last_idx
        )
        weight = (
            fitted
            * shares[linked_idx]
            / (shares + shares[linked_idx])
            / _LINKS_PER_CELL
        )
        endpoints = np.sort([days, days[linked_idx]], axis=0)
        yield *endpoints, np.where(endpoints[0] < endpoints[1], weight, 0)
