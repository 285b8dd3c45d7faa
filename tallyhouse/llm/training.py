"""Shared classifier utilities: holdout split, bounded sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from tallyhouse.execution import materialize
from tallyhouse.llm.corpus import NON_WHITESPACE_PATTERN

_MAX_ITERATIONS = 3_000
_CONVERGENCE_TOLERANCE = 1e-7


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of the documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return `doc_id` and `label_column`, aliased as `label`, for rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


@dataclass(frozen=True)
class TrainingSample:
    """Distinct (`text`, `label`) rows, with each class's inverse sampling rate in `stands_for`."""

    rows: DataFrame
    stands_for: np.ndarray

    def row_weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that restore the class proportions of the full labelled set."""
        return (self.stands_for / self.stands_for.min())[labels]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> TrainingSample:
    """Deterministically sample at most `rows_per_class` full texts for each of labels 0 and 1.

    Other labels, labels with no matching document and blank texts are excluded.
    """
    valid_labels = materialize(
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    class_counts = valid_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    inverse_rates = np.maximum(np.array(class_counts) / rows_per_class, 1.0)
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53

    def sample_class(label: int) -> DataFrame:
        candidates = valid_labels.filter(
            (col("label") == label) & (uniform_hash < float(2 / inverse_rates[label]))
        )
        return candidates.orderBy(uniform_hash, "doc_id").limit(rows_per_class)

    sampled_labels = broadcast(sample_class(0).union(sample_class(1)))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample_df = (
        texts.filter(col("text").rlike(NON_WHITESPACE_PATTERN))
        .distinct()
        .repartition(num_partitions, "text")
    )
    return TrainingSample(materialize(sample_df), inverse_rates)


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix with one row per sampled text: `value[i]` is at `row[i]`, `column[i]`."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def sigmoid(log_odds):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: SparseFeatures,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
    lasso: float = 0.0,
    lowest: float | np.ndarray = -np.inf,
) -> np.ndarray:
    """Fit a logistic regression by accelerated proximal gradient descent.

    Returns one weight per column, followed by the intercept. The L2 penalty `ridge` shrinks all
    coefficients towards `prior`, so empty input returns `prior`. The L1 penalty `lasso` (also
    centred on `prior`) and the lower bound `lowest` apply to the weights but not the intercept.
    """
    num_rows, num_cols = len(labels), len(prior)
    row_idx = np.concatenate([features.row, np.arange(num_rows)])
    col_idx = np.concatenate([features.column, np.full(num_rows, num_cols - 1)])
    values = np.concatenate([features.value, np.ones(num_rows)])
    row_norms = np.bincount(row_idx, np.abs(values), num_rows) * sample_weights
    step = 1 / (
        np.bincount(col_idx, np.abs(values) * row_norms[row_idx], num_cols) / 4 + ridge
    )

    coefs = lookahead = prior.astype(float)
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        errors = sample_weights * (
            sigmoid(np.bincount(row_idx, values * lookahead[col_idx], num_rows))
            - labels
        )
        gradient = np.bincount(col_idx, values * errors[row_idx], num_cols) + ridge * (
            lookahead - prior
        )
        updated = lookahead - step * gradient
        thresholded = updated - np.clip(updated - prior, -lasso * step, lasso * step)
        updated[:-1] = np.maximum(thresholded[:-1], lowest)
        if np.abs(updated - lookahead).max() < _CONVERGENCE_TOLERANCE:
            return updated
        momentum_steps = (
            0
            if ((lookahead - updated) / step) @ (updated - coefs) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = updated, updated + momentum_steps / (momentum_steps + 3) * (
            updated - coefs
        )
    return coefs
