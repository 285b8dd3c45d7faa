"""A compression-based document quality classifier.

One zstandard dictionary is trained on good text and another on bad text. Documents are compressed
with each, in chunks so that the dictionaries affect the entire text. The normalized difference in
compressed size is converted to a probability by a logistic regression fitted on labelled texts
held out from dictionary training. The difference is a weak signal for very short texts and for
repetitive texts that compress well either way, so length and compression ratio are also features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.training import (
    SparseFeatures,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)

THRESHOLD = 0.5

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Added to sizes before dividing, so that a few bytes cannot dominate a very short text's score.
_SMOOTHING_BYTES = 64
_NUM_FEATURES = 3
# Monotonic constraint: better compression with the good dictionary must not lower the score.
_SLOPE_LOWER_BOUNDS = np.array([0, -np.inf, -np.inf])
_RIDGE = 0.02


@dataclass(frozen=True)
class CompressionDictionaries:
    """The serialized zstandard dictionary for each class, empty if the class has no examples."""

    bad: bytes
    good: bytes

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's normalized size difference, log compression ratio and inverse length."""
        compressors = [_build_compressor(self.bad), _build_compressor(self.good)]
        sizes = np.full((len(texts), 3), float(_SMOOTHING_BYTES))
        for size, text in zip(sizes, texts, strict=True):
            chunks = _chunk_text(text.as_py())
            compressed_sizes = (
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            )
            size += (*compressed_sizes, sum(map(len, chunks)))
        bad, good, raw = sizes.T
        ratio = np.maximum(bad, good) / raw
        return np.column_stack(
            [(bad - good) / (bad + good), np.log(ratio), _SMOOTHING_BYTES / raw]
        )


@dataclass(frozen=True)
class Calibration:
    """A logistic regression that clips features to their training range to avoid extrapolation."""

    slopes: np.ndarray
    intercept: float
    lowest: np.ndarray
    highest: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        clipped = np.clip(features, self.lowest, self.highest)
        return sigmoid((clipped * self.slopes).sum(1) + self.intercept)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the calibration that maps their features to a probability."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, column: str = "text") -> Column:
        """Return the probability that the untruncated text is good, or 0 if it is null or blank."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = self.calibration.probabilities(self.dictionaries.measure(texts))
            has_words = [bool(text.as_py().strip()) for text in texts]
            return pa.array(np.where(has_words, scores, 0.0))

        return quality_score(text_or_empty(column).cast("binary"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    chunks_per_dictionary: int = 16_000,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model to the `text` of documents whose `label` is 1 (good) or 0 (bad).

    At most `rows_per_class` documents are sampled per label. Half train the dictionaries, each on
    at most `chunks_per_dictionary` 512-byte chunks, and the other half calibrate the score.
    If there are no labels, every non-blank text scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, rows_per_class)
    texts = sample.rows.select(col("text").cast("binary"), "label")
    is_calibration = pmod(xxhash64("text"), 2) == 0
    chunks = texts.filter(~is_calibration).mapInArrow(_chunk_batches, texts.schema)

    def train_class_dictionary(label: int) -> bytes:
        shuffled = chunks.filter(col("label") == label).orderBy(xxhash64("text"))
        examples = shuffled.limit(chunks_per_dictionary).toArrow()["text"].to_pylist()
        return _build_dictionary(examples, dictionary_bytes)

    dictionaries = CompressionDictionaries(
        bad=train_class_dictionary(0), good=train_class_dictionary(1)
    )

    @arrow_udf("array<double>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(dictionaries.measure(batch).tolist(), pa.list_(pa.float64()))

    calibration_rows = sorted(
        texts.filter(is_calibration).select("label", extract_features("text")).collect()
    )
    classes = np.array([row[0] for row in calibration_rows], int)
    features = np.array([row[1] for row in calibration_rows]).reshape(-1, _NUM_FEATURES)
    return QualityModel(
        dictionaries, _calibrate(features, classes, sample.row_weights(classes))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores at least `threshold`, without a shuffle.

    Rows are scored independently, so duplicates get the same result. Empty input returns no rows.
    """
    return docs.filter(model.score() >= threshold)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> Calibration:
    if not len(labels):
        return Calibration(zeros := np.zeros(_NUM_FEATURES), 0.0, zeros, zeros)
    mean = features.mean(0)
    std = features.std(0) + 1e-6
    row, column = np.indices(features.shape).reshape(2, -1)
    standardized = SparseFeatures(row, column, ((features - mean) / std).ravel())
    prior = np.zeros(_NUM_FEATURES + 1)
    coefficients = fit_logistic(
        standardized, labels, row_weights, prior, _RIDGE, lowest=_SLOPE_LOWER_BOUNDS
    )
    slopes = coefficients[:-1] / std
    return Calibration(
        slopes, coefficients[-1] - slopes @ mean, features.min(0), features.max(0)
    )


def _build_dictionary(examples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw examples if there is too little training data."""
    if sum(map(len, examples)) <= 2 * size:
        return b"\n".join(examples)[:size]
    return zstandard.train_dictionary(
        size, examples, k=256, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    )


def _chunk_text(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = pa.array(
            [_chunk_text(text.as_py()) for text in batch["text"]], pa.list_(pa.binary())
        )
        labels = batch["label"].take(chunks.value_parent_indices())
        yield pa.record_batch({"text": chunks.flatten(), "label": labels})
