"""Distributed word n-gram counts across text spans.

One row per n-gram would add far more overhead than payload. Instead, spans are hash-partitioned
into blocks, and each block's n-grams are shuffled as one packed row per hash range (shard). Counts
are pre-aggregated within each block, so even an n-gram present in every span causes no skew.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.compact_windows import (
    group_start_indices,
    lookup_sorted_indices,
    hash_ngrams,
)

_BLOCK_WORDS = 250_000
# An n-gram's hash, first occurrence (document and offset), occurrence count and last document.
_NGRAM_COUNT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("at", "<i4"),
        ("count", "<i8"),
        ("last_doc_id", "<i8"),
    ]
)
_PACKED_COUNTS_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "tallies": pa.binary()}
)


def apply_with_ngram_counts(
    spans: DataFrame,
    ngram_size: int,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func(block, own, overall)` to blocks of materialized spans with hashed `words`.

    Both arrays have one count record per n-gram in the block, in order. `own` describes that
    occurrence alone. `overall` holds the aggregate over all spans if the n-gram appears in multiple
    documents, and otherwise equals `own`.
    """
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_words = spans.selectExpr("coalesce(sum(stop - start), 0)").first()[0]
    num_blocks = max(num_partitions, total_words // _BLOCK_WORDS)

    def count_by_shard(block: pa.Table) -> pa.Table:
        counts, _ = _merge_counts(_extract_ngrams(block, ngram_size))
        shard_ids = ((counts["key"] >> 32) * num_blocks >> 32).astype(np.int64)
        return _pack_counts(
            np.full(len(shard_ids), block["block"][0].as_py()), shard_ids, counts
        )

    def apply_to_block(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        own = _extract_ngrams(block, ngram_size)
        shared = _unpack_counts(packed_totals.sort_by("shard"))
        overall = own.copy()
        indices = lookup_sorted_indices(shared["key"], own["key"])
        overall[indices < len(shared)] = shared.take(indices[indices < len(shared)])
        return func(block, own, overall)

    def assign_blocks() -> DataFrame:
        return spans.withColumn("block", pmod(xxhash64("doc_id", "start"), num_blocks))

    packed_schema = from_arrow_schema(_PACKED_COUNTS_SCHEMA)
    partial_counts = (
        assign_blocks().groupBy("block").applyInArrow(count_by_shard, packed_schema)
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shared_ngrams, packed_schema
    )
    cogrouped = assign_blocks().groupBy("block").cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(apply_to_block, from_arrow_schema(schema))


def count_ngrams_per_span(block: pa.Table, ngram_size: int) -> np.ndarray:
    """Count the n-grams of `ngram_size` words in each span."""
    return np.maximum(
        _element_counts(block["words"], np.dtype(np.uint32)) - ngram_size + 1, 0
    )


def _extract_ngrams(block: pa.Table, ngram_size: int) -> np.ndarray:
    word_counts = count_ngrams_per_span(block, 1)
    ngram_counts = count_ngrams_per_span(block, ngram_size)
    keys = hash_ngrams(
        np.frombuffer(b"".join(block["words"].to_pylist()), np.uint32), ngram_size
    )
    offsets = np.arange(ngram_counts.sum()) - np.repeat(
        ngram_counts.cumsum() - ngram_counts, ngram_counts
    )
    ngrams = np.empty(len(offsets), _NGRAM_COUNT_DTYPE)
    ngrams["key"] = keys[
        np.repeat(word_counts.cumsum() - word_counts, ngram_counts) + offsets
    ]
    ngrams["doc_id"] = ngrams["last_doc_id"] = np.repeat(
        block["doc_id"].to_numpy(), ngram_counts
    )
    ngrams["at"] = np.repeat(block["start"].to_numpy(), ngram_counts) + offsets
    ngrams["count"] = 1
    return ngrams


def _merge_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate counts by key, returning the sorted totals and each input's index into them."""
    order = counts["key"].argsort()
    counts = counts.take(order)
    starts = group_start_indices(counts["key"])
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    totals = counts.take(starts)
    totals["doc_id"] = np.minimum.reduceat(counts["doc_id"], starts)
    is_later = counts["doc_id"] > totals["doc_id"][group_ids]
    counts["at"][is_later] = np.iinfo(np.int32).max
    totals["at"] = np.minimum.reduceat(counts["at"], starts)
    totals["count"] = np.add.reduceat(counts["count"], starts)
    totals["last_doc_id"] = np.maximum.reduceat(counts["last_doc_id"], starts)
    inverse_indices = np.empty_like(group_ids)
    inverse_indices[order] = group_ids
    return totals, inverse_indices


def _aggregate_shared_ngrams(shard: pa.Table) -> pa.Table:
    """Return, for each block, the totals of its n-grams that appear in multiple documents."""
    totals, inverse_indices = _merge_counts(_unpack_counts(shard))
    block_ids = np.repeat(
        shard["block"].to_numpy(), _element_counts(shard["tallies"], _NGRAM_COUNT_DTYPE)
    )
    is_shared = (totals["doc_id"] < totals["last_doc_id"])[inverse_indices]
    shard_ids = np.full(is_shared.sum(), shard["shard"][0].as_py())
    return _pack_counts(
        block_ids[is_shared], shard_ids, totals.take(inverse_indices[is_shared])
    )


def _pack_counts(
    block_ids: np.ndarray, shard_ids: np.ndarray, counts: np.ndarray
) -> pa.Table:
    starts = group_start_indices(block_ids, shard_ids)
    buffer = counts.tobytes()
    byte_offsets = [*(starts * _NGRAM_COUNT_DTYPE.itemsize).tolist(), len(buffer)]
    payloads = [buffer[start:stop] for start, stop in pairwise(byte_offsets)]
    return pa.table(
        [block_ids[starts], shard_ids[starts], payloads], schema=_PACKED_COUNTS_SCHEMA
    )


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(packed["tallies"].to_pylist()), _NGRAM_COUNT_DTYPE)


def _element_counts(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64) // dtype.itemsize
