"""Near-duplicate document detection using SimHash and the pigeonring principle.

Split the bits of a fingerprint into a ring of m segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018). With m = 2d + 1 the first two segments must be equal, so they are the join key. The
longer chains prune candidate pairs before the full Hamming distance check.

Fingerprints that share a hot key can differ only in their remaining bits. Those bits form a smaller
ring, which is searched recursively. This keeps buckets small without missing any pairs.
"""

from functools import reduce
from itertools import islice, repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    count,
    expr,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.llm.corpus import drop_null_doc_ids, text_or_empty, exclude_documents
from tallyhouse.operators.components import label_components
from tallyhouse.operators.lookup import Lookup, join_lookup

_FINGERPRINT_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash by strict bitwise majority over the XXH64 hashes of word shingles.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle,
    and text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest ID in the connected component.

    Texts are hashed in full, regardless of length. Null and blank texts have fingerprint 0 and are
    clustered like any other. Duplicate input rows are preserved. Fingerprints are deduplicated
    before the search, and `max_bucket_size` only affects load balancing. Empty input produces no
    clusters.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed = materialize_as_table(
        drop_null_doc_ids(docs).select(
            "doc_id", simhash(text_or_empty().cast("binary")).alias("fingerprint")
        )
    )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = find_near_duplicate_pairs(fingerprints, max_distance, max_bucket_size)
    components = label_components(fingerprints, "doc_id", edges).select(
        "fingerprint", "component"
    )
    return join_lookup(hashed, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("component").alias("component_id")
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep exactly one row for the lowest `doc_id` in each cluster from `cluster_by_simhash`."""
    duplicates = materialize(
        clusters.groupBy("doc_id")
        .agg(expr("any(doc_id = component_id) AS is_first"), count("*").alias("copies"))
        .filter("NOT is_first OR copies > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = Lookup(repeated_ids).join_unique(docs, ["doc_id"], "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return `doc_id` pairs for distinct fingerprints within Hamming distance `max_distance`.

    A pair may be returned more than once.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    num_segments = 2 * max_distance + 1
    df = fingerprints.selectExpr(
        "doc_id", "fingerprint", "0L AS bucket", "fingerprint AS ring"
    )
    width, pair_dfs = _FINGERPRINT_BITS, []
    while True:
        key_bits = min(2 * width // num_segments, width)
        df = _rotate_and_bucket(df, width, num_segments, key_bits)
        bucket_sizes = df.groupBy("bucket").count()
        hot_buckets = Lookup(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
        )
        # A ring with fewer bits than segments cannot be split further, and has few values anyway.
        if width - key_bits < num_segments or hot_buckets.table.isEmpty():
            return reduce(
                DataFrame.union,
                pair_dfs,
                _find_pairs_in_buckets(df, width, max_distance),
            )
        pair_dfs.append(
            _find_pairs_in_buckets(
                hot_buckets.join(df, ["bucket"], "left_anti"), width, max_distance
            )
        )
        hot_df = hot_buckets.join(df, ["bucket"], "left_semi")
        df = materialize(
            hot_df.withColumn("ring", shiftrightunsigned("ring", key_bits))
        )
        width -= key_bits


def _rotate_and_bucket(
    df: DataFrame, width: int, num_segments: int, key_bits: int
) -> DataFrame:
    """Rotate each ring to every segment offset and subdivide its bucket by the low `key_bits` bits."""
    offsets = (segment * width // num_segments for segment in range(num_segments))
    rotations = [
        _low_bits(
            shiftrightunsigned("ring", n).bitwiseOR(shiftleft("ring", width - n)), width
        )
        for n in offsets
    ]
    rotated_df = df.select(
        "doc_id",
        "fingerprint",
        "bucket",
        posexplode(array(*rotations)).alias("turn", "ring"),
    )
    bucket = xxhash64("bucket", "turn", _low_bits(col("ring"), key_bits))
    return rotated_df.select("doc_id", "fingerprint", bucket.alias("bucket"), "ring")


def _find_pairs_in_buckets(df: DataFrame, width: int, max_distance: int) -> DataFrame:
    num_segments = 2 * max_distance + 1
    differing_bits = expr("a.ring ^ b.ring")
    chain_filters = [
        bit_count(_low_bits(differing_bits, length * width // num_segments))
        <= length * max_distance // num_segments
        for length in range(3, num_segments)
    ]
    is_candidate = expr("a.bucket = b.bucket AND a.fingerprint < b.fingerprint")
    is_within_distance = (
        expr("bit_count(a.fingerprint ^ b.fingerprint)") <= max_distance
    )
    join_condition = reduce(and_, [is_candidate, *chain_filters, is_within_distance])
    return (
        df.alias("a")
        .join(df.alias("b"), join_condition)
        .selectExpr("a.doc_id a", "b.doc_id b")
    )


def _low_bits(value: Column, num_bits: int) -> Column:
    return (
        value
        if num_bits == _FINGERPRINT_BITS
        else value.bitwiseAND((1 << num_bits) - 1)
    )
