import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalize_rows,
)
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tests.llm.support import (
    reference_components,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def groups(spark, rows, **options) -> list[tuple]:
    df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    return collect_sorted_rows(cluster_embeddings(with_clashing_columns(df), **options))


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    cluster_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), cluster_ids[n], cluster_ids[n] == n)
        for n in cluster_ids
    ]


def make_vectors_with_similarity(
    cosine: float, unit_vectors: np.ndarray, seed: int
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_lsh_maintains_recall_with_longer_keys_for_large_corpus():
    lsh = CrossPolytopeLSH.for_corpus(10**9, 100, 0.95, recall=0.99)
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(500, 100)))
    collisions = (
        lsh.buckets(unit_vectors)
        == lsh.buckets(make_vectors_with_similarity(0.95, unit_vectors, 2))[..., :1]
    )
    assert lsh.functions == 5 and collisions.any(axis=(1, 2)).mean() > 0.97


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(800, 48)))
    above_threshold = make_vectors_with_similarity(0.9501, unit_vectors[:400], 2)
    below_threshold = make_vectors_with_similarity(0.9499, unit_vectors[400:], 3)
    actual = groups(
        spark,
        enumerate(np.vstack([unit_vectors, above_threshold, below_threshold]).tolist()),
    )
    degrees = np.array([row[1] for row in actual])
    assert (
        degrees[:400].mean() > 0.97
        and degrees.max() == 1
        and not degrees[400:800].any()
    )


def test_counts_each_edge_once_in_dense_cluster_core_and_periphery(spark, as_if_huge):
    rng = np.random.default_rng(4)
    noise_scale = np.repeat([0.04, 0.14], [100, 40])[:, None]
    cluster = np.sign(rng.normal(size=64)) + noise_scale * rng.normal(size=(140, 64))
    angles = np.arange(12) * 0.2
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)])
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 60], chain, rng.normal(size=(100, 64))])
    )
    assert groups(
        spark, enumerate(vectors.tolist()), tile_rows=16
    ) == reference_duplicate_groups(vectors)


def test_handles_invalid_and_extreme_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    valid_vectors = [[1e-300, 0.0], [1e300, 1e298], [2.0, 0.0, 0.0], [-1.0, 0.0]]
    rows = list(enumerate(invalid_vectors * 2 + valid_vectors))
    expected = [(n, 0, n, True) for n in range(16)]
    expected[12:14] = [(12, 1, 12, True), (13, 1, 12, False)]
    assert groups(spark, [*rows, rows[12], (None, [1.0, 0.0])]) == expected


def test_sample_embeddings_match_brute_force(spark, corpus):
    vectors = [
        row[1]
        for row in sorted(read_stored_rows(corpus, "embeddings", "vec_id", "embedding"))
    ]
    actual = collect_sorted_rows(queries.embedding_duplicates(spark, str(corpus)))
    assert actual == reference_duplicate_groups(np.array(vectors))


def test_empty_table_has_no_clusters(spark):
    assert groups(spark, []) == []
