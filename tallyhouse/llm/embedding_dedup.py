"""Embedding near-deduplication using cross-polytope LSH and cosine similarity verification.

Exact duplicates are collapsed first. Each remaining vector is indexed in one home bucket per hash
table and probes a few buckets. Candidate buckets are found using ids only, and vectors are shuffled
only to buckets where a probe hits another indexed vector. Large buckets are split into tiles of
bounded size to spread them across tasks. Pairs are never shuffled: each task returns a link count
and one edge per vector. A pair is counted only in the first table where it collides, so the
partial counts sum exactly.

Dense clusters of near-duplicates skip pairwise comparison. Vectors within half the threshold angle
of a center vector form a *ball*, in which every pair is linked by the triangle inequality.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.llm.cross_polytope import CrossPolytopeLSH, normalize_rows
from tallyhouse.operators.components import label_components, find_component_roots
from tallyhouse.operators.lookup import Lookup, join_lookup

_VECTOR_BATCH_SIZE = 2_048
_ROUNDING_TOLERANCE = 1e-9
_LINK_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return `n_links`, `component_id` and `kept` for each `vec_id`.

    Two rows are linked if they are an LSH candidate pair and their `embedding` cosine similarity,
    in double precision, is at least `min_cosine`. `recall` is the probability of finding a pair
    exactly at that threshold, regardless of corpus size. The smallest id in each connected
    component is used as the component id and marked as kept.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows count once.
    `tile_rows` only affects load balancing. Empty input produces no clusters.
    """
    vectors = embeddings.filter("vec_id IS NOT NULL").select("vec_id", "embedding")
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    content_hash = concat_ws(" ", *(xxhash64(lit(n), "embedding") for n in range(2)))
    vectors = vectors.withColumn("content", when(is_valid, content_hash))
    members = materialize(
        vectors.groupBy("vec_id").agg(F.max("content").alias("content"))
    )
    representatives = materialize(
        members.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").cast("bigint").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    distinct = materialize_as_table(
        vectors.join(representatives, ["vec_id", "content"]).dropDuplicates(
            ["vec_id", "content"]
        )
    ).drop("content")

    count, dimensions = distinct.selectExpr(
        "count(*)", "mode(size(embedding), true)"
    ).first()
    family = CrossPolytopeLSH.for_corpus(count, dimensions or 1, min_cosine, recall)
    schema = distinct.selectExpr("*", "array(CAST(NULL AS bigint)) AS buckets").schema
    hashed = materialize_as_table(
        distinct.mapInArrow(partial(_hash_embeddings, family=family), schema)
    )
    balls = materialize(_find_dense_balls(hashed, family, min_cosine, tile_rows))
    edges = materialize(
        _find_verified_links(hashed, balls, family, min_cosine, tile_rows).unionByName(
            balls
        )
    )
    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    clusters = (
        label_components(representatives, "vec_id", edges.select("vec_id", "root"))
        .join(link_counts, "vec_id", "left")
        .selectExpr("content", "coalesce(links, 0) + copies - 1 AS links", "component")
    )
    return join_lookup(members, clusters, ["content"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def _explode_probes(hashed: DataFrame, family: CrossPolytopeLSH) -> DataFrame:
    return hashed.selectExpr("*", "posexplode(buckets) AS (probe, bucket)").selectExpr(
        "* EXCEPT (embedding, copies, buckets, probe)",
        f"int(probe DIV {family.probes}) AS hash_table",
        f"probe % {family.probes} = 0 AS is_home",
    )


def _find_dense_balls(
    hashed: DataFrame, family: CrossPolytopeLSH, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return members of large balls, their in-ball `links` and the ball's smallest id as `root`."""
    home_buckets = (
        _explode_probes(hashed, family).filter("is_home").select("vec_id", "bucket")
    )
    hot_buckets = home_buckets.groupBy("bucket").agg(
        F.min("vec_id").alias("root"), F.count("*").alias("size")
    )
    hot_buckets = Lookup(hot_buckets.filter(col("size") > tile_rows))
    if hot_buckets.table.isEmpty():
        return hashed.limit(0).selectExpr("vec_id", "0L AS links", "vec_id AS root")
    center_ids = (
        hot_buckets.join(home_buckets, ["bucket"])
        .groupBy("vec_id")
        .agg(F.min("root").alias("root"))
    )
    centers = hashed.selectExpr("vec_id AS root", "embedding AS centre")
    centers = centers.join(hot_buckets.table, "root", "left_semi")

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        normalized = (
            normalize_rows(np.array([a.values, b.values], np.float64)) for a, b in pairs
        )
        return pa.array([a @ b for a, b in normalized], pa.float64())

    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    members = materialize(
        join_lookup(
            hashed.drop("buckets").join(center_ids, "vec_id"), centers, ["root"]
        )
        .filter(cosine("embedding", "centre") >= half_angle_cosine)
        .select("vec_id", "copies", "root")
    )
    sizes = members.groupBy("root").agg(
        expr("count(*) AS size"),
        expr("sum(copies) AS total"),
        expr("min(vec_id) AS first"),
    )
    large_balls = join_lookup(members, sizes.filter(col("size") > tile_rows), ["root"])
    return large_balls.selectExpr("vec_id", "total - copies AS links", "first AS root")


def _find_verified_links(
    hashed: DataFrame,
    balls: DataFrame,
    family: CrossPolytopeLSH,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    """Return `vec_id`, a partial count of its `links` outside its ball, and a connected `root`."""
    ball_lookup = Lookup(balls.selectExpr("vec_id", "root AS ball"))
    hashed = ball_lookup.join_unique(hashed, ["vec_id"], "left")
    assignments = materialize_as_table(
        _assign_tiles(_explode_probes(hashed, family), tile_rows)
    )

    def verify(tiles: pa.Table) -> pa.Table:
        ordered = tiles.sort_by([("tile", "ascending"), ("is_resident", "ascending")])
        results = (
            _verify_tile_pairs(rows, unit_vectors, family, min_cosine)
            for rows, unit_vectors in _group_by_dimension(ordered)
        )
        return pa.concat_tables(results)

    # Most tiles have only a few rows, so batch several tiles into each Python call.
    num_partitions = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bundle_id = pmod(
        "tile", max(assignments.count() // _VECTOR_BATCH_SIZE, 8 * num_partitions)
    )
    tiled = assignments.join(hashed, "vec_id").withColumn(
        "party", coalesce("ball", "vec_id")
    )
    bundles = tiled.withColumn("bundle", bundle_id).groupBy("bundle")
    return bundles.applyInArrow(verify, "vec_id bigint, links bigint, root bigint")


def _assign_tiles(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each vector to the tiles where it may form a candidate pair.

    Each bucket is a grid, with query vectors hashed into bands across and indexed vectors into
    bands down. If a bucket contains exactly one ball, its members get negative band numbers, and
    those bands do not need to be compared with each other.
    """

    def band_bounds(predicate: str) -> list[Column]:
        ball_count = (
            f"IF(min(ball) = max(ball), count_if({predicate} AND ball IS NOT NULL), 0)"
        )
        other_count = f"count_if({predicate}) - {ball_count}"
        return [
            expr(f"-ceil({ball_count} / {tile_rows})"),
            expr(f"ceil(({other_count}) / {tile_rows})"),
        ]

    def build_assignments(is_indexed: bool, axis: str, other_axis: str) -> Column:
        in_ball_band = expr(f"ball IS NOT NULL AND {axis}_start < 0")
        id_hash = xxhash64("vec_id")
        band = when(in_ball_band, -1 - pmod(id_hash, -col(f"{axis}_start")))
        band = band.otherwise(pmod(id_hash, f"{axis}_stop"))
        start = when(in_ball_band, 0).otherwise(col(f"{other_axis}_start"))
        stop = col(f"{other_axis}_stop")

        def assign_tile(other_band: Column) -> Column:
            tile = xxhash64(
                "bucket", *((other_band, band) if is_indexed else (band, other_band))
            )
            return struct(tile.alias("tile"), lit(is_indexed).alias("is_resident"))

        return transform(array_remove(sequence(start, stop), stop), assign_tile)

    has_pair = expr(
        "min(nvl(ball, vec_id)) < max(IF(is_home, nvl(ball, vec_id), NULL))"
    )
    candidate_buckets = (
        probes.groupBy("bucket")
        .agg(*band_bounds("true"), *band_bounds("is_home"), has_pair)
        .toDF(
            "bucket",
            "across_start",
            "across_stop",
            "down_start",
            "down_stop",
            "has_pair",
        )
        .filter("has_pair")
    )
    home_tiles = when(
        col("is_home"), build_assignments(True, "down", "across")
    ).otherwise(array())
    return join_lookup(probes, candidate_buckets, ["bucket"]).select(
        "vec_id",
        "hash_table",
        inline(concat(build_assignments(False, "across", "down"), home_tiles)),
    )


def _hash_embeddings(
    batches: Iterator[pa.RecordBatch], family: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            for rows, unit_vectors in _group_by_dimension(
                batch.slice(start, _VECTOR_BATCH_SIZE)
            ):
                keys = family.buckets(unit_vectors).reshape(len(unit_vectors), -1)
                yield rows.append_column(
                    "buckets", pa.array(list(keys), pa.list_(pa.int64()))
                )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by embedding dimension and yield each group with its matrix of unit vectors."""
    lengths = pc.list_value_length(rows["embedding"])
    for length in pc.unique(lengths):
        group = rows.filter(pc.equal(lengths, length))
        values = np.asarray(pc.list_flatten(group["embedding"]), np.float64)
        yield group, normalize_rows(values.reshape(len(group), -1))


def _verify_tile_pairs(
    assignments: pa.Table,
    unit_vectors: np.ndarray,
    family: CrossPolytopeLSH,
    min_cosine: float,
) -> pa.Table:
    """Compare each tile's queries to its indexed vectors with a greater `party` (ball or own id)."""
    ids, group_ids, tiles, is_indexed, tables, copies = (
        assignments[name].to_numpy()
        for name in ("vec_id", "party", "tile", "is_resident", "hash_table", "copies")
    )
    _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
    splits = starts + np.add.reduceat(~is_indexed, starts)
    pairs = []
    for start, split, stop in zip(starts, splits, starts + sizes, strict=True):
        is_similar = (
            unit_vectors[start:split] @ unit_vectors[split:stop].T >= min_cosine
        )
        is_link = is_similar & (group_ids[start:split, None] < group_ids[split:stop])
        pairs.append(np.argwhere(is_link) + (start, split))
    query_idx, match_idx = np.concatenate(pairs).T

    keys = np.asarray(pc.list_flatten(assignments["buckets"])).reshape(
        -1, family.tables, family.probes
    )
    for table, probe in np.ndindex(family.tables - 1, family.probes):
        collides = keys[query_idx, table, probe] == keys[match_idx, table, 0]
        is_new = ~collides | (tables[query_idx] <= table)
        query_idx = query_idx[is_new]
        match_idx = match_idx[is_new]

    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    edges = node_indices[np.stack([query_idx, match_idx])]
    link_counts = np.zeros(len(unique_ids), np.int64)
    np.add.at(link_counts, edges, copies[np.stack([match_idx, query_idx])])
    roots = unique_ids[find_component_roots(edges, len(unique_ids))]
    return pa.table([unique_ids, link_counts, roots], schema=_LINK_SCHEMA).filter(
        link_counts > 0
    )
