"""Builders for small synthetic corpora, and brute-force reference helpers."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "label",
    "score",
    "words",
    "start",
    "stop",
    "size",
    "key",
    "count",
    "fingerprint",
    "bucket",
    "ranges",
    "owner",
    "host",
    "payload",
    "content",
    "copies",
    "weight",
    "_salt",
    "_key",
    "a.b",
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words whose n-grams are unlikely to recur with another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghjkmnpqruvwxyz", k=5)) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, source]) tuples and add the clashing columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = make_df(spark, "doc_id bigint, text string, source string", padded_rows)
    return with_clashing_columns(
        df.withColumn("n_chars", length("text").cast("bigint"))
    )


def read_stored_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_duckdb_query(query: str, data_dir: Path, *tables: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in tables:
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return sorted(conn.sql(query).fetchall())


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
