"""Test helpers for building small synthetic tables and files and for comparing results."""

from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.feed import HEADER
from tallyhouse.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyhouse.operators.running import BLOCK_ROWS_SETTING
from tallyhouse.tables import (
    CORE_TABLES,
    FACTS,
    FREE_FORM_LINES,
    LANDING_ARCHIVE,
    RULE_REQUESTS,
    STAGING,
    STATUS_EVENTS,
)

SNAPSHOT_TABLES = (
    *CORE_TABLES,
    LANDING_ARCHIVE,
    STATUS_EVENTS,
    RULE_REQUESTS,
    FREE_FORM_LINES,
)

# Settings that force small inputs through the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: -1,
    BLOCK_ROWS_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_fact_row(
    transaction_id: str,
    sold_at: str = "2026-01-01T12:00",
    store: str = "north",
    sku: str = "A",
    name: str = "MUG",
    quantity: int = 1,
    price: str = "1.00",
    file: str = "sales_day_1.csv",
) -> tuple:
    timestamp = parse_utc(sold_at)
    sale = (
        transaction_id,
        timestamp,
        timestamp.date(),
        store,
        sku,
        name,
        quantity,
        Decimal(price),
    )
    return (*sale, parse_utc("2026-03-01"), file)


def make_facts_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, FACTS.schema, rows)


def make_csv_line(
    transaction_id: str,
    sold_at: str = "2026-01-01T12:00",
    store: str = "north",
    sku: str = "A",
    name: str = "mug",
    quantity: object = 1,
    price: str = "1.00",
) -> str:
    return f"{transaction_id},{sold_at},{store},{sku},{name},{quantity},{price}"


def make_staging_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_staging_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    return make_df(spark, STAGING.schema, make_staging_rows(files))


def make_csv_text(*lines: str) -> str:
    return "".join(f"{text}\n" for text in (HEADER, *lines))


def write_landing_files(directory: Path, files: dict[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def write_snapshot(snapshot_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write each snapshot table to Parquet. Tables not in `rows_by_table` are written empty."""
    for table in SNAPSHOT_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, snapshot_dir / f"{table.name}.parquet")


def open_snapshot(snapshot_dir: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        conn.read_parquet(str(snapshot_dir / f"{table.name}.parquet")).create_view(
            table.name
        )
    return conn


def assert_matches_sql(actual: pa.Table, statement: str, snapshot_dir: Path) -> None:
    """Assert that column names, column types and rows match the SQL statement's DuckDB result."""
    with open_snapshot(snapshot_dir) as conn:
        expected = pa.table(conn.sql(statement))
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        Counter(map(_round_if_float, _to_tuples(table))) for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _round_if_float(value):
    if isinstance(value, tuple | list):
        return tuple(map(_round_if_float, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return round(value, 7) if isinstance(value, float) else value
