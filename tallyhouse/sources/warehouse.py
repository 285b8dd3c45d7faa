"""Parquet tables with atomic multi-table commits.

Loads need upserts and transactions, and plain Parquet supports neither. Data files are therefore
immutable: a job writes new files, then commits a small JSON manifest listing the current files of
every table. Readers use the latest manifest, so a job that fails before committing has no effect.
Only one writer is supported at a time.

Upserts are merge-on-read: replaced rows stay in their files, and their positions are appended to a
small position delete table. Reads exclude them with an anti join until compaction removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from tallyhouse.operators.lookup import push_down_key_filter
from tallyhouse.sources.folder import Folder, literal_path
from tallyhouse.tables import Table

DATA_FILE = "data_file"
DATA_ROW = "data_row"

_ROW_POSITION_COLUMNS = {"file_hash": "bigint", DATA_ROW: "bigint"}
_MAX_BROADCAST_POSITIONS = 1_000_000


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. Nothing was changed, and the job is safe to retry."""


class Warehouse:
    """The tables under one root directory. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.on_publish: set[Callable[[Warehouse], None]] = set()
        self._versions = Folder(spark, self.root.child("_versions"))
        self._newest_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Return a snapshot, by default the latest, for consistent reads across tables."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return Version(self.spark, number=0, files={}, stream_batches={})
        return Version(
            self.spark,
            **json.loads(self._versions.read_text(_version_file_name(number))),
        )

    def read(self, table: Table) -> DataFrame:
        return self.version().read(table)

    def change(self, after: Version | None = None) -> Transaction:
        """Begin a transaction based on the version `after`, by default the latest.

        Used as a context manager, it commits on exit unless the block raises.
        """
        return Transaction(self, after or self.version())

    def publish(self, change: Transaction) -> None:
        """Commit a transaction, making all of its writes visible atomically."""
        manifest = {
            "number": change.number,
            "files": change.files,
            "stream_batches": change.stream_batches,
            "superseded_rows": change.superseded_rows,
        }
        try:
            self._versions.publish_text(
                _version_file_name(change.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {change.number} already exists"
            ) from error
        for listener in tuple(self.on_publish):
            listener(self)

    def _newest_number(self) -> int:
        """Find the latest version by exponential search from the last one seen.

        Version numbers are contiguous, so no directory listing is needed.
        """
        latest, step = self._newest_seen, 1
        while step:
            if self._versions.has(_version_file_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._newest_seen = latest
        return latest


class Version:
    """A snapshot of each table's data files and each stream's last committed batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        files: dict[str, list[str]],
        stream_batches: dict[str, int],
        superseded_rows: dict[str, int] | None = None,
    ):
        self.spark = spark
        self.number = number
        self.files = dict(files)
        self.stream_batches = dict(stream_batches)
        self.superseded_rows = dict(superseded_rows or {})

    def has(self, table: Table) -> bool:
        return table.name in self.files

    def files_of(self, table: Table) -> list[str]:
        return self.files.get(table.name, [])

    def read(self, table: Table, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its files."""
        return self.read_located(table, files).drop(DATA_FILE, DATA_ROW)

    def read_appended(self, table: Table, since: Version) -> DataFrame:
        """Read the rows added to an append-only table since an earlier version."""
        return self.read(
            table, sorted(set(self.files_of(table)) - set(since.files_of(table)))
        )

    def read_located(
        self, table: Table, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `read`, but add each row's file path (`DATA_FILE`) and row index (`DATA_ROW`)."""
        files = self.files_of(table) if files is None else files
        if not files:
            columns = {**table.columns, DATA_FILE: "string", DATA_ROW: "bigint"}
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        df = self._scan(table, files).selectExpr(
            "*",
            f"_metadata.file_path AS {DATA_FILE}",
            f"_metadata.row_index AS {DATA_ROW}",
        )
        if not (delete_count := self.superseded_rows.get(table.name)):
            return df
        deletes_df = self._scan(
            _position_delete_table(table), self.files_of(_position_delete_table(table))
        )
        deletes_df = (
            broadcast(deletes_df)
            if delete_count <= _MAX_BROADCAST_POSITIONS
            else deletes_df
        )
        return (
            _with_file_hash(df)
            .join(deletes_df, list(_ROW_POSITION_COLUMNS), "left_anti")
            .select(df.columns)
        )

    def files_holding(self, table: Table, keys_df: DataFrame) -> list[str]:
        """Return the data files that may contain any of the given keys."""
        files = self.files_of(table)
        if len(files) <= 1:
            return files
        df = self.read_located(table)
        if tuple(keys_df.columns) == table.cluster_by[:1]:
            df = push_down_key_filter(df, keys_df)
        existing_keys_df = df.select(*keys_df.columns, DATA_FILE).distinct()
        return list_data_files(
            existing_keys_df.join(keys_df.distinct(), keys_df.columns)
        )

    def _scan(self, table: Table, files: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*map(literal_path, files))


class Transaction(Version):
    """An uncommitted version that reads its own writes. `time` is the timestamp of its new rows."""

    def __init__(self, warehouse: Warehouse, base: Version):
        super().__init__(
            base.spark,
            base.number + 1,
            base.files,
            base.stream_batches,
            base.superseded_rows,
        )
        self.time = datetime.now(UTC)
        self._warehouse = warehouse

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self._warehouse.publish(self)

    def create(self, table: Table) -> None:
        self.files.setdefault(table.name, [])

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files with a table, without copying or modifying them."""
        file_uris = self._scan(table, [path]).inputFiles()
        self.files[table.name] = self.files_of(table) + sorted(
            map(_uri_to_path, file_uris)
        )

    def append(self, table: Table, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows. Pass `clustered=True` to skip the shuffle if they are already clustered."""
        self._write(table, table.conform(df), clustered)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows, replacing those their `stored` struct points to, and return them as written.

        Existing rows are not read or rewritten, so the cost scales with the batch. A large table
        is compacted only once over a quarter of its rows are superseded, which keeps reads cheap.
        """
        position_expr = f"named_struct('{DATA_FILE}', stored.{DATA_FILE}, '{DATA_ROW}', stored.{DATA_ROW})"
        upserts_df = table.conform(
            df, f"IF(stored IS NULL, NULL, {position_expr}) AS stored"
        )
        had_files = bool(self.files_of(table))
        path = self._write(table, upserts_df, clustered=False)
        written_df = self.spark.read.schema(upserts_df.schema).parquet(
            literal_path(path)
        )
        deletes_df = written_df.filter("stored IS NOT NULL").select("stored.*")
        if had_files and (delete_count := deletes_df.count()):
            self.append(_position_delete_table(table), _with_file_hash(deletes_df))
            total_deletes = self.superseded_rows.get(table.name, 0) + delete_count
            self.superseded_rows[table.name] = total_deletes
            all_rows_df = self._scan(table, self.files_of(table))
            if (
                total_deletes > _MAX_BROADCAST_POSITIONS
                and 4 * total_deletes > all_rows_df.count()
            ):
                self.overwrite(table, self.read(table))
        return written_df

    def replace(self, table: Table, files: Sequence[str], df: DataFrame) -> None:
        """Replace the given data files of a table with the rows in `df`."""
        removed_files = set(files)
        if unknown_files := removed_files.difference(self.files_of(table)):
            raise ValueError(f"{min(unknown_files)} is not a file of {table.name}")
        self.files[table.name] = [
            path for path in self.files_of(table) if path not in removed_files
        ]
        self.append(table, df)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self.replace(table, self.files_of(table), df)
        self.files.pop(_position_delete_table(table).name, None)
        self.superseded_rows.pop(table.name, None)

    def delete(self, table: Table, condition: Column) -> None:
        """Delete the rows matching a condition, rewriting only the affected files."""
        if files := list_data_files(self.read_located(table).filter(condition)):
            self.replace(
                table,
                files,
                self.read(table, files).filter(~condition.eqNullSafe(True)),
            )

    def update(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Insert, update or delete the rows with the given keys, rewriting only the affected files.

        `transform` receives all rows of the files that may contain the keys. Its result replaces
        those rows, so it must pass rows with other keys through unchanged.
        """
        files = self.files_holding(table, keys_df)
        self.replace(table, files, transform(self.read(table, files)))

    def _write(self, table: Table, df: DataFrame, clustered: bool) -> str:
        if table.cluster_by and not clustered:
            # Unlike a repartition, a rebalance splits a skewed key across tasks.
            df = df.hint("rebalance", table.cluster_by[0])
            df = df.sortWithinPartitions(*table.cluster_by)
        path = self._warehouse.root.child(
            f"{table.name}/{self.number}-{uuid.uuid4().hex}"
        )
        df.write.parquet(path)
        self.adopt(table, path)
        return path


def list_data_files(df: DataFrame) -> list[str]:
    """Collect the distinct `DATA_FILE` paths. The result is bounded by the manifest's file list."""
    return [
        _uri_to_path(row[0])
        for row in df.select(DATA_FILE).dropna().distinct().collect()
    ]


def _position_delete_table(table: Table) -> Table:
    return Table(
        f"{table.name}_superseded",
        _ROW_POSITION_COLUMNS,
        cluster_by=tuple(_ROW_POSITION_COLUMNS),
    )


def _with_file_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("file_hash", xxhash64(DATA_FILE))


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
