"""List the files in a landing folder and read their headers and numbered data lines."""

import hashlib
import re
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    every,
    expr,
    first,
    make_valid_utf8,
    row_number,
    when,
)

from tallyhouse.execution import materialize, materialize_as_table, new_scratch_path
from tallyhouse.functions.text import BYTE_ORDER_MARK, decode_file_name, strip
from tallyhouse.operators.lookup import Lookup
from tallyhouse.session import temporary_settings
from tallyhouse.sources.folder import Folder, literal_path, escape_glob_paths

# Maximum number of file names held outside a DataFrame at a time.
FILES_PER_PAGE = 100_000
# Maximum bytes a task buffers without a line feed before falling back to carriage returns.
LONG_LINE_BYTES = 32 << 20

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_size": pa.int64(),
        "modified": pa.int64(),
        "file_path": pa.string(),
    }
)
# Spark skips names that start with "_" or "." and parses a colon as a URI scheme separator.
_SPECIAL_NAME_PATTERN = re.compile(r"/(?:[_.]|[^/]*:)[^/]*\Z")
_SPLIT_KEYS = ["encoded_name", "split_start"]


def list_files(
    spark: SparkSession, landing_path: str, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """List `file_name`, `file_size`, `modified` and `file_path` for the files directly in a folder.

    Unlike Spark's file listing, this includes empty files and does not recurse into subfolders.
    Large listings are written to a scratch table one page at a time.
    """
    folder = Folder(spark, landing_path)
    entries = ((*entry, folder.child(entry.name)) for entry in folder.entries())

    def fetch_next_page() -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(islice(entries, page_size), pa.struct(_LISTING_SCHEMA))
        )

    page = fetch_next_page()
    if len(page) < page_size:
        return spark.createDataFrame(page)
    scratch_path = new_scratch_path(spark, "listing")
    while len(page):
        spark.createDataFrame(page).write.parquet(scratch_path, mode="append")
        page = fetch_next_page()
    return spark.read.parquet(literal_path(scratch_path))


@dataclass(frozen=True)
class ScannedFiles:
    """Text files scanned once by input split, so that no task reads an entire large file.

    Each task counts the lines in its own splits. Line numbers are offset by the line counts of the
    file's preceding splits, which avoids shuffling or sorting the text. Each row of `splits` also
    holds file-level metadata: `header`, `data_lines`, `is_whole` and `is_utf8`.
    """

    lines: DataFrame
    splits: DataFrame

    def files(self) -> DataFrame:
        """Return one row of metadata per file."""
        return self.splits.filter("is_first").drop(*_SPLIT_KEYS, "shift", "is_first")

    def data_lines(self, split_lookup: Lookup) -> DataFrame:
        """Return data lines with `source_file` and `line_no` for splits selected by `numbering`.

        Data lines are the stripped, non-blank lines after the header, numbered from 1.
        """
        non_blank_lines = self.lines.filter("filled_count IS NOT NULL")
        return (
            split_lookup.join(
                non_blank_lines.drop("file_size", "bytes", "is_utf8", "row_count"),
                _SPLIT_KEYS,
            )
            .selectExpr(
                "file_name AS source_file",
                "filled_count + shift AS line_no",
                "* EXCEPT (file_name, encoded_name, split_start, filled_count, shift)",
            )
            .filter("line_no > 0")
        )

    def numbering(self, condition: Column, *columns: str) -> DataFrame:
        """Select splits for `data_lines`, with any extra columns to propagate to each line."""
        return self.splits.filter(condition).select(
            "file_name", *_SPLIT_KEYS, "shift", *columns
        )


def scan_files(
    spark: SparkSession,
    sizes_by_path: Mapping[str, int],
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    judge: Callable[[DataFrame], DataFrame] = lambda splits: splits,
    long_line_bytes: int = LONG_LINE_BYTES,
) -> ScannedFiles:
    """Read text files into one scratch table. File names must be unique.

    Lines end with a line feed or carriage return. Missing or truncated files yield whatever was
    read. `parse` can add columns to the lines and `judge` to the splits; these are materialized in
    the same pass.
    """
    # Most landing files are tiny. By default, Spark would run one listing task per file and read
    # at most 32 files per task.
    small_file_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }

    def scan(paths: Collection[str], options: Mapping[str, object]) -> DataFrame:
        with temporary_settings(spark, small_file_config):
            return materialize_as_table(
                parse(_with_line_counters(_read_existing_files(spark, paths, options)))
            )

    line_limit_options = {
        "mapreduce.input.linerecordreader.line.maxlength": long_line_bytes
    }
    lines = scan(sizes_by_path, {"lineSep": "\n", **line_limit_options})
    large_files = {
        path.rpartition("/")[2]: path
        for path, size in sizes_by_path.items()
        if size >= long_line_bytes
    }
    if large_files:
        complete_files = (
            _describe_splits(lines)
            .filter("is_first AND is_whole")
            .select("file_name")
            .collect()
        )
        if names_to_rescan := large_files.keys() - {name for (name,) in complete_files}:
            retained_lines = lines.filter(
                ~decode_file_name("encoded_name").isin(names_to_rescan)
            )
            lines = retained_lines.union(
                scan([large_files[name] for name in names_to_rescan], {"lineSep": "\r"})
            )
    return ScannedFiles(lines, materialize(judge(_describe_splits(lines))))


def _read_existing_files(
    spark: SparkSession, paths: Collection[str], options: Mapping
) -> DataFrame:
    """Read the files that still exist. Spark fails the entire read if any path is missing."""
    while True:
        try:
            return _read_text(spark, paths, options)
        except AnalysisException:
            existing_paths = set()
            for parent in {path.rpartition("/")[0] for path in paths}:
                with suppress(FileNotFoundError):
                    existing_paths.update(
                        f"{parent}/{entry.name}"
                        for entry in Folder(spark, parent).entries()
                    )
            if existing_paths.issuperset(paths):
                raise
            paths = existing_paths.intersection(paths)


def _read_text(
    spark: SparkSession, paths: Collection[str], options: Mapping
) -> DataFrame:
    """Read lines as `value`, with source metadata `encoded_name`, `file_size` and `split_start`."""

    def read_paths(
        input_paths: Collection[str],
        name_expr: str,
        reader_options: Mapping[str, object],
    ) -> DataFrame:
        reader = spark.read.options(
            ignoreMissingFiles=True, ignoreCorruptFiles=True, **reader_options
        )
        return reader.text(escape_glob_paths(spark, input_paths)).selectExpr(
            "value",
            f"{name_expr} AS encoded_name",
            "_metadata.file_size AS file_size",
            "_metadata.file_block_start AS split_start",
        )

    special_paths = sorted(filter(_SPECIAL_NAME_PATTERN.search, paths))
    raw_lines = read_paths(
        sorted(set(paths).difference(special_paths)), "_metadata.file_name", options
    )
    if not special_paths:
        return raw_lines
    # Alias these files by their hex-encoded names in a ViewFS mount table scoped to this scan.
    mount_table = (
        "landing" + hashlib.sha256(repr(special_paths).encode()).hexdigest()[:32]
    )
    aliases = {
        path.rpartition("/")[2].encode().hex(): quote(path, "/:@")
        for path in special_paths
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in aliases.items()
    }
    no_checksum_options = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}
    return raw_lines.union(
        read_paths(
            [f"viewfs://{mount_table}/{name}" for name in aliases],
            "regexp_replace(_metadata.file_name, '..', '%$0')",
            {**options, **mount_options, **no_checksum_options},
        )
    )


def _with_line_counters(raw_lines: DataFrame) -> DataFrame:
    """Add per-task counters for all lines and for non-blank lines, in read order.

    A counter increments only on rows where it is evaluated. Neither follows a shuffle, so both are
    deterministic across task retries.
    """
    lines = raw_lines.selectExpr(
        "* EXCEPT (value)",
        "is_valid_utf8(value) AS is_utf8",
        "octet_length(value) + 1 AS bytes",
        r"posexplode(IF(contains(value, '\r'), split(value, '\r', -1), array(value))) (n, line)",
    )
    return lines.withColumn("raw_line", strip(make_valid_utf8("line"))).selectExpr(
        "* EXCEPT (bytes, n, line)",
        "IF(n = 0, bytes, 0) AS bytes",
        "monotonically_increasing_id() AS row_count",
        "CASE WHEN raw_line != '' THEN monotonically_increasing_id() END AS filled_count",
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's counter-to-line-number offset (`shift`) and file-level metadata."""
    splits = lines.groupBy(*_SPLIT_KEYS, "file_size").agg(
        expr("min_by(raw_line, row_count) AS first_text"),
        expr(
            "count(filled_count) - int(split_start = 0 AND first_text != '') AS data_lines"
        ),
        expr("max(filled_count) AS last_count"),
        expr("sum(bytes) AS bytes"),
        expr("every(is_utf8) AS is_utf8"),
    )
    running_window = Window.partitionBy("encoded_name").orderBy("split_start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spark silently drops the byte-order mark (BOM), leaving three bytes unaccounted for, or two if
    # the file has no trailing newline. A larger difference indicates a read error.
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    bom = when(unread_bytes >= 2, BYTE_ORDER_MARK).otherwise("")
    return splits.select(
        decode_file_name("encoded_name").alias("file_name"),
        *_SPLIT_KEYS,
        (row_number().over(running_window) == 1).alias("is_first"),
        (F.sum("data_lines").over(running_window) - col("last_count")).alias("shift"),
        concat(bom, first("first_text").over(file_window)).alias("header"),
        F.sum("data_lines").over(file_window).alias("data_lines"),
        (unread_bytes <= 3).alias("is_whole"),
        every("is_utf8").over(file_window).alias("is_utf8"),
    )
