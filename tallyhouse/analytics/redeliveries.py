"""Detect redeliveries that a name and size check misses: renamed copies and same-size edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.execution import materialize
from tallyhouse.functions.hashing import set_fingerprint
from tallyhouse.operators.admission import mark_loaded
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.archive import (
    describe_archived_files,
    extract_numbered_data_lines,
    extract_data_lines,
)


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find landed files that have the same data lines, in the same order, as another file.

    Fingerprints are a distributed aggregate over numbered lines, so no file is collected in one
    place. Only files with the same data line count as another file are fingerprinted.
    """
    files = describe_archived_files(archive).filter("data_lines > 0")
    candidates = _filter_duplicate_files(
        files.select("file_name", "header_pos", "data_lines"), ["data_lines"]
    )
    fingerprints = (
        extract_numbered_data_lines(
            archive, candidates.select("file_name", "header_pos")
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            set_fingerprint("line_no", "raw_line").cast("string").alias("fingerprint"),
        )
    )
    return _filter_duplicate_files(fingerprints, ["line_count", "fingerprint"]).select(
        "file_name", "first_file", "copies", "line_count"
    )


def find_changed_lines(
    archive: DataFrame, staged: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find raw lines whose occurrence count differs between a file's landed and staged versions.

    `would_skip` flags files that the load would skip as unchanged.
    """
    staged = staged.withColumnRenamed("source_file", "file_name")
    redelivered = join_lookup(
        archive, staged.select("file_name").distinct(), ["file_name"], "left_semi"
    )
    files = materialize(
        mark_loaded(describe_archived_files(redelivered), ledger).selectExpr(
            "file_name", "header_pos", "is_loaded AS would_skip"
        )
    )
    group_cols = ["file_name", "raw_line", "would_skip"]
    staged_lines = join_lookup(staged, files, ["file_name"]).selectExpr(
        *group_cols, "true AS is_staged"
    )
    landed_lines = extract_data_lines(archive, files).selectExpr(
        *group_cols, "false AS is_staged"
    )
    return (
        staged_lines.unionByName(landed_lines)
        .groupBy(*group_cols)
        .agg(
            expr("count_if(is_staged) AS staged_count"),
            expr("count_if(NOT is_staged) AS landed_count"),
        )
        .filter("staged_count != landed_count")
        .selectExpr(
            "file_name AS source_file",
            "raw_line",
            "staged_count",
            "landed_count",
            "would_skip",
        )
    )


def _filter_duplicate_files(files: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep files that match another file on `key_cols`, adding `first_file` and `copies`."""
    files = materialize(files)
    groups = files.groupBy(*key_cols).agg(
        F.min("file_name").alias("first_file"), count("*").alias("copies")
    )
    return join_lookup(files, groups.filter("copies > 1"), key_cols)
