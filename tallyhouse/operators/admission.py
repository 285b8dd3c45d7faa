"""Decide which landed files to load, using metadata tables with one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.functions.dates import file_date
from tallyhouse.operators.ledger import get_loaded_files
from tallyhouse.operators.registry import route_files
from tallyhouse.operators.running import running_row_number, with_window_columns

NOT_CSV = "NOT_CSV"
SKIPPED = "SKIPPED"
UNKNOWN_TYPE = "UNKNOWN_TYPE"
PENDING = "PENDING"
BAD_HEADER = "BAD_HEADER"
LOAD = "LOAD"


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(_is_csv())


def build_manifest(files: DataFrame) -> DataFrame:
    """List the CSV files with their size, date and `load_order`, which follows file name order."""
    csv_files = filter_csv_files(files).select(
        "file_name", "file_size", file_date("file_name").alias("file_date")
    )
    return with_window_columns(
        csv_files, [], ["file_name"], load_order=running_row_number()
    )


def mark_loaded(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `is_loaded`: whether a file of this name and size has been loaded successfully."""
    loaded = get_loaded_files(ledger).selectExpr(
        "file_name", "file_size", "true AS is_loaded"
    )
    return files.join(loaded, ["file_name", "file_size"], "left").fillna(
        {"is_loaded": False}
    )


def find_resized_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files whose size has changed since loading, adding `old_size` and `old_rows`."""
    loaded = get_loaded_files(ledger).selectExpr(
        "file_name", "file_size AS old_size", "row_count AS old_rows"
    )
    return files.join(loaded, "file_name").filter("file_size != old_size")


def screen_files(files: DataFrame, registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each file's registry rule and the `decision` that can be made without opening it."""
    decision = (
        when(~_is_csv(), NOT_CSV)
        .when(col("is_loaded"), SKIPPED)
        .when(col("name_pattern").isNull(), UNKNOWN_TYPE)
        .otherwise(PENDING)
    )
    marked = mark_loaded(route_files(files, registry), ledger)
    return marked.withColumn("decision", decision).drop("is_loaded")


def decide_file_admission(
    files: DataFrame, registry: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Screen files, then validate `header` to resolve pending ones to `LOAD` or `BAD_HEADER`."""
    decision = (
        when(col("decision") != PENDING, col("decision"))
        .when(header_matches(), LOAD)
        .otherwise(BAD_HEADER)
    )
    return screen_files(files, registry, ledger).withColumn("decision", decision)


def header_matches() -> Column:
    """Check that a routed file's header matches its rule, including order, case and whitespace."""
    return expr("header <=> expected_cols")


def get_files_with_rules(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Route the CSV files and return those that match a registry rule."""
    return route_files(filter_csv_files(files), registry).filter(
        "name_pattern IS NOT NULL"
    )


def find_header_mismatches(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Report missing columns, unexpected columns and blocked line count per header mismatch."""
    mismatches = (
        get_files_with_rules(files, registry)
        .filter(~header_matches())
        .selectExpr(
            "*",
            "split(expected_cols, ',', -1) AS expected",
            "IF(header = '', array(), split(header, ',', -1)) AS found",
        )
    )
    return mismatches.selectExpr(
        "file_name",
        "header",
        "sort_array(array_except(expected, found)) AS missing_columns",
        "sort_array(array_except(found, expected)) AS unexpected_columns",
        "data_lines AS blocked_lines",
    )


def _is_csv() -> Column:
    return col("file_name").endswith(".csv")
