"""A landing folder archived as a table, with one row per physical line.

Lines are ordered by `line_pos`, which may have gaps. A row with a null `line_text` is a
placeholder that only records that the file exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import strip
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.running import running_row_number, with_window_columns
from tallyhouse.sources.text_files import write_text_files


def describe_archived_files(archive: DataFrame) -> DataFrame:
    """Return per-file metadata: `file_size` in bytes, `header`, `header_pos` and `data_lines`."""
    lines = archive.select(
        "file_name",
        "line_text",
        expr("CASE WHEN line_text IS NOT NULL THEN line_pos END AS line_pos"),
        (strip("line_text") != "").alias("is_filled"),
    )
    file_stats = lines.groupBy("file_name").agg(
        expr("coalesce(sum(octet_length(line_text) + 1), 0) AS file_size"),
        strip(expr("coalesce(min_by(line_text, line_pos), '')")).alias("header"),
        expr("min(line_pos) AS header_pos"),
        expr("count_if(is_filled) AS filled_lines"),
    )
    return file_stats.selectExpr(
        "* EXCEPT (filled_lines)", "filled_lines - int(header != '') AS data_lines"
    )


def extract_data_lines(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Return the stripped, non-blank lines after the header as `raw_line`, with their `line_pos`.

    `files` holds the `file_name` and `header_pos` of each file to read; its other columns are kept.
    """
    lines = join_lookup(archive, files, ["file_name"]).filter("line_pos > header_pos")
    return (
        lines.withColumn("raw_line", strip("line_text"))
        .filter("raw_line != ''")
        .drop("line_text", "header_pos")
    )


def extract_numbered_data_lines(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Like `extract_data_lines`, but add a 1-based `line_no` within each file."""
    lines = extract_data_lines(archive, files)
    return with_window_columns(
        lines, ["file_name"], ["line_pos"], line_no=running_row_number()
    )


def restore_folder(archive: DataFrame, output_path: str) -> None:
    """Restore the archived files to a folder, byte for byte."""
    write_text_files(archive, output_path, order_by="line_pos")
