"""Export sales as daily feed files, for other sites or for reloading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.execution import materialize
from tallyhouse.feed import HEADER
from tallyhouse.functions.dates import daily_file_name, format_utc_timestamp
from tallyhouse.functions.text import quote_csv_value, decode_file_name
from tallyhouse.operators.running import running_sum, with_window_columns
from tallyhouse.sources.folder import Folder, literal_path
from tallyhouse.sources.text_files import write_text_files

# Manifest table of exported files. It lives in the export folder, hidden from Spark's readers.
_EXPORT_MARKER = "_exported"


def export_daily_files(sales: DataFrame, folder: str, price: str = "price") -> None:
    """Write one CSV file per `business_date`, overwriting previously exported files.

    A previously exported date that no longer has any sales gets a header-only file.
    """
    spark = sales.sparkSession
    lines = sales.select(
        daily_file_name("business_date").alias("file_name"),
        _format_feed_line(price).alias("line_text"),
    )
    manifest_path = (
        Folder(spark, Folder(spark, folder).child(_EXPORT_MARKER)).create().path
    )
    exported_files = spark.read.schema("file_name string").parquet(
        literal_path(manifest_path)
    )
    lines.select("file_name").subtract(exported_files).write.parquet(
        manifest_path, mode="append"
    )
    write_text_files(
        lines.unionByName(exported_files, allowMissingColumns=True),
        folder,
        header=HEADER,
    )


def read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back as `file_name` and `line`, the exact text of each data record."""
    raw_lines = spark.read.text(
        literal_path(folder), lineSep="\n", pathGlobFilter="*.csv"
    )
    lines = raw_lines.select(
        decode_file_name("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
        expr("_metadata.file_block_start AS split_start"),
        expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS open_quotes"""
        ),
    )
    if not lines.filter("open_quotes = 1").isEmpty():
        lines = _rejoin_multiline_records(lines)
    return lines.select("file_name", "line").filter(col("line") != HEADER)


def _format_feed_line(price: str) -> Column:
    return concat_ws(
        ",",
        quote_csv_value(col("transaction_id")),
        format_utc_timestamp("sold_at"),
        *(quote_csv_value(col(name)) for name in ("store_id", "sku", "sku_name")),
        col("quantity").cast("string"),
        col(price).cast("string"),
    )


def _rejoin_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that contain a newline inside a quoted value.

    A multiline record starts at a line with an odd number of quotes and ends at the next such line.
    A running count of those lines finds the records without reading each file in a single task.
    """
    order_columns = ["split_start", "row_no"]
    numbered = lines.withColumn("row_no", monotonically_increasing_id())
    with_counts = materialize(
        with_window_columns(
            numbered, ["file_name"], order_columns, odd_lines=running_sum("open_quotes")
        )
    )
    is_fragment = expr("open_quotes = 1 OR odd_lines % 2 = 1")
    fragments = sort_array(collect_list(struct(*order_columns, "line")))
    multiline = (
        with_counts.filter(is_fragment)
        .groupBy("file_name", expr("(odd_lines + 1) DIV 2"))
        .agg(array_join(fragments["line"], "\n").alias("line"))
    )
    single_line = with_counts.filter(~is_fragment)
    return single_line.select("file_name", "line").unionByName(
        multiline.select("file_name", "line")
    )
