"""Parse and validate raw lines into typed sales, with an error reason for each rejected line.

Lines are split at every comma because the feed has no quoting. Everything here runs as one narrow,
code-generated stage and supports both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    format_string,
    inline,
    lit,
    split,
    struct,
    upper,
    when,
)

from tallyhouse.feed import FIELD_COUNT, MAX_SKU_LENGTH
from tallyhouse.functions.coercion import (
    TimestampParser,
    parse_decimal,
    read_price,
    read_quantity,
    read_time,
)
from tallyhouse.functions.dates import file_date, utc_date
from tallyhouse.tables import SALE_COLUMNS

# The string fields of a line before casting, in feed order.
TEXT_FIELDS = (
    "transaction_id",
    "time_text",
    "store_id",
    "sku",
    "sku_name",
    "quantity_text",
    "price_text",
)


def split_fields(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add `fields`, `field_count` and the space-trimmed `TEXT_FIELDS`, empty where missing."""
    return _with_columns_evaluated_once(
        lines, fields=split(line_col, ",", -1)
    ).selectExpr(
        "*",
        "size(fields) AS field_count",
        *(
            f"coalesce(trim(get(fields, {i})), '') AS {name}"
            for i, name in enumerate(TEXT_FIELDS)
        ),
    )


def split_well_formed_lines(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Split lines into fields, keeping only those with the feed's expected field count."""
    return split_fields(lines, line_col).filter(f"field_count = {FIELD_COUNT}")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with an unexpected field count, along with their `error_reason`."""
    malformed = split_fields(lines).filter(f"field_count != {FIELD_COUNT}")
    return malformed.withColumn("error_reason", _field_count_error(lit(FIELD_COUNT)))


def cast_fields(
    fields: DataFrame, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Add `sold_at`, `quantity` and `price` to split lines, each null if it cannot be parsed."""
    return _with_columns_evaluated_once(
        fields,
        sold_at=time_reader(col("time_text")),
        quantity=read_quantity(col("quantity_text")),
        price=read_price(col("price_text")),
    )


def field_rules() -> dict[str, Column]:
    """Map each error reason to its failure condition on a typed line, in order of precedence."""
    # The sign is checked before rounding, so 0.004 is a valid price of 0.00.
    exact_price = parse_decimal(col("price_text"), "decimal(38,18)")
    price_is_positive = expr("price > 0") | (expr("price <=> 0") & (exact_price > 0))
    return {
        "NULL_TRANSACTION_ID": expr("transaction_id = ''"),
        "INVALID_TIMESTAMP": expr("sold_at IS NULL"),
        "SKU_TOO_LONG": expr(f"length(sku) > {MAX_SKU_LENGTH}"),
        "NULL_SKU_NAME": expr("sku_name = ''"),
        "INVALID_QUANTITY": expr("(quantity > 0) IS NOT TRUE"),
        "INVALID_PRICE": ~price_is_positive.eqNullSafe(True),
    }


def apply_rules(
    typed_lines: DataFrame, expected_fields: Column | int = FIELD_COUNT
) -> DataFrame:
    """Add `error_reason`: a field count mismatch, else the first failed field rule, else null."""
    expected = lit(expected_fields)
    reason = when(col("field_count") != expected, _field_count_error(expected))
    for name, is_violated in field_rules().items():
        reason = reason.when(is_violated, name)
    return _with_columns_evaluated_once(typed_lines, error_reason=reason)


def validate_lines(
    lines: DataFrame,
    expected_fields: Column | int = FIELD_COUNT,
    time_reader: TimestampParser = read_time,
) -> DataFrame:
    """Validate staged lines, returning one row per input line.

    Each row has `source_file`, `line_no`, `field_count`, the cleaned sale columns and
    `error_reason`. Only rejected lines keep their raw text, in `raw_data`.
    """
    return check_field_count(check_fields(lines, time_reader), expected_fields)


def check_fields(
    lines: DataFrame, time_reader: TimestampParser = read_time
) -> DataFrame:
    """Run the `validate_lines` checks that need only `raw_line`, preserving the input columns."""
    validated = apply_rules(
        cast_fields(split_fields(lines), time_reader), col("field_count")
    )
    return clean_sales(validated).select(
        *lines.columns, "field_count", *SALE_COLUMNS, "error_reason"
    )


def check_field_count(lines: DataFrame, expected_fields: Column | int) -> DataFrame:
    """Check the field count on the output of `check_fields`, completing `validate_lines`."""
    expected = lit(expected_fields)
    mismatch = when(col("field_count") != expected, _field_count_error(expected))
    return lines.withColumn(
        "error_reason", coalesce(mismatch, "error_reason")
    ).selectExpr(
        "source_file",
        "line_no",
        "field_count",
        *SALE_COLUMNS,
        "CASE WHEN error_reason IS NOT NULL THEN raw_line END AS raw_data",
        "error_reason",
    )


def clean_sales(typed_lines: DataFrame) -> DataFrame:
    """Uppercase product names and set `business_date` to the sale's UTC date, not the file date."""
    return typed_lines.withColumns(
        {"sku_name": upper("sku_name"), "business_date": utc_date("sold_at")}
    )


def get_valid_sales(validated: DataFrame) -> DataFrame:
    """Return the valid sales, including duplicates, with their source file and line number."""
    return validated.filter("error_reason IS NULL").selectExpr(
        "source_file", "line_no", *SALE_COLUMNS
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("error_reason IS NOT NULL").select(
        "source_file", "line_no", "raw_data", "error_reason"
    )


def parse_valid_sales(lines: DataFrame) -> DataFrame:
    """Parse staged lines in the standard feed format and return the valid sales."""
    return get_valid_sales(validate_lines(lines))


def is_late() -> Column:
    """Return whether a validated line is a valid sale dated before or after its file date."""
    return col("error_reason").isNull() & (
        col("business_date") != file_date("source_file")
    )


def filter_late_sales(sales: DataFrame) -> DataFrame:
    """Return sales whose date differs from their file date; `days_late` is negative if early."""
    return (
        _with_columns_evaluated_once(sales, file_date=file_date("source_file"))
        .withColumn("days_late", datediff("file_date", "business_date"))
        .filter("days_late != 0")
    )


def _field_count_error(expected: Column) -> Column:
    return format_string(
        "COLUMN_COUNT_MISMATCH(%d cols, expected %d)", "field_count", expected
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated only once.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    split and cast each line repeatedly. A generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
