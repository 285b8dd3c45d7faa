"""Parse timestamps and numbers from strings, returning null for invalid input.

Spark casts are more lenient than the feed format: they accept `2026` as a timestamp and resolve
`10:00` against the current date. A regex therefore validates the format before the cast validates
the value. Leading and trailing spaces and tabs are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from tallyhouse.functions.dates import local_to_instant
from tallyhouse.tables import PRICE_TYPE

TimestampParser = Callable[[Column], Column]

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-](?:0\d|1[0-5])(?::?[0-5]\d)?)"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"


def read_time(text: Column, zone: str = "UTC") -> Column:
    """Parse an ISO date with an optional time and offset, using `zone` if there is no offset."""
    # Spark only accepts an offset when the time includes seconds.
    with_seconds = regexp_replace(text, r"(?<=[T ]\d\d:\d\d)(?=[Z+-])", ":00")
    return when(
        _matches_pattern(text, f"{_DATE}(?:{_TIME})?"),
        local_to_instant(text.try_cast("timestamp_ntz"), zone),
    ).when(
        _matches_pattern(text, _DATE + _TIME + _OFFSET),
        with_seconds.try_cast("timestamp_ltz"),
    )


def read_quantity(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and digits. `2.0` and `1e2` return null."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def read_price(text: Column) -> Column:
    """Parse a price, rounding once to cents (half away from zero). Return null on overflow."""
    return parse_decimal(text, PRICE_TYPE)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    # Check the magnitude first to avoid expanding extreme exponents such as e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(_matches_pattern(text, _DECIMAL), text)
        .when(~is_number(text), None)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, text)
        .try_cast(decimal_type)
    )


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number of any magnitude, excluding `NaN` and `Infinity`."""
    return _matches_pattern(text, f"{_DECIMAL}(?:{_EXPONENT})?")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[ \t]*{pattern}[ \t]*\z")
