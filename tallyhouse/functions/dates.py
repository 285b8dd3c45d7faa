"""Business calendar expressions for UTC dates and the day numbers in daily file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
)

from tallyhouse.feed import FIRST_DAY

SECONDS_PER_DAY = 86_400

_DAY_NUMBER_PATTERN = r"\Asales_day_0*(\d{1,7})\.csv\z"
_OUT_OF_RANGE_DAY_NUMBER = (date.max - FIRST_DAY).days + 2
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return floor(pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / 3600).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in the feed format: `YYYY-MM-DDTHH:MM:SS` in UTC."""
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), expr(_NTZ_EPOCH))
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def local_to_instant(local_timestamp: Column, zone: str) -> Column:
    """Convert a `timestamp_ntz` to an instant, interpreting it as local time in `zone`."""
    seconds = (local_timestamp - expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    as_utc = timestamp_seconds(seconds)
    return as_utc if zone == "UTC" else to_utc_timestamp(as_utc, zone)


def date_to_day_number(day: Column | str) -> Column:
    """Convert a date to its feed day number, where `FIRST_DAY` is day 1."""
    return datediff(day, lit(FIRST_DAY)) + 1


def day_number_to_date(day_number: Column) -> Column:
    """Convert a feed day number to a date."""
    return date_add(lit(FIRST_DAY), day_number - 1)


def file_date(file_name: Column | str) -> Column:
    """Return the date of a name like `sales_day_7.csv`; null for others and after the year 9999."""
    day_number = nullif(
        regexp_extract(file_name, _DAY_NUMBER_PATTERN, 1), lit("")
    ).cast("int")
    # Unlike `when`, this references `day_number` once, so the regex is only evaluated once.
    out_of_range = lit(_OUT_OF_RANGE_DAY_NUMBER)
    return day_number_to_date(nullif(least(day_number, out_of_range), out_of_range))


def daily_file_name(day: Column | str) -> Column:
    return concat(
        lit("sales_day_"), date_to_day_number(day).cast("string"), lit(".csv")
    )
