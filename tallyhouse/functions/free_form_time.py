"""Parse the timestamp formats that SQL databases accept, for POS systems that do not emit ISO 8601.

Supports month and weekday names, numeric dates with a configurable field order, two-digit years,
compact, day-of-year and Julian dates, 12-hour times, `24:00`, offsets, and time zone abbreviations
and names. Relative values such as `now` are deliberately rejected so that reloads are
deterministic. `infinity` and years before 1 are also rejected.

Formats are defined as regexes with fixed capture groups, so parsing uses only Spark expressions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_from_unix_date,
    find_in_set,
    format_string,
    from_utc_timestamp,
    left,
    length,
    lit,
    regexp_replace,
    rpad,
    sign,
    size,
    split,
    str_to_map,
    struct,
    substring,
    timestamp_micros,
    to_utc_timestamp,
    transform,
    try_element_at,
    unix_date,
    unix_micros,
    upper,
    when,
)

from tallyhouse.functions.coercion import read_time

DATE_ORDERS = ("MDY", "DMY", "YMD")

# Common time zone abbreviations mapped to fixed UTC offsets.
ZONE_ABBREVIATIONS = {
    "Z": "+00:00",
    "ZULU": "+00:00",
    "UT": "+00:00",
    "UTC": "+00:00",
    "GMT": "+00:00",
    "WET": "+00:00",
    "WEST": "+01:00",
    "BST": "+01:00",
    "CET": "+01:00",
    "MET": "+01:00",
    "WAT": "+01:00",
    "CEST": "+02:00",
    "MEST": "+02:00",
    "EET": "+02:00",
    "IST": "+02:00",
    "SAST": "+02:00",
    "EEST": "+03:00",
    "EAT": "+03:00",
    "IDT": "+03:00",
    "MSK": "+03:00",
    "PKT": "+05:00",
    "NPT": "+05:45",
    "ICT": "+07:00",
    "HKT": "+08:00",
    "SGT": "+08:00",
    "AWST": "+08:00",
    "JST": "+09:00",
    "KST": "+09:00",
    "ACST": "+09:30",
    "AEST": "+10:00",
    "ACDT": "+10:30",
    "AEDT": "+11:00",
    "NZST": "+12:00",
    "NZDT": "+13:00",
    "NDT": "-02:30",
    "ADT": "-03:00",
    "BRT": "-03:00",
    "NST": "-03:30",
    "AST": "-04:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "CDT": "-05:00",
    "CST": "-06:00",
    "MDT": "-06:00",
    "MST": "-07:00",
    "PDT": "-07:00",
    "PST": "-08:00",
    "AKDT": "-08:00",
    "AKST": "-09:00",
    "HST": "-10:00",
}

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_MONTH = (
    "JAN(?:UARY)?|FEB(?:RUARY)?|MAR(?:CH)?|APR(?:IL)?|MAY|JUNE?|JULY?|AUG(?:UST)?"
    "|SEP(?:T|TEMBER)?|OCT(?:OBER)?|NOV(?:EMBER)?|DEC(?:EMBER)?"
)
_WEEKDAY = (
    "(?:MON|TUES|WEDNES|THURS|FRI|SATUR|SUN)DAY|MON|TUES?|WEDS?|THU(?:RS?)?|FRI|SAT|SUN"
)

# Applied in order to the uppercased text to normalize it to date, time, time zone.
_NORMALIZATION_RULES = (
    (rf"\b(?:{_WEEKDAY}|AT|ON|AD)\b", " "),
    (r"[\s,]+", " "),
    (r"\A | \z", ""),
    (r"\AEPOCH\z", "1970-01-01 UTC"),
    # Offsets after UTC or GMT follow the POSIX convention: positive means west of Greenwich.
    (r" (?:UTC|GMT)\+(?=\d)", " -"),
    (r" (?:UTC|GMT)-(?=\d)", " +"),
    (rf"\A((?:{_MONTH}) \d\d?|\d\d? (?:{_MONTH})) (\d\d?:.*?) (\d{{4}})\b", "$1 $3 $2"),
)

_FIELD = rf"(\d{{1,4}}+|{_MONTH})"
_TIMESTAMP_PATTERN = (
    rf"\A(?:{_FIELD}[-/. ]{_FIELD}[-/. ]{_FIELD}"
    r"|(\d{8}|\d{6})|(\d{4})[-.](\d{3})|J(\d{1,7}))"
    r"(?:(?: ?T ?| )(?:(\d\d?):([0-5]?\d)(?::([0-5]?\d|60))?|(\d\d)([0-5]\d)([0-5]\d)?)"
    r"(\.\d+)?(?: ?([AP])M\b)?)?"
    r"(?: ?([+-])(0?\d|1[0-5])(?::?([0-5]\d))?(?::([0-5]\d))?| ?([A-Z][\w/+-]*))?\z"
)
_CAPTURE_GROUPS = {
    "first": "$1",
    "second": "$2",
    "third": "$3",
    "compact": "$4",
    "ordinal_year": "$5",
    "ordinal_day": "$6",
    "julian": "$7",
    "hour": "$8$11",
    "minute": "$9$12",
    "seconds": "$10$13",
    "fraction": "$14",
    "half": "$15",
    "sign": "$16",
    "offset_hours": "$17",
    "offset_minutes": "$18",
    "offset_seconds": "$19",
    "zone": "$20",
}

_MICROS_PER_DAY = 86_400_000_000
_JULIAN_DAY_OF_EPOCH = 2_440_588
# Two-digit years below the pivot map to the 2000s; the rest map to the 1900s.
_CENTURY_PIVOT = 70

TimestampParts = Mapping[str, Column]


def read_free_form_time(
    text: Column, zone: str = "UTC", date_order: Column | str = "MDY"
) -> Column:
    """Parse a timestamp in any supported format, or return null. ISO uses the strict fast path.

    `zone` is the default time zone, and `date_order` disambiguates dates like `01/02/03`. Local
    times in a DST gap use the offset before the transition; those in an overlap use the offset
    after it.
    """
    if isinstance(date_order, str) and date_order not in DATE_ORDERS:
        raise ValueError(f"date_order must be one of {DATE_ORDERS}")
    normalized = upper(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    # Normalization removes commas, so the split only yields multiple groups if the regex matched.
    groups = split(
        regexp_replace(
            normalized, _TIMESTAMP_PATTERN, ",".join(_CAPTURE_GROUPS.values())
        ),
        ",",
        -1,
    )

    def parse_captures(captures: Column) -> Column:
        parts = {name: captures[index] for index, name in enumerate(_CAPTURE_GROUPS)}
        return when(
            size(captures) == len(_CAPTURE_GROUPS),
            _build_timestamp(parts, zone, lit(date_order)),
        )

    return coalesce(read_time(text, zone), _let(groups, parse_captures))


def _build_timestamp(
    parts: TimestampParts, default_zone: str, date_order: Column
) -> Column:
    micros = rpad(substring(parts["fraction"], 2, 6), 6, "0").cast("bigint")
    seconds = (
        _epoch_day(parts, date_order).cast("bigint") * 86_400
        + _seconds_since_midnight(parts, micros)
        - _offset_seconds(parts)
    )
    zone = (
        when(parts["sign"] != "", "UTC")
        .when(parts["zone"] == "", default_zone)
        .otherwise(try_element_at(_build_timezone_map(), parts["zone"]))
    )
    local_time = struct(
        (seconds * 1_000_000 + micros).alias("micros"), zone.alias("zone")
    )
    return _let(
        local_time, lambda time: _local_to_latest_instant(time["micros"], time["zone"])
    )


def _local_to_latest_instant(local_micros: Column, zone: Column) -> Column:
    """Convert local microseconds to an instant. Unlike Spark, pick the later one if ambiguous."""

    def convert_micros(
        convert: Callable[[Column, Column], Column], micros: Column
    ) -> Column:
        return unix_micros(convert(timestamp_micros(micros), zone))

    candidate_micros = (
        convert_micros(to_utc_timestamp, local_micros + _MICROS_PER_DAY)
        - _MICROS_PER_DAY
    )
    round_trips = convert_micros(from_utc_timestamp, candidate_micros) == local_micros
    default_micros = convert_micros(to_utc_timestamp, local_micros)
    return timestamp_micros(
        when(round_trips, candidate_micros).otherwise(default_micros)
    )


def _epoch_day(parts: TimestampParts, date_order: Column) -> Column:
    compact = parts["compact"]
    year_start = _epoch_day_from_ymd(parts["ordinal_year"], lit("1"), lit("1"))
    ordinal = year_start + _parse_digits(parts["ordinal_day"]) - 1
    year_end = _epoch_day_from_ymd(parts["ordinal_year"], lit("12"), lit("31"))
    julian = _parse_digits(parts["julian"]) - _JULIAN_DAY_OF_EPOCH
    compact_year = left(compact, length(compact) - 4)
    return (
        when(parts["first"] != "", _epoch_day_from_fields(parts, date_order))
        .when(
            compact != "",
            _epoch_day_from_ymd(
                compact_year, compact.substr(-4, 2), compact.substr(-2, 2)
            ),
        )
        .when(
            parts["ordinal_year"] != "",
            when(ordinal.between(year_start, year_end), ordinal),
        )
        .when(F.year(date_from_unix_date(julian)).between(1, 9999), julian)
    )


def _epoch_day_from_fields(parts: TimestampParts, date_order: Column) -> Column:
    """Resolve three date fields. A month name or a year of 3+ digits overrides `date_order`."""
    first = parts["first"]
    second = parts["second"]
    third = parts["third"]
    first_numeric = when(_is_month_name(first), second).otherwise(first)
    is_year_first = (length(first_numeric) > 2) | (
        (date_order == "YMD") & (length(third) <= 2)
    )
    return (
        when(
            _is_month_name(first) & is_year_first,
            _epoch_day_from_ymd(second, first, third),
        )
        .when(is_year_first, _epoch_day_from_ymd(first, second, third))
        .when(_is_month_name(first), _epoch_day_from_ymd(third, first, second))
        .when(
            _is_month_name(second) | (date_order == "DMY"),
            _epoch_day_from_ymd(third, second, first),
        )
        .when(date_order == "MDY", _epoch_day_from_ymd(third, first, second))
    )


def _epoch_day_from_ymd(year: Column, month: Column, day: Column) -> Column:
    """Convert year, month and day strings to days since the epoch, or null for an invalid date."""
    year_num = year.try_cast("int")
    century = (
        when(length(year) > 2, 0).when(year_num < _CENTURY_PIVOT, 2000).otherwise(1900)
    )
    month_from_name = find_in_set(month.substr(1, 3), lit(",".join(_MONTHS)))
    month_num = when(_is_month_name(month), month_from_name).otherwise(
        month.try_cast("int")
    )
    iso_date = format_string("%04d-%d-%s", year_num + century, month_num, day)
    return when(year_num + century >= 1, unix_date(iso_date.try_cast("date")))


def _seconds_since_midnight(parts: TimestampParts, micros: Column) -> Column:
    hour = _parse_digits(parts["hour"])
    am_pm = parts["half"]
    pm_offset = when(am_pm == "P", 12).otherwise(0)
    hour_of_day = when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    seconds = (
        hour_of_day * 3600
        + _parse_digits(parts["minute"]) * 60
        + _parse_digits(parts["seconds"])
    )
    is_fraction_valid = (parts["fraction"] == "") | (parts["seconds"] != "")
    return when(is_fraction_valid & (seconds + sign(micros) <= 86_400), seconds)


def _offset_seconds(parts: TimestampParts) -> Column:
    magnitude = (
        _parse_digits(parts["offset_hours"]) * 3600
        + _parse_digits(parts["offset_minutes"]) * 60
        + _parse_digits(parts["offset_seconds"])
    )
    return when(parts["sign"] == "-", -magnitude).otherwise(magnitude)


def _build_timezone_map() -> Column:
    """Map uppercase zone names and abbreviations to JVM zone IDs; Spark fails on unknown IDs."""
    query = "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    zone_ids = SparkSession.active().sql(query).first()[0].strip("[]").split(", ")
    zones = {name.upper(): name for name in sorted(zone_ids)} | ZONE_ABBREVIATIONS
    entries = ",".join(f"{name}={zone}" for name, zone in zones.items())
    return str_to_map(lit(entries), lit(","), lit("="))


def _parse_digits(digits: Column) -> Column:
    return concat(lit("0"), digits).cast("int")


def _is_month_name(field: Column) -> Column:
    return field >= "A"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), body)[0]
