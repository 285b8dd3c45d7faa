"""Compare the free-form timestamp parser with a pure-Python reference on the sample site data."""

import calendar
import re
from datetime import UTC, datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo, available_timezones

from tallyhouse.functions.free_form_time import ZONE_ABBREVIATIONS
from tallyhouse.queries.lines import site_timestamps
from tests.support import collect_sorted_rows

MONTHS = {name.upper(): n for n, name in enumerate(calendar.month_name) if name}
MONTHS |= {name[:3]: n for name, n in MONTHS.items()} | {"SEPT": 9}
WEEKDAYS = {name.upper() for name in (*calendar.day_name, *calendar.day_abbr)}
TIMEZONES = {name.upper(): name for name in available_timezones()}
TIME_PATTERN = (
    r"(?:(\d\d?):(\d\d)(?::(\d\d(?:\.\d+)?))?|(\d\d)(\d\d)(\d\d))(?: ?([AP])M\b)? ?"
)


def parse_date_fields(fields: list[str], date_order: str) -> datetime:
    if month_names := [field for field in fields if field in MONTHS]:
        first, last = (field for field in fields if field not in MONTHS)
        is_year_first = len(first) == 4 or (date_order == "YMD" and len(last) != 4)
        fields, date_order = [first, MONTHS[month_names[0]], last], (
            "YMD" if is_year_first else "DMY"
        )
    parts = dict(zip("YMD" if len(fields[0]) == 4 else date_order, fields, strict=True))
    year = int(parts["Y"])
    century = 0 if len(parts["Y"]) > 2 else 2000 if year < 70 else 1900
    return datetime(century + year, int(parts["M"]), int(parts["D"]))


def parse_date_prefix(tokens: list[str], date_order: str) -> tuple[datetime, list[str]]:
    first, *rest = tokens[tokens[0] in WEEKDAYS :]
    if re.fullmatch(r"J\d+", first):
        return datetime(2026, 1, 1) + timedelta(int(first[1:]) - 2_461_042), rest
    if re.fullmatch(r"\d{6}|\d{8}", first):
        return parse_date_fields([first[:-4], first[-4:-2], first[-2:]], "YMD"), rest
    if re.fullmatch(r"\d{4}\.\d{3}", first):
        return datetime.strptime(first, "%Y.%j"), rest
    if len(fields := re.split("[-/.]", first)) > 1:
        return parse_date_fields(fields, date_order), rest
    if ":" in rest[1]:
        year = next(token for token in rest[2:] if token.isdigit())
        rest = [rest[0], year, *(token for token in rest[1:] if token != year)]
    return parse_date_fields([first, *rest[:2]], date_order), rest[2:]


def parse_timezone(token: str) -> tzinfo:
    token = ZONE_ABBREVIATIONS.get(token or "UTC", token)
    if not (
        offset_match := re.fullmatch(
            r"(UTC|GMT)?([+-])(0?\d|1[0-5])(?::?([0-5]\d))?", token
        )
    ):
        return ZoneInfo(TIMEZONES[token])
    offset = timedelta(hours=int(offset_match[3]), minutes=int(offset_match[4] or 0))
    return timezone(
        offset if (offset_match[2] == "+") != bool(offset_match[1]) else -offset
    )


def reference_parse_timestamp(text: str, date_order: str) -> datetime | None:
    tokens = re.sub(r"(?<=\d)T(?=\d)", " ", text.upper()).split()
    if tokens == ["EPOCH"]:
        return datetime(1970, 1, 1, tzinfo=UTC)
    try:
        local_dt, rest = parse_date_prefix(tokens, date_order)
        if time_match := re.match(TIME_PATTERN, zone := " ".join(rest)):
            hour, minute, second = (
                float(time_match[n] or time_match[n + 3] or 0) for n in (1, 2, 3)
            )
            hour_of_day = (
                hour % 12 + 12 * (time_match[7] == "P") if time_match[7] else hour
            )
            since_midnight = timedelta(
                hours=hour_of_day, minutes=minute, seconds=second
            )
            if (time_match[7] and hour > 12) or max(minute, second - 1) >= 60:
                return None
            if since_midnight > timedelta(days=1):
                return None
            local_dt, zone = local_dt + since_midnight, zone[time_match.end() :]
        return max(
            local_dt.replace(tzinfo=parse_timezone(zone), fold=n).astimezone(UTC)
            for n in (0, 1)
        )
    except (LookupError, StopIteration, ValueError):
        return None


def test_sample_timestamps_match_reference_parser(spark, data_dir):
    parsed_df = site_timestamps(spark, str(data_dir / "sf0.1"))
    rows = collect_sorted_rows(parsed_df, "time_text", "date_order", "sold_at")
    expected = [
        reference_parse_timestamp(text, date_order or "MDY")
        for text, date_order, _ in rows
    ]
    mismatches = [
        (*row, expected_ts)
        for row, expected_ts in zip(rows, expected, strict=True)
        if row[2] != expected_ts
    ]
    assert mismatches[:: len(mismatches) // 10 + 1] == []
    assert 0 < expected.count(None) < len(rows) / 4
