from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tallyhouse.functions.coercion import read_price, read_quantity, read_time
from tallyhouse.functions.dates import file_date, utc_date, format_utc_timestamp
from tallyhouse.functions.free_form_time import read_free_form_time
from tallyhouse.functions.text import strip
from tests.support import make_df, collect_sorted_rows, parse_utc


def parse_values(spark, parser, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(
        collect_sorted_rows(df.select("text", parser(col("text")).alias("value")))
    )


def make_expected_timestamps(valid: dict[str, str], invalid: list[str] = ()) -> dict:
    return {
        text: parse_utc(timestamp) for text, timestamp in valid.items()
    } | dict.fromkeys(invalid)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_quantities_must_be_signed_32_bit_integers(spark, any_ansi_mode):
    expected = {"+3": 3, "\t007 ": 7, "-2147483648": -(2**31), "0": 0} | dict.fromkeys(
        [
            "3.0",
            "3.5",
            "1e2",
            "1_000",
            "0x1F",
            "2147483648",
            "",
            "3\n",
            "\x003",
            "٣",
            None,
        ]
    )
    assert parse_values(spark, read_quantity, expected) == expected


def test_prices_are_rounded_once_and_must_fit_decimal_precision(spark, any_ansi_mode):
    valid = {
        "1e2": "100",
        ".5": "0.5",
        "5.": "5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049999999999999999999": "1",
        "0.004": "0",
        "99999999.994": "99999999.99",
        "0e400": "0",
        "1e-99999999999": "0",
        "0" * 500 + "2.5": "2.5",
    }
    expected = {text: Decimal(price) for text, price in valid.items()} | dict.fromkeys(
        [
            "99999999.995",
            "1e99999999999",
            "NaN",
            "Infinity",
            "1_0",
            "1d",
            ".",
            "e5",
            "1 0",
            "",
        ]
    )
    assert parse_values(spark, read_price, expected) == expected


def test_timestamps_must_be_valid_iso_datetimes(spark, any_ansi_mode):
    expected = make_expected_timestamps(
        {
            "2026-01-01": "2026-01-01",
            "2026-01-01 10:00": "2026-01-01T10:00",
            "2026-01-01T23:30:00-05:00": "2026-01-02T04:30",
            "2026-01-01T10:00Z": "2026-01-01T10:00",
            "2026-01-01T10:00+1559": "2025-12-31T18:01",
            "2026-01-01T10:00:00.9999999": "2026-01-01T10:00:00.999999",
            "2026-03-08T02:30:00": "2026-03-08T02:30",
            "0001-01-01": "0001-01-01",
            "1582-10-10": "1582-10-10",
        },
        [
            "2026",
            "2026-01",
            "10:00:00",
            "2026-02-30",
            "2026-01-01T24:00:00",
            "2026-01-01T10:00:60",
        ]
        + [
            "2026-1-1",
            "2026-01-01T10",
            "2026-01-01Z",
            "2026-01-01T10:00+16",
            "0000-01-01",
            "now",
        ],
    )
    assert parse_values(spark, read_time, expected) == expected


def test_source_timezone_applies_only_without_explicit_offset(spark):
    expected = make_expected_timestamps(
        {
            "2026-07-01 12:00": "2026-07-01T10:00",
            "2026-07-01 12:00Z": "2026-07-01T12:00",
        }
    )
    assert (
        parse_values(spark, partial(read_time, zone="Europe/Berlin"), expected)
        == expected
    )


def test_free_form_variants_parse_to_same_timestamp(spark, any_ansi_mode):
    variants = [
        "2026-01-08T16:05:00",
        "January 8, 2026 4:05 PM",
        "thursday, 8 jan 2026 at 16:05",
        "Thu Jan 8 08:05:00 2026 PST",
        "Thu Jan 08 17:05:00 CET 2026",
        "Thu, 08 Jan 2026 21:35:00 +0530",
        "08-Jan-26 16:05",
        "2026-Jan-08 16:05 zulu",
        "Jan-08-2026 16:5",
        "1/8/2026 11:05 America/New_York",
        "1/9/26 01:05 asia/tokyo",
        "2026/1/8 8:05-8",
        "20260108T160500Z",
        "260108 1605",
        "2026.008 16:04:60",
        "J2461049 16:05:00.000",
    ]
    assert parse_values(
        spark, read_free_form_time, variants
    ) == make_expected_timestamps(dict.fromkeys(variants, "2026-01-08T16:05"))


def test_free_form_edge_cases(spark, any_ansi_mode):
    expected = make_expected_timestamps(
        {
            "epoch": "1970-01-01",
            "2026-01-01 24:00": "2026-01-02",
            "1/2/70 12:30 am": "1970-01-02T00:30",
            "1/2/69 12:30:01.25pm": "2069-01-02T12:30:01.25",
            "2024.366": "2024-12-31",
        },
        [
            "now",
            "infinity",
            "",
            "2026",
            "05:04:23",
            "13/1/2026",
            "Feb 30 2026",
            "2026.366",
            None,
        ]
        + [
            "1/2/2026 24:01",
            "1/2/2026 13:00 PM",
            "1/2/2026 10:00 Mars/Olympus",
            "Jan Feb Mar",
        ]
        + ["0000-00-00 00:00:00", "J9999999", "Jan 8 99 BC", "1/2/2026 10:00+16"],
    )
    assert parse_values(spark, read_free_form_time, expected) == expected


def test_free_form_timezones(spark):
    local_noon_in_utc = {
        "IST": "10:00",
        "met": "11:00",
        "EAT": "09:00",
        "WAT": "11:00",
        "PKT": "07:00",
        "BRT": "15:00",
        "Japan": "03:00",
        "Singapore": "04:00",
        "EST5EDT": "16:00",
        "UTC+2": "14:00",
        "GMT-5:30": "06:30",
        "Etc/GMT+2": "14:00",
    }
    expected = make_expected_timestamps(
        {
            f"Jul 1 2026 12:00 {zone}": f"2026-07-01T{utc_time}"
            for zone, utc_time in local_noon_in_utc.items()
        }
        | {
            "2026-03-29 02:30 Europe/Berlin": "2026-03-29T01:30",
            "2026-10-25 02:30 Europe/Berlin": "2026-10-25T01:30",
            "2026-10-25 01:59 Europe/Berlin": "2026-10-24T23:59",
        }
    )
    assert parse_values(spark, read_free_form_time, expected) == expected


@pytest.mark.parametrize(
    ("order", "day"),
    [("MDY", "2003-01-02"), ("DMY", "2003-02-01"), ("YMD", "2001-02-03")],
)
def test_date_order_applies_only_to_ambiguous_dates(spark, order, day):
    parser = partial(read_free_form_time, zone="Asia/Tokyo", date_order=order)
    expected = make_expected_timestamps(
        {
            "01.02.03 09:00": day,
            "8 Jan 2026 9:00": "2026-01-08",
            "2026/1/8 9:00": "2026-01-08",
        }
    )
    assert parse_values(spark, parser, expected) == expected


def test_file_date_requires_exact_daily_filename_pattern(spark, any_ansi_mode):
    expected = {
        "sales_day_1.csv": date(2026, 1, 1),
        "sales_day_0.csv": date(2025, 12, 31),
        "sales_day_000000000000032.csv": date(2026, 2, 1),
        "sales_day_2912443.csv": date.max,
    } | dict.fromkeys(
        [
            "sales_day_2912444.csv",
            "sales_day_99999999999.csv",
            "sales_day_-1.csv",
            "sales_day_.csv",
        ]
        + [
            "old_sales_day_1.csv",
            "sales_day_1.csv\n",
            "Sales_Day_1.csv",
            "sales_day_١.csv",
        ]
    )
    assert parse_values(spark, file_date, expected) == expected


def test_strip_matches_python_on_every_character(spark):
    texts = [f"{chr(code)}a b{chr(code)}" for code in [*range(0x3100), 0xFEFF, 0x1F600]]
    assert parse_values(spark, strip, texts) == {text: text.strip() for text in texts}


TIMEZONES = st.integers(-959, 959).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
AWARE_DATETIMES = st.datetimes(
    datetime(1, 1, 2), datetime(9999, 12, 30), timezones=TIMEZONES
)


@settings(max_examples=10, deadline=None, database=None)
@given(moments=st.lists(AWARE_DATETIMES, min_size=30, max_size=60))
def test_parsed_timestamps_convert_to_utc_dates_and_strings(spark, moments):
    def parse_and_format(text):
        timestamp = read_time(text)
        return array(
            utc_date(timestamp).cast("string"), format_utc_timestamp(timestamp)
        )

    utc_by_input = {dt.isoformat(): dt.astimezone(UTC).isoformat() for dt in moments}
    assert parse_values(spark, parse_and_format, utc_by_input) == {
        t: [u[:10], u[:19]] for t, u in utc_by_input.items()
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    numbers=st.lists(st.decimals(-(10**7), 10**7, places=3), min_size=30, max_size=60)
)
def test_prices_round_half_up_in_fixed_and_scientific_notation(spark, numbers):
    expected = {
        format(number, notation): number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
        for notation in "fe"
    }
    assert parse_values(spark, read_price, expected) == expected
