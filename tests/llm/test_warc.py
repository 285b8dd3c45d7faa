"""WARC read and write tests. The archives are synthetic, and any corruption is deliberate."""

import gzip
import io
import random
from dataclasses import replace
from hashlib import sha1
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.expected_sql import WARC_ROUND_TRIP
from tallyhouse.llm.warc import extract_page_id, read_archives, write_archives
from tallyhouse.llm.warc_records import CorruptRange, Record, encode, scan_records
from tests.llm.support import run_duckdb_query, with_clashing_columns
from tests.support import make_df, write_landing_files, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id: int, block: bytes | None = None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2026",
    }
    return encode(
        headers, random.Random(record_id).randbytes(300) if block is None else block
    )


def recover_records(data: bytes) -> tuple[list[int], list[CorruptRange]]:
    items = list(scan_records(io.BytesIO(data), 0, len(data), 10_000))
    record_ids = [
        int(item.headers["warc-record-id"])
        for item in items
        if isinstance(item, Record)
    ]
    gaps = []
    for gap in (
        item
        for item in items
        if isinstance(item, CorruptRange) and item.start < item.stop
    ):
        is_contiguous = gaps and gaps[-1].stop == gap.start
        gaps.append(replace(gaps.pop(), stop=gap.stop) if is_contiguous else gap)
    return record_ids, gaps


def test_sample_pages_round_trip_matches_reference_sql(spark, corpus):
    actual = collect_sorted_rows(queries.warc_round_trip(spark, str(corpus)))
    assert actual == run_duckdb_query(WARC_ROUND_TRIP, corpus, "pages")


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, as_if_huge):
    nested = make_warc_record(99, b"inner").decode()
    htmls = [None, "", *["é" * 500] * 3, *["x" * 999] * 2, nested, "y" * 17_000_000]
    rows = [
        (n, f"http://a.org/{n}\r\nWARC-Type: é" if n else None, h)
        for n, h in enumerate(htmls)
    ]
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, rows[4], (None, "u", "h")])
    )
    write_archives(pages, str(tmp_path), records_per_file=3)

    archives = read_archives(spark, str(tmp_path))
    assert archives.gaps.count() == 0
    actual = archives.with_revisits_resolved().select(
        extract_page_id("record_id"),
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    payloads = [(n, (html or "").encode()) for n, _, html in sorted([*rows, rows[4]])]
    assert collect_sorted_rows(actual) == [
        (n, 4 if n in (2, 3) else None, len(data), sha1(data).hexdigest())
        for n, data in payloads
    ]
    outer_record = archives.records.filter(extract_page_id("record_id") == 7)
    assert collect_sorted_rows(outer_record, "target_uri", "payload") == [
        ("http://a.org/7%0D%0AWARC-Type:%20%C3%A9", nested.encode())
    ]
    files = list(tmp_path.glob("*.warc.gz"))
    assert len(files) >= 4
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"rubbish WARC/1.0\r\n\x1f\x8b\x08", "no version line"),
        (make_warc_record(1)[:40], "malformed header"),
        (make_warc_record(1).replace(b"WARC-Date", b"WARC-Fate"), "missing header"),
        (make_warc_record(1)[:-100], "wrong length"),
        (
            make_warc_record(1).replace(b"Length: 300", b"Length: 99999"),
            "record too large",
        ),
        (
            make_warc_record(1, b"sound").replace(b"sound", b"wound"),
            "wrong block digest",
        ),
        (
            gzip.compress(make_warc_record(1, b"a" * 900))[:-8] + bytes(8),
            "corrupt gzip member",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_skips_and_reports_only_the_corrupt_record(damaged, reason):
    first_record = make_warc_record(0)
    gap = CorruptRange(len(first_record), len(first_record) + len(damaged), reason)
    assert recover_records(first_record + damaged + make_warc_record(2)) == (
        [0, 2],
        [gap],
    )


def test_recovers_single_member_gzip_records_up_to_truncation():
    data = gzip.compress(
        b"".join(
            make_warc_record(n, random.Random(n).randbytes(99) * 9) for n in range(3)
        )
    )
    assert recover_records(data) == ([0, 1, 2], [])
    assert recover_records(data[:-40]) == (
        [0, 1],
        [CorruptRange(0, len(data) - 40, "truncated gzip member")],
    )


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 1500), st.integers(1, 400), st.binary(max_size=30))
def test_recovers_all_intact_gzip_members(start, length, garbage):
    members = [
        gzip.compress(make_warc_record(n, b"%d " % n * 200), mtime=0) for n in range(10)
    ]
    data = b"".join(members)
    ends = list(accumulate(map(len, members)))
    record_ids, _ = recover_records(data[:start] + garbage + data[start + length :])
    starts = [0, *ends]
    intact_ids = {
        n for n in range(10) if ends[n] <= start or starts[n] >= start + length
    }
    assert intact_ids <= set(record_ids) and record_ids == sorted(set(record_ids))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_every_byte_is_in_one_record_or_gap_for_any_split_size(
    spark, tmp_path, split_bytes
):
    outer_record = make_warc_record(
        1, b"-" * 200 + make_warc_record(8) + gzip.compress(make_warc_record(9))
    )
    intact = gzip.compress(make_warc_record(2))
    truncated = gzip.compress(make_warc_record(3))[:-200]
    parts = [make_warc_record(0), outer_record, b"?" * 700, intact, truncated]
    (tmp_path / "a b.warc").write_bytes(b"".join(parts))
    ends = list(accumulate(map(len, parts)))
    archives = read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    assert collect_sorted_rows(archives.records, "record_id", "start", "stop") == [
        ("0", 0, ends[0]),
        ("1", ends[0], ends[1]),
        ("2", ends[2], ends[3]),
    ]
    assert collect_sorted_rows(archives.gaps, "start", "stop", "reason") == [
        (ends[1], ends[2], "no version line"),
        (ends[3], ends[4], "truncated gzip member"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).with_revisits_resolved().count() == 0


def test_recovers_multi_split_files_from_hadoop_filesystem(spark, tmp_path, configure):
    rows = [(n, f"http://example.com/{n}", f"<p>page {n}</p>") for n in range(20)]
    pages = make_df(spark, "page_id bigint, url string, html string", rows)
    write_archives(pages.coalesce(1), str(tmp_path / "sound"))
    (archive,) = (tmp_path / "sound").glob("*.warc.gz")
    # Prepend invalid bytes to simulate corruption.
    write_landing_files(
        tmp_path / "damaged", {"crawl.warc.gz": b"rubbish" + archive.read_bytes()}
    )
    configure({"fs.viewfs.mounttable.archives.link./crawls": tmp_path.as_uri()})
    result = read_archives(spark, "viewfs://archives/crawls/damaged", split_bytes=1000)
    assert collect_sorted_rows(result.records, "payload") == sorted(
        (html.encode(),) for *_, html in rows
    )
    assert collect_sorted_rows(result.gaps, "start", "stop") == [(0, 7)]
