"""Write pages to WARC files and read them back, quarantining corrupt byte ranges."""

import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, length, lit, regexp_extract, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.execution import materialize_as_table
from tallyhouse.llm.corpus import merge_ranges, text_or_empty
from tallyhouse.llm.warc_records import (
    CorruptRange,
    Record,
    encode,
    labelled_digest,
    scan_records,
)
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.sources.folder import Folder, ManagedFolder, literal_path

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_GZIP_LEVEL = 4
_BATCH_BYTES = 8 << 20

_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "reason": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcReadResult:
    """The result of reading WARC files. Both tables have `path` and the byte range `start`, `stop`.

    `records` adds `record_id`, `record_type`, `target_uri`, `date`, `refers_to`, and the raw
    `payload` with its `payload_bytes` and hex SHA-1 `payload_digest`. `gaps` quarantines all other
    byte ranges, with the `reason` each one failed to parse.
    """

    records: DataFrame
    gaps: DataFrame

    def with_revisits_resolved(self) -> DataFrame:
        """Fill each revisit's payload size and digest from its original, or null if missing."""
        is_revisit = col("record_type") == "revisit"
        revisits = self.records.where(is_revisit).drop(
            "payload_bytes", "payload_digest"
        )
        originals = (
            self.records.where(~is_revisit)
            .selectExpr("record_id AS refers_to", "payload_bytes", "payload_digest")
            .join(revisits.select("refers_to").distinct(), "refers_to")
            .distinct()
        )
        resolved = join_lookup(revisits, originals, ["refers_to"], "left")
        return self.records.where(~is_revisit).unionByName(resolved)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    records_per_file: int = 5_000,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to a folder, in new `.warc.gz` files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the rest as revisit records. Null HTML is treated as empty, and
    HTML is never truncated. A null URL becomes `about:blank`, and others are percent-encoded as
    needed for headers. Duplicate input rows are all written, and empty input writes no files.
    """
    captures = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    revisits = Lookup(_find_revisits(captures, min_revisit_bytes))
    annotated = revisits.join_wide(captures, ["page_id"], "left")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = annotated.mapInArrow(partial(_encode_members, date=date), "member binary")

    # The text writer supports every filesystem Spark does and commits each task exactly once. It
    # passes bytes through unchanged, and the NUL line separator restores each member's last byte.
    target = Folder(pages.sparkSession, folder)
    with ManagedFolder.inside(target, "_drafts") as staging:
        writer = members.select(col("member").cast("string")).write.mode("append")
        writer.option("maxRecordsPerFile", records_per_file).text(
            staging.path, "none", "\0"
        )
        for name, size in list(staging.file_sizes()):
            if name.startswith("part-") and size:
                staging.move(name, target.child(f"{name.removesuffix('.txt')}.warc.gz"))


def read_archives(
    spark: SparkSession,
    folder: str,
    keep_payloads: bool = True,
    split_bytes: int = 64 << 20,
    max_record_bytes: int = 512 << 20,
) -> WarcReadResult:
    """Read the `.warc` and `.warc.gz` files in a folder without failing on corrupt data.

    Files up to `split_bytes` use Spark's binary file reader. Larger files are read in parallel with
    PyArrow, in splits of that size. If only Spark can access the filesystem, they are read whole
    instead, subject to Spark's 2 GB file limit. If `keep_payloads` is false, payloads are still
    read and validated but returned as null. Empty files and folders produce no records or gaps.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(literal_path(folder))
    should_split = col("length") > split_bytes
    if not all(
        _is_seekable(path)
        for (path,) in files.where(should_split).select("path").take(1)
    ):
        should_split = lit(False)
    whole_files = files.where(~should_split).selectExpr(
        "path", "0L AS split", "length AS stop", "content"
    )
    splits = (
        files.where(should_split)
        .selectExpr(
            "path",
            "length",
            f"explode(sequence(0L, length - 1, {split_bytes})) AS split",
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "split"
        )
        .selectExpr(
            "path", "split", f"least(split + {split_bytes}, length)", "binary(NULL)"
        )
    )
    scan = partial(
        _scan_splits, keep_payloads=keep_payloads, max_bytes=max_record_bytes
    )
    scanned = materialize_as_table(
        whole_files.union(splits).mapInArrow(
            scan, from_arrow_schema(_SCAN_RESULT_SCHEMA)
        )
    )

    # A split may start inside an earlier split's record. Anything found there is just payload.
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = scanned.groupBy("path", "split").agg(F.max("stop").alias("stop"))
    coverage = coverage.select(
        "path", "split", F.max("stop").over(preceding_splits).alias("covered")
    )
    with_coverage = join_lookup(
        scanned, coverage.where("covered > split"), ["path", "split"], "left"
    )
    with_coverage = with_coverage.fillna({"covered": 0})
    records = with_coverage.where("record_id IS NOT NULL AND start >= covered")
    gaps = with_coverage.where("record_id IS NULL").withColumn(
        "start", greatest("start", "covered")
    )
    return WarcReadResult(
        records.drop("split", "covered", "reason"),
        merge_ranges(
            gaps.where("start < stop"), ["path"], expr("min_by(reason, start) reason")
        ),
    )


def extract_page_id(record_id_column: str) -> Column:
    """Extract the page id from record ids written by `write_archives`; null for any other id."""
    return regexp_extract(record_id_column, r"\A<urn:page:(-?\d+)>\z", 1).try_cast(
        "bigint"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its original, comparing only digests."""
    digests = materialize_as_table(
        captures.where(length("payload") >= min_bytes).select(
            "page_id", "url", sha2("payload", 256).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            expr("max(struct(page_id, url)) AS last"), expr("min(page_id) AS first_id")
        )
        .where("first_id < last.page_id")
        .selectExpr("digest", "last.page_id AS original_id", "last.url AS original_url")
    )
    duplicates = join_lookup(digests.drop("url"), originals, ["digest"])
    return duplicates.where("page_id != original_id").drop("digest").distinct()


def _encode_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    def compress(data: bytes) -> bytes:
        return zlib.compress(data, _GZIP_LEVEL, wbits=zlib.MAX_WBITS | 16)

    def strip_trailing_nul(member: bytes) -> bytes:
        # A gzip member ends with the high byte of its uncompressed size. At 16 MB and above that
        # byte is nonzero, so append an empty member to supply the NUL.
        return (member + compress(b"") if member[-1] else member)[:-1]

    members = (
        strip_trailing_nul(compress(_encode_page_record(page, date)))
        for page in _iter_rows(batches)
    )
    rows = ({"member": member} for member in members)
    return _batch_by_size(rows, pa.schema({"member": pa.binary()}), "member")


def _encode_page_record(page: dict, date: str) -> bytes:
    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=_URL_SAFE_CHARS)

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if page["original_id"] is None:
        return encode(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<urn:page:{page['original_id']}>",
        "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode(headers | revisit_headers, http_header)


def _scan_splits(
    batches: Iterator[pa.RecordBatch], keep_payloads: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[dict]:
        for split in _iter_rows(batches):
            with _open_stream(split["path"], split["content"]) as stream:
                for item in scan_records(
                    stream, split["split"], split["stop"], max_bytes
                ):
                    yield {
                        "path": split["path"],
                        "split": split["split"],
                        **to_dict(item),
                    }

    def to_dict(item: Record | CorruptRange) -> dict:
        if isinstance(item, CorruptRange):
            return vars(item)
        return {
            "start": item.start,
            "stop": item.stop,
            "record_id": item.headers["warc-record-id"],
            "record_type": item.headers["warc-type"],
            "target_uri": item.headers.get("warc-target-uri"),
            "date": item.headers["warc-date"],
            "refers_to": item.headers.get("warc-refers-to"),
            "payload_bytes": len(item.payload),
            "payload_digest": sha1(item.payload).hexdigest(),
            "payload": item.payload if keep_payloads else None,
        }

    return _batch_by_size(generate_rows(), _SCAN_RESULT_SCHEMA, "payload")


def _open_stream(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    scheme, rest = path.split(":", 1)
    fs, file_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
    return io.BufferedReader(fs.open_input_file(file_path), 1 << 20)


def _is_seekable(path: str) -> bool:
    """Return whether PyArrow, which does not use the Hadoop configuration, can open a file."""
    try:
        _open_stream(path, content=None).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _batch_by_size(
    rows: Iterable[dict], schema: pa.Schema, blob_column: str
) -> Iterator[pa.RecordBatch]:
    """Batch rows by estimated byte size, which is dominated by `blob_column`."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get(blob_column) or b"") + 1024
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
