"""Encode and parse individual WARC records (ISO 28500), recovering from corrupt input."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Generator, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_BYTES = 16 << 10


@dataclass(frozen=True)
class Record:
    """A validated record, with its source byte range and lowercase header names.

    If a gzip member contains multiple records, all but the last have `stop == start`.
    """

    start: int
    stop: int
    headers: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record, and the reason validation failed at its start."""

    start: int
    stop: int
    reason: str | None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def labelled_digest(data: bytes) -> str:
    """Return a WARC digest header value in the form `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def scan_records(
    stream: BinaryIO, start: int, stop: int, max_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the plain or gzipped records that start in a byte range, and any corrupt ranges.

    After a validation failure, scanning resumes at the next gzip member or version line. Records
    over `max_bytes` count as corrupt. The last item is an empty `CorruptRange` at the final offset.
    """
    position = start
    while position < stop:
        try:
            position = yield from _read_records_at(stream, position, max_bytes)
        except _CorruptRecordError as error:
            gap = CorruptRange(
                position,
                _find_next_record_start(stream, position + 1, stop),
                str(error),
            )
            position = gap.stop
            yield gap
    yield CorruptRange(position, position, None)


def _find_next_record_start(stream: BinaryIO, position: int, stop: int) -> int:
    for offset in range(position, stop, _CHUNK_BYTES):
        stream.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_CHUNK_BYTES + _START_BYTES - 1)
        ):
            return min(offset + match.start(), stop)
    return stop


def _read_records_at(
    stream: BinaryIO, position: int, max_bytes: int
) -> Generator[Record, None, int]:
    """Yield the plain record or gzip member's records at `position`, and return the end offset."""
    stream.seek(position)
    is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(position)
    if not is_gzipped:
        content = _read_record(stream, max_bytes)
        yield Record(position, stream.tell(), *content)
        return stream.tell()
    member = _GzipMemberReader(stream)
    decompressed = io.BufferedReader(member, _CHUNK_BYTES)
    while decompressed.peek(1):
        content = _read_record(decompressed, max_bytes)
        # Peeking past the last record triggers the member's CRC check before it is yielded.
        yield Record(
            position, position if decompressed.peek(1) else member.end(), *content
        )
    return member.end()


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the single gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _CHUNK_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error:
                raise _CorruptRecordError("corrupt gzip member") from None
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise _CorruptRecordError("truncated gzip member")
        return 0

    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)


def _read_record(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.read(_START_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream, max_bytes)
    if any(name not in headers for name in _REQUIRED_HEADERS):
        raise _CorruptRecordError("missing header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed header")
    if (length := int(headers["content-length"])) > max_bytes:
        raise _CorruptRecordError("record too large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _verify_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-segment-number" not in headers
    )
    if has_full_payload and not _verify_digest(
        payload, headers.get("warc-payload-digest", "")
    ):
        raise _CorruptRecordError("wrong payload digest")
    return headers, payload


def _read_headers(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(max_bytes)) != b"\r\n":
        max_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and re.fullmatch(r"[ \t].*\r\n", text):
            headers[name] += " " + text.strip()
            continue
        field = re.fullmatch(r"([\w.-]+):(.*)\r\n", text)
        # A duplicate required header means this record was truncated and the next one has begun.
        if not field or (
            (name := field[1].lower()) in _REQUIRED_HEADERS and name in headers
        ):
            raise _CorruptRecordError("malformed header")
        headers[name] = field[2].strip(" \t")
    return headers


def _verify_digest(data: bytes, expected_digest: str) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
