"""Read and write WARC 1.1 records in plain or gzip files. Headers are parsed first so that blocks can be skipped."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from http.client import responses
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_ESCAPES = {code: f"%{code:02X}" for code in range(32)}
_FRAMING_HEADERS = ("content-length", "transfer-encoding")
_MAX_LINE_BYTES = 1 << 24
_READ_AHEAD_BYTES = 1024
_INPUT_BYTES = 1 << 14

# A gzip header with one extra field, 'sl', holding the member's compressed and uncompressed sizes. Crawlers write it.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_MEMBER_HEADER_FORMAT = "<10s6sII"
_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Control characters in header values are percent-encoded to prevent header injection."""
    return _format_message("WARC/1.1", headers, block) + _BLANK_LINE


def format_response(status: int, headers: Mapping[str, str], body: bytes) -> bytes:
    """Serialize an HTTP response as a record block. The body's Content-Length replaces any framing `headers`."""
    return _format_message(
        f"HTTP/1.1 {status} {responses.get(status, '')}", headers, body
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, with its sizes in the header so that readers can skip it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _HEADER_BYTES + len(deflated) + len(trailer)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            _GZIP_MEMBER_PREFIX,
            _SKIP_FIELD,
            member_size,
            len(record),
        )
        + deflated
        + trailer
    )


class Record:
    """A WARC record with parsed `headers`, keyed by lowercase name, and a lazily read block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO) -> None:
        self.headers, self._stream = headers, stream
        self._left = int(headers["content-length"])
        self._http: tuple[int | None, dict[str, str]] | None = None

    def http_head(self) -> tuple[int | None, dict[str, str]]:
        """Return the status and headers of the HTTP message in the block, or (None, {}) if there is none."""
        if self._http is None:
            self._http = None, {}
            if (
                self.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                status_match = re.match(rb"HTTP/\S+ +(\d{3})", self._line())
                self._http = status_match and int(status_match[1]), _fields(
                    iter(self._line, b"")
                )
        return self._http

    def payload(self) -> bytes:
        """Return the block, or its HTTP body with chunked transfer encoding decoded. It can be read only once."""
        is_chunked = (
            "chunked" in self.http_head()[1].get("transfer-encoding", "").lower()
        )
        body = self._stream.read(self._left)
        self._left -= len(body)
        return _decode_chunked_body(body) if is_chunked else body

    def skip_rest(self) -> None:
        """Seek to the next record without reading the rest of this one."""
        self._stream.seek(self._left + len(_BLANK_LINE), io.SEEK_CUR)

    def _line(self) -> bytes:
        line = self._stream.readline(self._left)
        self._left -= len(line)
        return line


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records between byte offsets `start` and `end`. Corrupt input raises ValueError or zlib.error."""
    file.seek(start)
    is_gzip = file.read(2) == _GZIP_MEMBER_PREFIX[:2]
    file.seek(start)
    stream = (
        io.BufferedReader(_GzipMemberReader(file, end), _READ_AHEAD_BYTES)
        if is_gzip
        else file
    )
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    while (is_gzip or file.tell() < end) and (version_line := next(lines, b"")):
        if version_line.isspace():
            continue
        headers = _fields(lines) if version_line.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"Expected a whole record header at {version_line[:40]!r}")
        yield (record := Record(headers, stream))
        record.skip_rest()
    if file.tell() > end:
        raise ValueError("The last record is cut short")


class _GzipMemberReader(io.RawIOBase):
    """A decompressed stream of gzip members. Forward seeks skip the rest of a member if its header declares its size."""

    def __init__(self, file: BinaryIO, end: int) -> None:
        self._file, self._end = file, end
        self._position = 0
        self._member = None
        self._member_ends = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        while self._position < target:
            # If only the record terminator remains, decompress to the end of the member to verify its checksum.
            skip_threshold = self._position + len(_BLANK_LINE)
            if (
                self._member
                and self._member_ends
                and skip_threshold < self._member_ends[1] <= target
            ):
                self._file.seek(self._member_ends[0])
                self._position, self._member = self._member_ends[1], None
            elif not self._inflate(min(target - self._position, 1 << 20)):
                raise ValueError("The last record is cut short")
        return self._position

    def _inflate(self, size: int) -> bytes:
        while self._member or self._open_member():
            compressed = self._member.unconsumed_tail or self._file.read(_INPUT_BYTES)
            data = self._member.decompress(compressed, size)
            if self._member.eof:
                self._file.seek(-len(self._member.unused_data), io.SEEK_CUR)
                self._member = None
            elif not compressed and not data:
                raise ValueError("The last record is cut short")
            if data:
                self._position += len(data)
                return data
        return b""

    def _open_member(self) -> bool:
        if (start := self._file.tell()) >= self._end:
            return False
        header = self._file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        prefix, extra_field, member_size, uncompressed_size = struct.unpack(
            _MEMBER_HEADER_FORMAT, header
        )
        has_sizes = (
            prefix[:4] == _GZIP_MEMBER_PREFIX[:4]
            and extra_field == _SKIP_FIELD
            and member_size > _HEADER_BYTES
        )
        self._member_ends = (
            (start + member_size, self._position + uncompressed_size)
            if has_sizes
            else None
        )
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._file.seek(start)
        return True


def _format_message(start_line: str, headers: Mapping[str, str], body: bytes) -> bytes:
    fields = (
        f"{name}: {value}".translate(_CONTROL_CHAR_ESCAPES)
        for name, value in headers.items()
        if name.lower() not in _FRAMING_HEADERS
    )
    return (
        "\r\n".join([start_line, *fields, f"Content-Length: {len(body)}"]).encode()
        + _BLANK_LINE
        + body
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, joining folded lines with a space and repeated headers with a comma."""
    fields, name = {}, None
    for line in lines:
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            separator, value = " ", text
        else:
            name, _, value = text.partition(":")
            separator, name = ", ", name.strip().lower()
        fields[name] = separator.join(
            filter(None, (fields.get(name), value.strip(" \t\r\n")))
        )
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers store bodies already decoded; those are returned unchanged."""
    chunks, position = [], 0
    size_pattern = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
    while position < len(body) and (size_match := size_pattern.match(body, position)):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return body
