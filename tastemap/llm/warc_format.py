"""Serialize and parse WARC records (ISO 28500), and decode the HTTP responses they contain."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_AUTO_DETECT_WBITS = 47

# A gzip header with one extra field, "Sz", for the member's compressed and uncompressed sizes. Other readers ignore it.
_SIZED_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00Sz\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8

_HEADER_READ_BYTES = 512
_MAX_HEADER_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 14

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3}).*?\r?\n\r?\n", re.DOTALL)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")


def pack_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, optionally as its own gzip member. Control characters in headers are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    record = b"".join([header_text.encode(), _TERMINATOR, block, _TERMINATOR])
    if not compress:
        return record
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        _PAIR, len(_SIZED_GZIP_HEADER) + len(compressed) + 2 * _PAIR_BYTES, len(record)
    )
    return b"".join(
        [
            _SIZED_GZIP_HEADER,
            sizes,
            compressed,
            struct.pack(_PAIR, zlib.crc32(record), len(record)),
        ]
    )


def decode_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and body of an HTTP response, decoding chunked, gzip and deflate encodings.

    Non-HTTP blocks and bodies that do not match their declared encoding are returned unchanged, because crawlers
    often store the decoded body with the original headers.
    """
    if not (header_match := _HTTP_HEADER_PATTERN.match(block)):
        return None, block
    headers = _parse_fields(header_match[0])
    body = block[header_match.end() :]
    if "chunked" in headers.get("transfer-encoding", "").lower():
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + size, len(body))
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks) if size_match else body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            body = zlib.decompress(body, _AUTO_DETECT_WBITS)
        except zlib.error:
            pass
    return int(header_match[1]), body


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, keyed by lowercase name. Duplicates keep the first value."""
    lines = _LINE_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[:0:-1]
    fields = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


class RecordReader:
    """Iterate over record headers in a plain or gzipped WARC file. Content is read on demand by :meth:`block`."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._size = source.seek(0, 2)
        source.seek(0)
        self._compressed = source.read(2) == _GZIP_MAGIC
        source.seek(0)
        self._plain, self._packed = bytearray(), b""
        self._member = None
        self._member_end = 0
        self._member_left = None
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_headers := self._read_head():
            headers = _parse_fields(raw_headers)
            if (
                not raw_headers.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"Expected a record but found {raw_headers[:40]!r}.")
            self._unread = int(headers["content-length"])
            yield headers
            self._skip(self._unread)

    def block(self) -> bytes:
        """Read the content block of the current record."""
        size, self._unread = self._unread, 0
        while len(self._plain) < size:
            self._require(size - len(self._plain))
        return self._take(size)

    def _read_head(self) -> bytes:
        while True:
            while self._plain.startswith((b"\r", b"\n")):
                del self._plain[0]
            if (end := self._plain.find(_TERMINATOR)) >= 0:
                return self._take(end + len(_TERMINATOR))
            if len(self._plain) > _MAX_HEADER_BYTES:
                raise ValueError("A record's headers do not end.")
            if self._plain:
                self._require(max(_HEADER_READ_BYTES, len(self._plain)))
            elif not self._fill(_HEADER_READ_BYTES):
                return b""

    def _take(self, size: int) -> bytes:
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def _skip(self, size: int) -> None:
        """Skip ``size`` bytes. Seek if the target offset is known; otherwise decompress and discard them."""
        size -= len(self._take(size))
        if not self._compressed:
            if self._source.seek(size, 1) > self._size:
                raise ValueError("The file ends inside a record.")
        elif (
            size
            and self._member_left == size + len(_TERMINATOR)
            and self._member_end <= self._size
        ):
            self._source.seek(self._member_end)
            self._member, self._packed = None, b""
        else:
            while size:
                self._require(min(size, _READ_CHUNK_BYTES))
                size -= len(self._take(size))

    def _require(self, max_bytes: int) -> None:
        if not self._fill(max_bytes):
            raise ValueError("The file ends inside a record.")

    def _fill(self, max_bytes: int) -> bool:
        """Buffer up to ``max_bytes`` more uncompressed bytes. Return False at EOF."""
        chunk = (
            self._inflate(max_bytes)
            if self._compressed
            else self._source.read(min(max_bytes, self._size))
        )
        self._plain += chunk
        return bool(chunk)

    def _inflate(self, max_bytes: int) -> bytes:
        while True:
            if len(self._packed) < _HEADER_READ_BYTES:
                self._packed += self._source.read(_READ_CHUNK_BYTES)
            if not self._packed:
                if self._member:
                    raise ValueError("The file ends inside a gzip member.")
                return b""
            if not self._member:
                self._open_member()
            chunk = self._member.decompress(self._packed, max_bytes)
            self._packed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if self._member_left is not None:
                self._member_left -= len(chunk)
            if self._member.eof:
                self._member = None
            if chunk:
                return chunk

    def _open_member(self) -> None:
        self._member, self._member_left = zlib.decompressobj(_AUTO_DETECT_WBITS), None
        if (
            self._packed.startswith(_SIZED_GZIP_HEADER)
            and len(self._packed) >= len(_SIZED_GZIP_HEADER) + _PAIR_BYTES
        ):
            member_size, self._member_left = struct.unpack_from(
                _PAIR, self._packed, len(_SIZED_GZIP_HEADER)
            )
            self._member_end = self._source.tell() - len(self._packed) + member_size
