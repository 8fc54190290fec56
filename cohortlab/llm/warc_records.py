"""Low-level encoding and parsing of WARC 1.1 records (ISO 28500), uncompressed or in gzip members."""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**26
READ_BYTES = 2**12
SEARCH_BYTES = 2**18
# Gzip header with an "sl" (skip length) extra field that stores the member's compressed and uncompressed sizes.
GZIP_HEADER_FORMAT = "<16sII"
GZIP_HEADER_BYTES = struct.calcsize(GZIP_HEADER_FORMAT)
GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER = re.compile(rb"(?:HTTP/\S+ +(\d{3}))?.*?\r?\n\r?\n", re.DOTALL)


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or does not contain valid WARC records."""


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member with a skip-length field. Control characters in headers are percent-encoded."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, HEADER_TERMINATOR, block, HEADER_TERMINATOR])
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            GZIP_HEADER_FORMAT,
            GZIP_HEADER_PREFIX,
            GZIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name.

    The start line is skipped. If a field is repeated, its last value is kept.
    """
    fields = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def decode_http(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and decoded body of an HTTP message. If a decoding step fails, its input is returned."""
    header_match = _HTTP_HEADER.match(block)
    if header_match is None:
        return None, block
    status = header_match[1] and int(header_match[1])
    body = block[header_match.end() :]
    fields = parse_header_fields(header_match[0].lower())
    try:
        if "chunked" in fields.get("transfer-encoding", ""):
            body = _decode_chunked_body(body)
        decompress = {"gzip": gzip.decompress, "deflate": zlib.decompress}.get(
            fields.get("content-encoding")
        )
        return status, decompress(body) if decompress else body
    except (ValueError, OSError, EOFError, zlib.error):
        return status, body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (
        size := int(
            body[offset : (line_end := body.index(b"\r\n", offset))].partition(b";")[0],
            16,
        )
    ) > 0:
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        offset = line_end + size + 4
    return b"".join(chunks)


class RecordStream:
    """Reads records sequentially from offset ``start``. After each header, the caller must read or skip the block."""

    def __init__(self, file: BinaryIO, size: int, start: int = 0) -> None:
        self._file, self._size = file, size
        self._is_zipped = file.read(2) == GZIP_HEADER_PREFIX[:2]
        file.seek(start)
        self._buffer = bytearray()
        self._inflater = None
        self._member_start, self._n_unpacked = start, 0
        # End offset of the current gzip member and bytes left to decompress, if it has a skip-length field.
        self._member_end, self._still_packed = 0, None

    def heads(self, end: int) -> Iterator[dict[str, str]]:
        """Yield record headers until ``next_offset`` reaches ``end`` or the end of the file."""
        while (offset := self.next_offset()) is None or offset < min(end, self._size):
            yield self.read_head()

    def next_offset(self) -> int | None:
        """Return the next record's offset, the file size at EOF, or None if the record starts inside a gzip member."""
        while not (remaining := self._buffer.lstrip(b"\r\n")):
            self._buffer.clear()
            if not self._fill(1024):
                return self._size
        self._buffer = remaining
        if not self._is_zipped:
            return self._file.tell() - len(remaining)
        return self._member_start if self._n_unpacked == len(remaining) else None

    def find_record(self, start: int, end: int) -> int | None:
        """Seek to the first offset in a range with a valid header. This may be a false positive inside a payload."""
        marker = GZIP_HEADER_PREFIX[:3] if self._is_zipped else b"WARC/"
        for chunk_start in range(start, min(end, self._size), SEARCH_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(SEARCH_BYTES, end - chunk_start) + len(marker) - 1
            )
            for offset in (
                chunk_start + match.start()
                for match in re.finditer(re.escape(marker), chunk)
            ):
                with suppress(CorruptArchiveError):
                    self._restart(offset)
                    if self.read_head():
                        self._restart(offset)
                        return offset
        return None

    def read_head(self) -> dict[str, str] | None:
        """Read the next record's header fields, or return None at EOF."""
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if (
                not b"WARC/".startswith(self._buffer[:5])
                or len(self._buffer) > MAX_HEADER_BYTES
            ):
                raise CorruptArchiveError("a record has no WARC header")
            if (end := self._buffer.find(HEADER_TERMINATOR)) >= 0:
                break
            if not self._fill(max(1024, len(self._buffer))):
                if self._buffer:
                    raise CorruptArchiveError("the file ends inside a header")
                return None
        fields = parse_header_fields(self.read_block(end + len(HEADER_TERMINATOR)))
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("a record has no Content-Length")
        return fields

    def read_block(self, length: int) -> bytes:
        """Read the next ``length`` uncompressed bytes."""
        while len(self._buffer) < length:
            if not self._fill(
                min(length - len(self._buffer) + len(HEADER_TERMINATOR), 2**24)
            ):
                raise CorruptArchiveError("the file ends inside a record")
        block, self._buffer = bytes(self._buffer[:length]), self._buffer[length:]
        return block

    def skip_block(self, length: int) -> None:
        """Skip a block, using a seek if the file is uncompressed or the gzip member has a skip-length field."""
        while length > len(self._buffer):
            length -= len(self._buffer)
            self._buffer.clear()
            if not self._is_zipped:
                return self._jump(self._file.tell() + length)
            if self._still_packed == length + len(HEADER_TERMINATOR):
                return self._jump(self._member_end)
            if not self._fill(min(length, 2**20)):
                raise CorruptArchiveError("the file ends inside a record")
        del self._buffer[:length]

    def _restart(self, offset: int) -> None:
        self._buffer.clear()
        self._jump(offset)

    def _jump(self, offset: int) -> None:
        if offset > self._size:
            raise CorruptArchiveError("the file ends inside a record")
        self._file.seek(offset)
        self._inflater = self._still_packed = None

    def _fill(self, max_bytes: int) -> bool:
        """Append up to ``max_bytes`` to the buffer. Return False at EOF."""
        data = (
            self._inflate(max_bytes) if self._is_zipped else self._file.read(max_bytes)
        )
        self._buffer += data
        return bool(data)

    def _inflate(self, max_bytes: int) -> bytes:
        data = b""
        while not data:
            if self._inflater is None:
                start = self._file.tell()
                compressed = self._file.read(READ_BYTES)
                if not compressed:
                    break
                self._inflater, self._still_packed = zlib.decompressobj(wbits=31), None
                self._member_start, self._n_unpacked = start, 0
                if (
                    len(compressed) >= GZIP_HEADER_BYTES
                    and compressed[3] & 4
                    and compressed[10:16] == GZIP_HEADER_PREFIX[10:]
                ):
                    _, member_size, self._still_packed = struct.unpack_from(
                        GZIP_HEADER_FORMAT, compressed
                    )
                    self._member_end = start + max(member_size, GZIP_HEADER_BYTES)
            else:
                compressed = self._inflater.unconsumed_tail or self._file.read(
                    max(READ_BYTES, max_bytes // 4)
                )
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._n_unpacked += len(data)
            if self._still_packed is not None:
                self._still_packed -= len(data)
            if self._inflater.eof:
                self._jump(self._file.tell() - len(self._inflater.unused_data))
            elif not compressed and not data:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return data
