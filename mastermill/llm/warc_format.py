"""Serialize WARC 1.1 records as gzip members and locate them from any file offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
MAX_STORED_BLOCK_BYTES = 65_535
READ_BYTES = 1 << 20
STEP_BYTES = 8 << 10

_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lower-case name, and the content block."""

    fields: dict[str, str]
    block: bytes


def gzip_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, gzip_level, GZIP_WINDOW
    )


class Archive:
    """Buffered random-access reader for the gzip members of a WARC file."""

    def __init__(self, source: pa.NativeFile, name: str) -> None:
        self._source = source
        self._name = name
        self._size = source.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, Record]]:
        """Yield ``(offset, record)`` for each record whose gzip member starts in ``start:stop``.

        The last member is read in full, even past ``stop``. Raises ``ValueError`` on corruption,
        including corruption just past ``stop``, which the next range would silently skip.
        """
        stop = min(stop, self._size)
        offset = self._first_member(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop and (member := self._member(offset)):
            records, end = member
            yield from ((offset, record) for record in records)
            offset = end
        if not self._is_boundary(offset):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _first_member(self, start: int, stop: int) -> int | None:
        for offset in range(start, stop, STEP_BYTES):
            chunk = self._read(
                offset, min(STEP_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, chunk):
                if self._is_boundary(offset + match.start()):
                    return offset + match.start()
        return None

    def _is_boundary(self, offset: int) -> bool:
        """Check whether valid members run contiguously from ``offset`` for 64 KiB or until EOF.

        One valid member is not enough: a payload may itself be an archive, which deflate stores
        verbatim. Stored blocks are under 64 KiB, so the next block header interrupts such a run.
        """
        min_end = min(offset + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < min_end and (member := self._member(offset)):
            offset = member[1]
        return offset >= min_end

    def _member(self, offset: int) -> tuple[list[Record], int] | None:
        """Return a member's records and end offset, or None on an invalid header or checksum."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, STEP_BYTES)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
        records = _parse(bytes(content))
        return (
            None
            if records is None
            else (records, offset - len(decompressor.unused_data))
        )

    def _read(self, offset: int, size: int) -> bytes:
        stop = min(offset + size, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._source.read_at(READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _parse(content: bytes) -> list[Record] | None:
    """Parse ``content`` into WARC records, or return None if it is empty or malformed."""
    records, offset = [], 0
    while offset < len(content):
        version = _VERSION.match(content, offset)
        header_end = content.find(_BLANK_LINE, offset)
        if not version or header_end < 0:
            return None
        header = _HEADER_FOLD.sub(
            " ", content[version.end() : header_end].decode(errors="replace")
        )
        lines = (line.partition(":") for line in header.split("\r\n"))
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        if not fields.get("content-length", "").isdecimal():
            return None
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, block_end):
            return None
        records.append(Record(fields, content[block_start:block_end]))
        offset = block_end + len(_BLANK_LINE)
    return records or None
