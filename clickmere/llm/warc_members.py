"""Find the records that start within a byte range of a WARC file (one gzip member per record).

The gzip magic bytes can occur by chance, so a candidate must decompress to a WARC record with the
declared content length. False positives remain possible when a payload is itself an archive,
because deflate stores such bytes verbatim, including the nested members. A stored block holds at
most 65,535 bytes, so only top-level records form a contiguous run that is longer or reaches EOF.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
WARC_MAGIC = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

MAX_STORED_BYTES = 65_535
READ_BYTES = 16_384


@dataclass(frozen=True)
class Member:
    """A WARC record and its byte range in the file. Header names are lowercased."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers after the start line. Duplicate names keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


class MemberScanner:
    """Reads a seekable archive of ``size`` bytes, holding one record in memory at a time."""

    def __init__(self, stream: BinaryIO, size: int):
        self.stream, self.size = stream, size

    def members(self, start: int, stop: int, skip_damaged: bool) -> Iterator[Member]:
        """Yield the records that start in the range, consistent with a full-file scan.

        Corruption is detected by the split that owns the preceding record, and raises
        ``ValueError`` unless ``skip_damaged`` is set.
        """
        offset = self._sure_start(start, stop)
        while offset < self.size:
            member = self._member_at(offset)
            if member is None and not skip_damaged:
                raise ValueError(
                    f"No whole WARC record in a gzip member starts at byte {offset}."
                )
            member = member or self._next_member(offset, stop)
            if member is None or member.start >= stop:
                return
            if member.start >= start:
                yield member
            offset = member.stop

    def _sure_start(self, start: int, stop: int) -> int:
        """Find a verified record boundary from which a scan covers every record in the range."""
        search_start = start
        while search_start > 0:
            candidate = self._next_member(search_start, stop)
            if candidate is None:
                return self.size
            if self._leads_a_chain(candidate):
                return candidate.start
            search_start -= start - search_start + 2 * MAX_STORED_BYTES
        return 0

    def _leads_a_chain(self, first: Member) -> bool:
        member = first
        while (
            member
            and member.stop < self.size
            and member.stop - first.start <= MAX_STORED_BYTES
        ):
            member = self._member_at(member.stop)
        return member is not None

    def _next_member(self, start: int, stop: int) -> Member | None:
        for offset in range(start, stop, READ_BYTES):
            self.stream.seek(offset)
            chunk = self.stream.read(
                min(READ_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, chunk):
                if member := self._member_at(offset + match.start()):
                    return member
        return None

    def _member_at(self, start: int) -> Member | None:
        self.stream.seek(start)
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        record = bytearray()
        while not decompressor.eof:
            chunk = self.stream.read(READ_BYTES)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not WARC_MAGIC.startswith(record[: len(WARC_MAGIC)]):
                return None

        raw_headers, _, body = bytes(record).partition(BLANK_LINE)
        headers = parse_headers(raw_headers)
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or int(length) > len(body)
            or body[int(length) :].strip()
        ):
            return None
        stop = self.stream.tell() - len(decompressor.unused_data)
        return Member(start, stop, headers, body[: int(length)])
