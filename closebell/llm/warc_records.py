"""Encode WARC 1.1 records as gzip members, and read the members that start within a byte range of an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block, after which a new block header is inserted.
_STORED_BLOCK_BYTES = 0xFFFF
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10
_VERSION = re.compile(rb"WARC/\d\.\d")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record whose gzip member spans ``offset`` to ``end`` (exclusive). Keys in ``headers`` are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        level,
        _GZIP_FORMAT,
    )


class WarcReader:
    """Reads records from an open ``.warc.gz`` file through a bounded buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_at = b"", 0

    def records_from(
        self, start: int, stop: int, skip_damaged: bool = False
    ) -> Iterator[WarcRecord]:
        """Yield the records that start in the split from ``start`` to ``stop`` (exclusive).

        Contiguous splits covering a file yield each record exactly once, regardless of split size. Records that a
        later split would reject, because corrupt data follows closely, are yielded by the split that reaches them.
        """
        position = self._next_trusted(start, stop) if start else 0
        while position is not None and position < self._size:
            if position >= stop and self._is_trusted(position):
                return
            record = self.record_at(position)
            if record:
                yield record
                position = record.end
            elif skip_damaged:
                position = self._next_trusted(position + 1, stop)
            else:
                raise CorruptArchiveError(f"no valid record starts at byte {position}")

    def record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``, or return ``None`` if its WARC headers, length or checksum are invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if (
                not chunk
                or (decompressor.eof or len(content) >= 8)
                and not _VERSION.match(content)
            ):
                return None
            position += len(chunk)
        header_bytes, _, body = bytes(content).partition(b"\r\n\r\n")
        lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = headers.get("content-length", "")
        if (
            not re.fullmatch("[0-9]{1,18}", length)
            or "warc-type" not in headers
            or len(body) < int(length)
        ):
            return None
        if body[int(length) :].strip(b"\r\n"):
            return None
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _next_trusted(self, position: int, stop: int) -> int | None:
        """Scan for gzip magic bytes and return the first verified record boundary before ``stop``, if any."""
        stop = min(stop, self._size)
        while position < stop:
            scan_bytes = min(_INFLATE_BYTES, stop - position)
            magic_index = self._read(position, scan_bytes + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index >= 0 and self._is_trusted(position + magic_index):
                return position + magic_index
            position += scan_bytes if magic_index < 0 else magic_index + 1
        return None

    def _is_trusted(self, offset: int) -> bool:
        """Check that consecutive valid records run from ``offset`` to EOF, or for more than one stored block.

        This rejects false boundaries when a payload is itself an archive whose members appear verbatim in the outer
        record. A sequence of such nested members breaks at the end of the payload or at the next deflate block header.
        """
        position = offset
        while position < self._size and position - offset <= _STORED_BLOCK_BYTES:
            record = self.record_at(position)
            if not record:
                return False
            position = record.end
        return True

    def _read(self, position: int, size: int) -> bytes:
        window_end = self._window_at + len(self._window)
        if position < self._window_at or min(position + size, self._size) > window_end:
            self._window, self._window_at = (
                self._file.read_at(_READ_BYTES, position),
                position,
            )
        return self._window[
            position - self._window_at : position - self._window_at + size
        ]
