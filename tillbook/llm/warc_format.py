"""Serialise, locate and parse WARC records in files with one gzip member per record."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 31
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
# Deflate copies at most this many bytes verbatim before it must write a block header.
_MAX_STORED_BLOCK_BYTES = 65535
_READ_AHEAD, _STEP = 2**20, 2**14


class CorruptArchiveError(ValueError):
    """Raised when a WARC file contains bytes that are not part of a valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with lower-cased field names and the byte range of its gzip member."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + BLANK_LINE + block + BLANK_LINE, level, _GZIP_WINDOW)


class WarcReader:
    """Reads any byte range (split) of a compressed WARC file independently."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name
        self._buffer, self._buffered_from = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, stop)``, even if they end past ``stop``.

        Splits that partition the file therefore yield each record exactly once. Corruption always
        raises in at least one split, because each also verifies that the next split will recognise
        its first record.
        """
        stop = min(stop, self._size)
        offset = (
            next(filter(self._starts_record, self._magic(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if offset < stop or not self._starts_record(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._buffered_from
        if pos < 0 or pos + min(length, self._size - offset) > len(self._buffer):
            self._file.seek(offset)
            self._buffer, self._buffered_from, pos = (
                self._file.read(_READ_AHEAD),
                offset,
                0,
            )
        return self._buffer[pos : pos + length]

    def _magic(self, start: int, stop: int) -> Iterator[int]:
        """Yield each offset in the range where the gzip magic bytes occur."""
        for offset in range(start, stop, _STEP):
            chunk = self._read(offset, min(_STEP, stop - offset) + len(GZIP_MAGIC) - 1)
            pos = -1
            while (pos := chunk.find(GZIP_MAGIC, pos + 1)) >= 0:
                yield offset + pos

    def _starts_record(self, offset: int) -> bool:
        """Check whether ``offset`` is a true record boundary.

        A payload may itself be an archive whose members deflate stores verbatim. To rule out these
        false positives, valid records must continue past the maximum stored block size or to EOF.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the gzip member at ``offset`` if it has a valid checksum and exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        end = offset
        fields, block_slice = None, None
        try:
            while not decompressor.eof and (chunk := self._read(end, _STEP)):
                content += decompressor.decompress(chunk)
                end += len(chunk) - len(decompressor.unused_data)
                if len(content) >= len(_VERSIONS[0]) and not content.startswith(
                    _VERSIONS
                ):
                    return None
                if block_slice is None and BLANK_LINE in content:
                    fields, block_slice = _parse_header(content)
                if block_slice and len(content) > block_slice.stop + len(BLANK_LINE):
                    return None
        except (zlib.error, ValueError, KeyError):
            return None
        if not (
            decompressor.eof
            and block_slice
            and content[block_slice.stop :] == BLANK_LINE
        ):
            return None
        return WarcRecord(offset, end, fields, bytes(content[block_slice]))


def _parse_header(content: bytearray) -> tuple[dict[str, str], slice]:
    """Parse the header at the start of ``content``; return its fields and the block's slice."""
    header_end = content.index(BLANK_LINE)
    unfolded = content[:header_end].replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    lines = (
        line.split(":", 1)
        for line in unfolded.decode("utf-8", "replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, value in lines}
    block_start = header_end + len(BLANK_LINE)
    return fields, slice(block_start, block_start + int(fields["content-length"]))
