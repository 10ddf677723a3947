"""Random access to a file, or to one of its gzip members, with bounded memory usage."""

import zlib
from collections import deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa

MAGIC = b"\x1f\x8b\x08"

# Deflate's maximum compression ratio is about 1000:1, so one step decompresses to at most about 8 MB.
STEP_BYTES = 2**13

_BUFFER_BYTES = 2**20

# Decompressed data beyond this limit is not cached and is decompressed again on read.
_MAX_RETAINED_BYTES = 2**22

# Maximum number of seek points for resuming decompression, one per recently read buffer.
_MAX_SEEK_POINTS = 300


class BufferedFile:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: "pa.NativeFile | GzipMember"):
        self.file, self.size = file, file.size()
        self.start, self.buffer = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        """Read `count` bytes starting at `offset`, or fewer at the end of the file."""
        count = min(count, self.size - offset)
        if not self.start <= offset <= self.start + len(self.buffer) - count:
            self.start = offset
            self.buffer = self.file.read_at(
                min(max(count, _BUFFER_BYTES), self.size - offset), offset
            )
        return self.buffer[offset - self.start : offset - self.start + count]


class _SeekPoint(NamedTuple):
    """A decompressed offset, the matching file offset, and the decompressor state at that position."""

    inflated: int
    stored: int
    inflater: Any


class GzipMember:
    """The content of the gzip member at `offset`, up to any truncation or corruption.

    An intact member occupies `length` bytes of the file. Otherwise, `damage` says why decompression stopped early.
    """

    def __init__(self, source: BufferedFile, offset: int):
        self.source = source
        self.first = _SeekPoint(0, offset, zlib.decompressobj(wbits=31))
        self.marks = deque([self.first], _MAX_SEEK_POINTS)
        cached_chunks, end = [], self.first
        for chunk, end in self._pieces(self.first):
            if end.inflated <= _MAX_RETAINED_BYTES:
                cached_chunks.append(chunk)
        self.held = b"".join(cached_chunks)
        self.inflated = end.inflated
        self.length = end.stored - offset
        error_kind = "truncated" if end.stored == source.size else "corrupt"
        self.damage = None if end.inflater.eof else f"{error_kind} gzip member"

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self.inflated

    def read_at(self, count: int, offset: int) -> bytes:
        """Read `count` bytes of decompressed data starting at `offset`."""
        if offset + count <= len(self.held):
            return self.held[offset : offset + count]
        chunks = []
        for chunk, seek_point in self._pieces(self._mark_before(offset)):
            if seek_point.inflated >= self.marks[-1].inflated + _BUFFER_BYTES:
                self.marks.append(seek_point)
            start = seek_point.inflated - len(chunk)
            chunks.append(chunk[max(offset - start, 0) : offset + count - start])
            if seek_point.inflated >= offset + count:
                break
        return b"".join(chunks)

    def stored_after(self, offset: int) -> int:
        """Return the file offset that must be reached to produce the decompressed byte at `offset`."""
        resume_point = self._mark_before(offset)
        for _, point in self._pieces(resume_point):
            if point.inflated > offset:
                break
            resume_point = point
        return next(
            point.stored
            for _, point in self._pieces(resume_point, step=1)
            if point.inflated > offset
        )

    def _mark_before(self, offset: int) -> _SeekPoint:
        return next(
            (point for point in reversed(self.marks) if point.inflated <= offset),
            self.first,
        )

    def _pieces(
        self, point: _SeekPoint, step: int = STEP_BYTES
    ) -> Iterator[tuple[bytes, _SeekPoint]]:
        """Yield each decompressed chunk and the seek point after it. On error, halve `step` to locate the bad byte."""
        while (
            step
            and not point.inflater.eof
            and (compressed := self.source.read(point.stored, step))
        ):
            inflater = point.inflater.copy()
            try:
                chunk = inflater.decompress(compressed)
            except zlib.error:
                step //= 2
                continue
            point = _SeekPoint(
                point.inflated + len(chunk),
                point.stored + len(compressed) - len(inflater.unused_data),
                inflater,
            )
            yield chunk, point
