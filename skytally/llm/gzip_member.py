"""A seekable reader for a gzip member of any size, caching at most two pages in memory."""

import io
import zlib
from bisect import bisect_right
from operator import attrgetter
from typing import Any, BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
PAGE_BYTES = 1 << 24

TRUNCATED_MESSAGE = "cut gzip member"
CORRUPT_MESSAGE = "corrupt gzip member"


class _InflateCheckpoint(NamedTuple):
    """The decompressed offset, file offset and decompressor state at the start of a page."""

    offset: int
    at: int
    inflater: Any


class GzipMember(io.RawIOBase):
    """The gzip member at ``start``, decompressed to its end or until an error is detected.

    ``damage`` holds the error message, if any. The bytes up to file offset ``end`` decompress to
    ``size`` bytes.
    """

    def __init__(self, source: BinaryIO, start: int):
        self._source = source
        self._position = 0
        self._pages = {}
        self._restarts = [_InflateCheckpoint(0, start, zlib.decompressobj(wbits=31))]
        self.damage: str | None = None
        while not (self.damage or self._restarts[-1].inflater.eof):
            self._check_next_page()
        self.size, self.end, _ = self._restarts[-1]

    def buffered(self) -> BinaryIO:
        """Return a buffered reader. Most members fit in one page and are not decompressed again."""
        return (
            io.BytesIO(self._pages[0])
            if len(self._restarts) == 2
            else io.BufferedReader(self)
        )

    def end_of(self, length: int) -> int:
        """Return the file offset by which the first ``length`` (> 0) bytes are decompressed."""
        page_index = self._page_at(length - 1)
        return self._inflate(page_index, length - self._restarts[page_index].offset)[1]

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self.size:
            return 0
        page_index = self._page_at(self._position)
        if page_index not in self._pages:
            self._pages = dict(
                [self._pages.popitem(), (page_index, self._inflate(page_index)[0])]
            )
        offset_in_page = self._position - self._restarts[page_index].offset
        chunk = memoryview(self._pages[page_index])[
            offset_in_page : offset_in_page + len(buffer)
        ]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def _check_next_page(self) -> None:
        offset, start, inflater = self._restarts[-1]
        file_offset = start
        inflater = inflater.copy()
        page = bytearray()
        self._source.seek(start)
        while max(len(page), file_offset - start) < PAGE_BYTES and not (
            inflater.eof or self.damage
        ):
            chunk = self._source.read(CHUNK_BYTES)
            try:
                page += inflater.decompress(chunk)
            except zlib.error:
                self.damage = CORRUPT_MESSAGE
            else:
                file_offset += len(chunk) - len(inflater.unused_data)
                self.damage = None if chunk else TRUNCATED_MESSAGE
        self._pages = {len(self._restarts) - 1: page}
        self._restarts.append(
            _InflateCheckpoint(offset + len(page), file_offset, inflater)
        )

    def _page_at(self, offset: int) -> int:
        return bisect_right(self._restarts, offset, key=attrgetter("offset")) - 1

    def _inflate(self, page_index: int, limit: int = 0) -> tuple[bytes, int]:
        """Return a decompressed page, or its first ``limit`` bytes, and the ending file offset."""
        checkpoint, next_checkpoint = self._restarts[page_index : page_index + 2]
        inflater = checkpoint.inflater.copy()
        self._source.seek(checkpoint.at)
        content = inflater.decompress(
            self._source.read(next_checkpoint.at - checkpoint.at), limit
        )
        return content, next_checkpoint.at - len(inflater.unconsumed_tail)
