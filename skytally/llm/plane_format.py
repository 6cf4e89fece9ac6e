"""A compressed file format for token ids that supports random access.

Ids are split into fixed-size blocks. Each block is transposed into byte or bit planes, and each
plane is compressed as one Zstandard frame. Frequent tokens have small ids, so the high-order planes
are nearly constant, and planes above the block's largest id are omitted.

    chunks       the planes of each block, least significant first
    chunk index  per block: its offset, the CRC-32 of its ids and the compressed size of each plane
    documents    one Zstandard frame: each document's id, id validity flag and token count
    footer       the index offset, token count, block layout and `MAGIC`

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from skytally.llm.tokens import ID_TYPE

MAGIC = b"IDPLANE1"
ID_BITS = 8 * ID_TYPE.itemsize
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_FOOTER_FORMAT = "<QQIB8s"


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


@dataclass(frozen=True)
class PlaneConfig:
    """Encoding settings: ids per block, bits per plane (8 or 1) and Zstandard compression level."""

    block_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "a plane holds 1 or 8 bits of each id, and a block at least one id"
            )

    @property
    def chunk(self) -> np.dtype:
        """The dtype of a chunk index entry. Omitted planes have size 0."""
        sizes_field = "sizes", "<u4", (ID_BITS // self.plane_bits,)
        return np.dtype([("offset", "<u8"), ("crc32", "<u4"), sizes_field])

    def split(self, ids: np.ndarray) -> list[bytes]:
        """Split a block into planes, up to the most significant nonzero plane."""
        shifts = range(0, int(ids.max()).bit_length(), self.plane_bits)
        low_bytes = ((ids >> shift).astype(np.uint8) for shift in shifts)
        return [
            (np.packbits(x & 1) if self.plane_bits == 1 else x).tobytes()
            for x in low_bytes
        ]

    def join(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        """Reassemble a block of ``count`` ids from its planes. The inverse of `split`."""
        ids = np.zeros(count, ID_TYPE)
        for plane_idx, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(ID_TYPE) << plane_idx * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to a token file, buffering less than one block of ids between calls."""

    def __init__(self, sink: BinaryIO, config: PlaneConfig):
        self.documents: list[tuple[int, bool, int]] = []
        self.n_tokens = 0
        self._sink, self._planes = sink, config
        self._compressor = zstandard.ZstdCompressor(config.level)
        self._chunks: list[tuple] = []
        self._waiting = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document's token ids, encoded as little-endian 32-bit integers."""
        self.documents.append(
            (doc_id or 0, doc_id is not None, len(ids) // ID_TYPE.itemsize)
        )
        self.n_tokens += len(ids) // ID_TYPE.itemsize
        self._waiting += ids
        while len(self._waiting) >= self._planes.block_ids * ID_TYPE.itemsize:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and footer."""
        if self._waiting:
            self._write_block()
        index_offset = self._sink.tell()
        layout = (self._planes.block_ids, self._planes.plane_bits)
        documents = np.array(self.documents, DOCUMENT_DTYPE).tobytes()
        self._sink.write(np.array(self._chunks, self._planes.chunk).tobytes())
        self._sink.write(
            zstandard.ZstdCompressor(write_checksum=True).compress(documents)
        )
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, index_offset, self.n_tokens, *layout, MAGIC)
        )

    def _write_block(self) -> None:
        block = bytes(self._waiting[: self._planes.block_ids * ID_TYPE.itemsize])
        del self._waiting[: len(block)]
        planes = self._planes.split(np.frombuffer(block, ID_TYPE))
        frames = [self._compressor.compress(plane) for plane in planes]
        padding = [0] * (ID_BITS // self._planes.plane_bits - len(frames))
        self._chunks.append(
            (self._sink.tell(), zlib.crc32(block), [*map(len, frames), *padding])
        )
        self._sink.write(b"".join(frames))


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the overlapping blocks."""

    def __init__(self, source: BinaryIO):
        footer_offset = source.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        source.seek(max(footer_offset, 0))
        footer = source.read()
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise CorruptFileError("the file doesn't end like a token file")
        index_offset, self.n_tokens, *layout, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.planes = PlaneConfig(*layout)
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest: tuple[int, np.ndarray | None] = -1, None

        source.seek(index_offset)
        indexes = source.read(footer_offset - index_offset)
        n_blocks = -(-self.n_tokens // layout[0])
        self._chunks = np.frombuffer(indexes, self.planes.chunk, n_blocks)
        self.documents = np.frombuffer(
            self._inflate(indexes[self._chunks.nbytes :]), DOCUMENT_DTYPE
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, clamped to the end of the file."""
        block_size = self.planes.block_ids
        stop = min(stop, self.n_tokens)
        parts = [np.empty(0, ID_TYPE)]
        for offset in range(start - start % block_size, stop, block_size):
            parts.append(
                self._block(offset // block_size)[
                    max(start - offset, 0) : stop - offset
                ]
            )
        return np.concatenate(parts)

    def _block(self, block_idx: int) -> np.ndarray:
        if self._latest[0] != block_idx:
            offset, checksum, sizes = self._chunks[block_idx].tolist()
            self._source.seek(offset)
            compressed = self._source.read(int(sizes.sum()))
            ends = np.cumsum(sizes).tolist()
            frames = [
                compressed[start:end]
                for start, end in zip([0, *ends], ends)
                if start < end
            ]
            count = min(
                self.planes.block_ids, self.n_tokens - block_idx * self.planes.block_ids
            )
            ids = self.planes.join(map(self._inflate, frames), count)
            if zlib.crc32(ids) != checksum:
                raise CorruptFileError(f"block {block_idx} doesn't match its checksum")
            self._latest = block_idx, ids
        return self._latest[1]

    def _inflate(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error
