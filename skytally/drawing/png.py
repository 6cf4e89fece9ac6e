"""Encode and decode 8-bit RGBA images as PNG."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def encode(image: np.ndarray, memory_level: int = zlib.DEF_MEM_LEVEL) -> bytes:
    """Encode a height x width x 4 byte array as PNG, using the given zlib ``memory_level``."""
    height, width, _ = image.shape
    unfiltered_rows = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    compressor = zlib.compressobj(3, memLevel=memory_level)
    return (
        _SIGNATURE
        + _encode_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))
        + _encode_chunk(
            b"IDAT", compressor.compress(unfiltered_rows) + compressor.flush()
        )
        + _encode_chunk(b"IEND", b"")
    )


def decode(content: bytes) -> np.ndarray:
    """Decode a PNG produced by `encode` into an RGBA array."""
    width, height = struct.unpack_from(">II", content, content.index(b"IHDR") + 4)
    rows = zlib.decompress(
        content[content.index(b"IDAT") + 4 :], bufsize=height * (1 + 4 * width)
    )
    return (
        np.frombuffer(rows, np.uint8)
        .reshape(height, -1)[:, 1:]
        .reshape(height, width, 4)
    )


def _encode_chunk(tag: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
    )
