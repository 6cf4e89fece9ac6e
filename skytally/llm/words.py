"""Split texts of any length into words, processing them in chunks of bounded size."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 1 << 18
GROUP_BYTES = 1 << 22

_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")


class TokenBatch(NamedTuple):
    """Dictionary-encoded words for a batch of text chunks.

    Chunk i belongs to text ``owners[i]`` and has the words ``codes[offsets[i] : offsets[i + 1]]``.
    Codes index into ``distinct``, so expensive work runs once per distinct word. Leading or
    trailing whitespace in a chunk produces an empty word.
    """

    owners: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray

    @property
    def texts(self) -> np.ndarray:
        """The index of the source text for each code."""
        return np.repeat(self.owners, np.diff(self.offsets))


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow array to Python objects."""
    return (value.as_py() for value in values)


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split a text on whitespace into chunks of roughly `PORTION_BYTES`."""
    start = 0
    while match := _WHITESPACE.search(text, start + PORTION_BYTES):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def split_words(texts: Iterable[bytes]) -> Iterator[TokenBatch]:
    """Split UTF-8 texts on ASCII whitespace, in batches of roughly `GROUP_BYTES`."""
    text_indices, chunks, batch_bytes = [], [], 0
    for index, text in enumerate(texts):
        for chunk in chunk_text(text):
            text_indices.append(index)
            chunks.append(chunk)
            batch_bytes += len(chunk)
            if batch_bytes >= GROUP_BYTES:
                yield _tokenize_chunks(text_indices, chunks)
                text_indices, chunks, batch_bytes = [], [], 0
    if chunks:
        yield _tokenize_chunks(text_indices, chunks)


def decode_words(words: pa.StringArray) -> list[str]:
    """Decode words to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        word.decode(errors="replace")
        for word in words.view(pa.binary()).to_numpy(False)
    ]


def _tokenize_chunks(text_indices: list[int], parts: list[bytes]) -> TokenBatch:
    word_lists = pc.ascii_split_whitespace(
        pa.array(parts, pa.binary()).view(pa.string())
    )
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    codes = encoded.indices.to_numpy()
    return TokenBatch(np.array(text_indices), offsets, codes, encoded.dictionary)
