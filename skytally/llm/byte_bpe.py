"""Encode texts to token ids, caching the ids of each distinct word if the tokenizer allows it.

A byte-level BPE pre-tokenizes text with a regex before applying merges. Some positions are split
points in any context, such as a space after a letter, so the pieces between them can be encoded
independently and their ids concatenated. A corpus has far fewer distinct pieces than words, and
most are plain words, which need only the BPE merges and can skip the slow regex.
"""

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skytally.llm.tokens import ID_TYPE, MEMO_BYTES
from skytally.llm.words import each_value

GROUP_BYTES = 1 << 22
WORDS_PER_CALL = 128

# Python's memory overhead per cache entry, excluding the bytes of the piece and its ids.
_ENTRY_BYTES = 100

# The vocabulary maps these bytes to Latin-1, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ωА-я]+\z"
# Word separator: this byte appears in no merge, so tokens cannot span it.
_MARK = b"\1"


class TextEncoder:
    """Encode text with any tokenizer, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._definition = json.dumps(config)
        self._by_pieces = _is_plain_byte_bpe(config)
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Encode each text as little-endian 32-bit ids. Invalid UTF-8 is replaced with U+FFFD."""
        if not self._by_pieces:
            return map(self._whole, texts)
        chunks = (
            chunk
            for batch in _batch_text_chunks(texts)
            for chunk in self._encode_group(batch)
        )
        return (
            b"".join(ids for _, ids in group)
            for _, group in groupby(chunks, itemgetter(0))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merges_only(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    def _whole(self, text: bytes) -> bytes:
        return _ids(self._tokenizer, text.decode(errors="replace")).tobytes()

    def _encode_group(
        self, batch: list[tuple[int, bytes]]
    ) -> Iterator[tuple[int, bytes]]:
        text_indices, chunks = zip(*batch)
        text = b"".join(chunks)
        starts = np.cumsum([0, *map(len, chunks)])
        is_boundary = np.append(_find_safe_split_points(text), True)
        is_boundary[starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = pieces.dictionary_encode()
        ids = self._look_up(encoded.dictionary.to_numpy(False).tolist()).take(
            encoded.indices
        )
        ids_by_chunk = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, starts), ids
        )
        return zip(
            text_indices,
            each_value(pc.binary_join(ids_by_chunk, pa.scalar(b"", ids.type))),
        )

    def _look_up(self, pieces: list[bytes]) -> pa.Array:
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = pa.array(
            [piece for piece in pieces if piece not in self._memo], pa.binary()
        )
        is_plain = pc.match_substring_regex(
            uncached.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        words, others = (
            uncached.filter(mask).to_numpy(False)
            for mask in (is_plain, pc.invert(is_plain))
        )
        ids = [*self._encode_words(words), *map(self._whole, others)]
        self._memo.update(zip([*words, *others], ids))
        self._memo_bytes += (
            uncached.nbytes + sum(map(len, ids)) + len(ids) * _ENTRY_BYTES
        )
        return pa.array(list(map(self._memo.get, pieces)), pa.large_binary())

    def _encode_words(self, words: np.ndarray) -> Iterator[bytes]:
        """Encode words in separator-delimited batches to amortize the tokenizer's call overhead."""
        separator_id = self._tokenizer.token_to_id(_BYTE_TO_UNICODE[ord(_MARK)])
        id_size = ID_TYPE.itemsize
        for offset in range(0, len(words), WORDS_PER_CALL):
            joined = _MARK.join(words[offset : offset + WORDS_PER_CALL]) + _MARK
            ids = _ids(
                self._merges_only,
                codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)[0],
            )
            packed, ends = ids.tobytes(), np.flatnonzero(ids == separator_id) * id_size
            starts = [0, *(ends + id_size).tolist()]
            yield from [packed[start:end] for start, end in zip(starts, ends.tolist())]


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the config is a plain byte-level BPE whose tokens cover every input byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    boundary_flags = "lstrip", "rstrip", "single_word"
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and model["vocab"].keys() >= set(_BYTE_TO_UNICODE)
        and sum(_BYTE_TO_UNICODE[ord(_MARK)] in token for token in model["vocab"]) == 1
        and not any(
            set(token["content"]) & set(" \n.,")
            or token["content"].isalpha()
            or any(map(token.get, boundary_flags))
            for token in config["added_tokens"]
        )
    )


def _find_safe_split_points(text: bytes) -> np.ndarray:
    """Return a mask of the bytes that start a pre-tokenizer match regardless of context.

    These are a space or newline after a visible character, a period or comma after a letter,
    and an ASCII letter after a single newline.
    """
    data = np.frombuffer(b"\0\0" + text, np.uint8)
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    is_letter = is_ascii_letter.copy()
    # Lowercase letters from U+00DF to U+00F6, which take two bytes in UTF-8.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] - 0x9F < 24)
    is_visible = data - 0x21 < 0x5E
    is_newline = data == ord("\n")
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-1] - 0xC3 < 0x1D) & (data[1:] >> 6 == 2)
    current = data[2:]
    return (
        is_visible[1:-1] & (is_newline[2:] | (current == ord(" ")))
        | is_letter[1:-1] & ((current == ord(".")) | (current == ord(",")))
        | is_visible[:-2] & is_newline[1:-1] & is_ascii_letter[2:]
    )


def _batch_text_chunks(texts: Iterable[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """Yield batches of ``(text index, chunk)`` pairs, each totaling about `GROUP_BYTES`."""
    batch, batch_bytes = [], 0
    for text_index, text in enumerate(texts):
        for chunk in _parts(text):
            batch.append((text_index, chunk))
            batch_bytes += len(chunk) + 1
            if batch_bytes >= GROUP_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    for offset in range(GROUP_BYTES, len(text), GROUP_BYTES):
        if (
            splits := np.flatnonzero(
                _find_safe_split_points(text[offset : offset + GROUP_BYTES])
            )
        ).size:
            yield text[start : offset + splits[0]]
            start = offset + splits[0]
    yield text[start:]
