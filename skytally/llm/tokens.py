"""Tokenize texts and split the token ids into pieces that fit a training context window."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skytally.llm.frames import column, to_utf8_bytes
from skytally.llm.memory import frugal
from skytally.llm.words import decode_words, each_value, split_words

ID_TYPE = np.dtype("<u4")
PIECES_PER_BATCH = 1024
MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 256

_PIECE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("id", "start", "length", "doc_tokens")}
    | {"ids": pa.binary()}
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window_size: int,
    by_words: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into full windows plus any remainder.

    Returns the row's id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Null or empty text produces only ``eos_id``, and duplicate rows are tokenized separately. Other
    columns are ignored, and empty input returns no rows. The tokenizer file is read on the driver
    and broadcast to the executors.

    Set ``by_words`` if the tokenizer drops whitespace and never merges across it. The output is
    the same, but each worker caches token ids per word, which is several times faster.
    """
    encoder = (_WordEncoder if by_words else _Encoder)(
        Path(tokenizer_path).read_bytes()
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded_texts = broadcast_encoder.value.encode(each_value(batch["text"]))
        for doc_id, ids in zip(batch["id"].to_pylist(), encoded_texts):
            ids += eos_bytes
            for offset in range(0, len(ids), window_size * itemsize):
                piece = ids[offset : offset + window_size * itemsize]
                yield doc_id, offset // itemsize, len(piece) // itemsize, len(
                    ids
                ) // itemsize, piece

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_pieces, batches))
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return texts_df.mapInArrow(frugal(tokenize_partition), schema).withColumnRenamed(
        "id", id_col
    )


class _Encoder:
    """Encodes UTF-8 texts as packed token ids. The tokenizer is built lazily on first use."""

    def __init__(self, definition: bytes):
        overrides = {"truncation": None, "padding": None}
        self._definition = json.dumps(json.loads(definition) | overrides)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""
        return (self._ids(text.decode(errors="replace")).tobytes() for text in texts)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_Encoder):
    """Caches the token ids of recent words. When broadcast, the cache persists across tasks."""

    _MARK = " \x01 "

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._memo = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        for _, chunks in groupby(self._encode_portions(texts), itemgetter(0)):
            yield b"".join(ids for _, ids in chunks)

    def _encode_portions(self, texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
        for batch in split_words(texts):
            word_ids = self._look_up(batch.distinct).take(batch.codes)
            encoded_chunks = pc.binary_join(
                pa.ListArray.from_arrays(batch.offsets, word_ids), b""
            )
            yield from zip(batch.owners.tolist(), each_value(encoded_chunks))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = self._memo.schema.empty_table()
        cache_hits = self._memo.filter(pc.is_in(self._memo["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        pending_words = iter(decode_words(cache_misses))
        ids = []
        while batch := list(islice(pending_words, WORDS_PER_CALL)):
            ids += self._encode_words(batch)
        new_entries = pa.table(
            {"word": cache_misses, "ids": pa.array(ids, pa.binary())}
        )
        self._memo = pa.concat_tables([self._memo, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return lookup["ids"].chunk(0).take(pc.index_in(words, lookup["word"].chunk(0)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode separator-delimited words in one tokenizer call, which halves the cost."""
        separator_ids = self._ids(self._MARK)
        ids = self._ids(self._MARK.join([*words, ""]))
        ends = (np.flatnonzero(np.isin(ids, separator_ids)) * ID_TYPE.itemsize).tolist()
        if len(separator_ids) != 1 or len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        starts = [0, *(end + ID_TYPE.itemsize for end in ends)]
        return [packed[start:end] for start, end in zip(starts, ends)]
