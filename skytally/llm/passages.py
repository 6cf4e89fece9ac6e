"""Exact substring deduplication of a corpus using a sharded suffix array.

A window is a substring of the minimum length, and its anchor (minimizer) is the smallest hash of
its fixed-size substrings. Identical windows have the same anchor, so the index can be partitioned
by anchor without missing a match:

1. Split texts into overlapping pieces, each a run of windows that share an anchor. A piece whose
   anchor occurs only once in the corpus cannot contain a duplicate.
2. Deduplicate the remaining pieces, weight them by copy count, and group them by anchor into
   blocks. If an anchor has too many distinct pieces, split them again using longer substrings.
3. Build each block's Burrows-Wheeler transform in a task and compute longest common prefixes (LCP)
   up to the minimum length. A window is a duplicate if the suffixes that start with it have a
   total weight greater than one.

Word-level duplicates are found the same way, after replacing each word with a fixed-width hash.
Byte-level and word-level pieces go through the same shuffles but never share a block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_digest

from skytally.llm import bwt
from skytally.llm.frames import column, row_key, settled, to_utf8_bytes
from skytally.llm.words import each_value, chunk_text
from skytally.operators.groups import (
    find_hot_keys,
    materialize_with_size,
    get_shuffle_partitions,
    spread,
)
from skytally.sources.blobs import expand_rows
from skytally.storage.scratch import scratch_scope, create_scratch_table_path

MAX_LENGTH = 1 << 15
WINDOWS_PER_BATCH = 1 << 15
PIECES_AT_ONCE = 1 << 14
PIECE_WINDOWS = 1 << 10
NARROWING = 8
WORD_HASH_BYTES = 3
IN_BYTES, IN_WORDS = range(2)

_POSITION_MASK = np.uint32(MAX_LENGTH + WINDOWS_PER_BATCH - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _SearchConfig(NamedTuple):
    """A search over ``length``-byte windows of ``read(text)`` with ``choices`` possible anchors."""

    length: int
    choices: int
    read: Callable[[bytes], bytes] = bytes


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 19,
    report_words: int | None = None,
) -> DataFrame:
    """Return each row's ID, ``n_bytes``, removed duplicate ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere
    in the input, including in the same text. All occurrences are removed, so duplicate rows all
    lose their text. Spans are maximal ``start``, ``end`` ranges of UTF-8 bytes. They may split a
    character, so ``kept`` is binary. Null text is treated as empty, and IDs may be null or
    duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    ``block_bytes`` limits memory per task and does not affect the result.

    A passage of many short words can fall below ``min_length``. Set ``report_words`` to report
    these too: it adds ``n_repeated_words``, the number of input words covered by a repeated n-gram
    of that many words, ignoring differences in ASCII whitespace. This removes no text. Words are
    compared by 24-bit hashes, so two distinct words collide with probability 1 in 16 million.
    """
    row_id = column(id_col).cast("long").alias("id")
    cleaned_df = _deduplicate_passages(
        docs, row_id, min_length, id_col, text_col, block_bytes, report_words
    )
    return cleaned_df.withColumnRenamed("id", id_col)


def without_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return all rows and columns, with the text deduplicated as in `remove_repeated_passages`.

    Null text becomes an empty string, and partial UTF-8 characters are replaced with U+FFFD.
    """
    cleaned_df = _deduplicate_passages(
        docs, F.struct("*").alias("row"), min_length, id_col, text_col, block_bytes
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    columns = {name: F.col("row")[name] for name in docs.columns} | {text_col: text}
    return cleaned_df.select([value.alias(name) for name, value in columns.items()])


def _deduplicate_passages(
    docs: DataFrame,
    passthrough_col: Column,
    min_length: int,
    id_col: str,
    text_col: str,
    block_bytes: int,
    report_words: int | None = None,
) -> DataFrame:
    if (
        not 1 <= min_length <= MAX_LENGTH
        or not 1 <= block_bytes <= bwt.MAX_SYMBOLS // 2
    ):
        raise ValueError("the minimum length or the block size is out of range")
    if (
        report_words is not None
        and not 1 <= report_words <= MAX_LENGTH // WORD_HASH_BYTES
    ):
        raise ValueError("the number of words to report is out of range")
    keyed_df = docs.select(
        passthrough_col,
        row_key(column(id_col), to_utf8_bytes(text_col)).alias("key"),
        to_utf8_bytes(text_col).alias("text"),
    )
    searches = {IN_BYTES: _SearchConfig(min_length, max(1, min_length * 3 // 4))}
    min_bytes = min_length
    agg_exprs = [_collect_ranges(IN_BYTES, min_length).alias("ranges")]
    if report_words:
        length = report_words * WORD_HASH_BYTES
        searches[IN_WORDS] = _SearchConfig(length, length * 3 // 4, _hash_words)
        min_bytes = min(min_length, 2 * report_words - 1)
        n_words = _count_covered_positions(
            _collect_ranges(IN_WORDS, report_words, WORD_HASH_BYTES)
        )
        agg_exprs.append(n_words.alias("n_repeated_words"))
    texts_df = keyed_df.filter(F.length("text") >= min_bytes).selectExpr(
        "key", "text", "1L AS copies"
    )
    runs_df = _find_repeated_windows(texts_df, searches, block_bytes)
    annotated_df = keyed_df.join(
        settled(runs_df.groupBy("key").agg(*agg_exprs)), "key", "left"
    )
    cleaned_df = expand_rows(
        annotated_df.fillna(0, "n_repeated_words") if report_words else annotated_df,
        _remove_ranges,
        ["text", "ranges"],
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        drop=["key", "text", "ranges"],
    )
    return cleaned_df.withColumnRenamed("id", id_col)


def _collect_ranges(kind: int, length: int, unit: int = 1) -> Column:
    """Collect the ranges covered by runs of one kind.

    The ranges and ``length`` are measured in units of ``unit`` bytes.
    """
    first = F.expr(f"(first + {unit - 1}) div {unit}")
    last = F.expr(f"last div {unit}")
    condition = (F.col("kind") == kind) & (first <= last)
    return F.collect_set(F.when(condition, F.array(first, last + length)))


def _count_covered_positions(ranges: Column) -> Column:
    """Count the distinct positions covered by the ranges. No range may contain another."""

    def add_span(acc: Column, span: Column) -> Column:
        increment = span[1] - F.greatest(span[0], acc["end"])
        return F.struct((acc["n"] + increment).alias("n"), span[1].alias("end"))

    return F.aggregate(
        F.sort_array(ranges), F.expr("named_struct('n', 0L, 'end', 0L)"), add_span
    )["n"]


def _hash_words(text: bytes) -> bytes:
    hashes = b"".join(
        b"".join(map(xxh32_digest, chunk.split())) for chunk in chunk_text(text)
    )
    return np.frombuffer(hashes, np.uint8).reshape(-1, 4)[:, :WORD_HASH_BYTES].tobytes()


def _find_repeated_windows(
    texts_df: DataFrame, searches: dict[int, _SearchConfig], block_bytes: int
) -> DataFrame:
    """Return runs (``first`` to ``last``) of duplicate window offsets per ``key`` and ``kind``.

    Each window selects its anchor from ``choices`` substrings. Pieces of oversized anchors are
    split recursively with fewer choices. The recursion terminates because with one choice the
    anchor is the hash of the whole window.
    """
    candidates_df = _find_candidate_pieces(texts_df, searches)
    distinct_df = settled(_get_distinct_pieces(candidates_df, texts_df, searches))
    refined_searches = {
        kind: _SearchConfig(search.length, max(1, search.choices // NARROWING))
        for kind, search in searches.items()
        if search.choices > 1
    }
    regular_df, oversized_df = _split_oversized_anchors(
        distinct_df, list(refined_searches), block_bytes
    )

    blocks_df = spread(regular_df, "anchor").sortWithinPartitions("kind", "anchor")
    runs_df = blocks_df.select("kind", "anchor", "digest", "text", "copies").mapInArrow(
        partial(_search_blocks, searches=searches, block_bytes=block_bytes),
        "digest binary, first long, last long",
    )
    if oversized_df is not None:
        oversized_df = oversized_df.selectExpr(
            "digest AS key", "kind", "text", "copies"
        )
        refined_df = _find_repeated_windows(oversized_df, refined_searches, block_bytes)
        runs_df = runs_df.unionByName(
            _merge_runs(refined_df).withColumnRenamed("key", "digest")
        )
    salted_runs_df = (
        candidates_df.filter("leads").select("digest", "slice").join(runs_df, "digest")
    )
    matched_df = candidates_df.join(salted_runs_df, ["digest", "slice"])
    return matched_df.selectExpr(
        "key", "kind", "start + first AS first", "start + last AS last"
    )


def _find_candidate_pieces(
    texts_df: DataFrame, searches: dict[int, _SearchConfig]
) -> DataFrame:
    """Return the pieces that may contain duplicate windows.

    One row per ``digest`` holds the total ``copies``, and the others hold null. Skewed anchors are
    salted with ``slice`` values starting at 1, and all others use 0. ``leads`` marks one
    representative row per digest in each slice.
    """
    table_path = create_scratch_table_path(texts_df.sparkSession, "shared-pieces")
    pieces_df = texts_df.mapInArrow(
        partial(_split_texts_by_kind, searches=searches),
        "key binary, copies long, start int, size int, anchor long, hits int, digest binary,"
        " kind int",
    )
    with scratch_scope():
        pieces_df = settled(pieces_df)
        is_hot = find_hot_keys(pieces_df, ["anchor"])
        salt = F.pmod(F.xxhash64("key"), F.lit(get_shuffle_partitions(pieces_df))) + 1
        salted_df = pieces_df.withColumn(
            "slice", F.lit(0) if is_hot is None else is_hot.cast("int") * salt
        )
        hits = F.sum(F.col("hits") * F.col("copies")).over(
            Window.partitionBy("anchor", "slice")
        )
        # Keep all salted rows, since a per-slice count misses occurrences in other slices.
        candidates_df = (
            salted_df.withColumn("hits", hits)
            .filter("hits > 1 OR slice > 0")
            .drop("hits")
        )
        # Append the kind to the digest, since raw text and word hashes can have identical bytes.
        candidates_df = candidates_df.withColumn(
            "digest", F.concat("digest", to_utf8_bytes("kind"))
        )
        candidates_df = _sum_copies_on_first_piece(
            candidates_df, "anchor", "slice", "digest"
        )
        candidates_df = candidates_df.withColumn("leads", F.col("copies").isNotNull())
        if is_hot is not None:
            candidates_df = _sum_copies_on_first_piece(
                candidates_df, "digest", F.when(~F.col("leads"), F.col("slice"))
            )
        return settled(candidates_df, table_path)


def _sum_copies_on_first_piece(
    pieces_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Store each group's total ``copies`` on its first piece and set the others to null."""
    window_spec = Window.partitionBy(*group_cols).orderBy("key", "start")
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(window_spec) == 1
    return pieces_df.withColumn(
        "copies", F.when(is_first, F.sum("copies").over(full_window))
    )


def _split_oversized_anchors(
    pieces_df: DataFrame, kinds: list[int], block_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split pieces into (regular, oversized) by whether their anchor's total size exceeds a block.

    Only the given ``kinds`` are checked. The second result is None if no anchor is oversized.
    """
    if not kinds:
        return pieces_df, None
    keys = ["kind", "anchor"]
    sizes_df = (
        pieces_df.filter(F.col("kind").isin(kinds))
        .groupBy(keys)
        .agg(F.expr("sum(size + 1) AS n"))
    )
    oversized = materialize_with_size(
        sizes_df.filter(F.col("n") > block_bytes).select(keys)
    )
    if not oversized.n_rows:
        return pieces_df, None
    anchors_df = oversized.as_lookup()
    return pieces_df.join(anchors_df, keys, "left_anti"), pieces_df.join(
        anchors_df, keys, "left_semi"
    )


def _merge_runs(runs_df: DataFrame) -> DataFrame:
    """Merge adjacent runs within each piece to limit fan-out when joining to its copies."""
    window_spec = Window.partitionBy("key").orderBy("first")
    flagged_df = runs_df.withColumn(
        "apart", F.col("first") > F.lag("last").over(window_spec) + 1
    )
    grouped = flagged_df.withColumn(
        "run", F.count_if("apart").over(window_spec)
    ).groupBy("key", "run")
    return grouped.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "run"
    )


def _get_distinct_pieces(
    candidates_df: DataFrame, texts_df: DataFrame, searches: dict[int, _SearchConfig]
) -> DataFrame:
    """Return each distinct piece with its ``text`` and total ``copies``."""
    piece_struct = F.struct("kind", "start", "size", "anchor", "digest", "copies")
    distinct_df = candidates_df.filter("copies IS NOT NULL")
    pieces_by_key_df = distinct_df.groupBy("key").agg(
        F.collect_list(piece_struct).alias("pieces")
    )

    def extract_pieces(text: bytes, pieces: list[dict]) -> Iterator[tuple]:
        sorted_pieces = sorted(tuple(piece.values()) for piece in pieces)
        for kind, kind_group in groupby(sorted_pieces, itemgetter(0)):
            encoded_text = searches[kind].read(text)
            for _, start, size, *metadata in kind_group:
                yield kind, encoded_text[start : start + size], size, *metadata

    return expand_rows(
        texts_df.select("key", "text")
        .dropDuplicates(["key"])
        .join(pieces_by_key_df, "key"),
        extract_pieces,
        ["text", "pieces"],
        "kind int, text binary, size int, anchor long, digest binary, copies long",
        drop=["key", "text", "pieces"],
    )


def _split_texts_by_kind(
    batches: Iterator[pa.RecordBatch], searches: dict[int, _SearchConfig]
) -> Iterator[pa.RecordBatch]:
    """Split each text once per search, or only for the matching search if it has a ``kind``."""
    for batch in batches:
        for kind, search in searches.items():
            has_kind = "kind" in batch.schema.names
            texts = (
                batch.filter(batch["kind"].to_numpy() == kind) if has_kind else batch
            )
            for pieces in _split_texts([texts], *search):
                kinds = pa.array(np.full(len(pieces), kind, np.int32))
                yield pa.record_batch(
                    [*pieces.columns, kinds], [*pieces.schema.names, "kind"]
                )


def _split_texts(
    batches: Iterable[pa.RecordBatch],
    length: int,
    choices: int,
    encode: Callable[[bytes], bytes] = bytes,
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, each with a start, size, anchor, anchor hit count and digest."""

    def build_batch(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_idx, start, size, anchor, hits, digest = map(np.concatenate, zip(*buffer))
        source_cols = {name: batch[name].take(row_idx) for name in ("key", "copies")}
        position_cols = {"start": start.astype(np.int32), "size": size.astype(np.int32)}
        digests = pa.array(digest, pa.binary())
        return pa.record_batch(
            source_cols
            | position_cols
            | {"anchor": anchor, "hits": hits.astype(np.int32), "digest": digests}
        )

    for batch in batches:
        buffer, n_buffered = [], 0
        for parts in _batch_text_chunks(map(encode, each_value(batch["text"])), length):
            rows, offsets, texts = zip(*parts)
            part_idx, start, *metadata = _split_into_pieces(texts, length, choices)
            buffer.append(
                (np.take(rows, part_idx), np.take(offsets, part_idx) + start, *metadata)
            )
            n_buffered += len(part_idx)
            if n_buffered >= PIECES_AT_ONCE:
                yield build_batch(batch, buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield build_batch(batch, buffer)


def _batch_text_chunks(
    texts: Iterable[bytes], length: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield batches of (row index, offset, bytes), chunking long texts and grouping short ones."""
    parts, size = [], 0
    for row_idx, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, WINDOWS_PER_BATCH):
            part = text[offset : offset + WINDOWS_PER_BATCH + length - 1]
            if parts and size + len(part) > WINDOWS_PER_BATCH:
                yield parts
                parts, size = [], 0
            parts.append((row_idx, offset, part))
            size += len(part)
    if parts:
        yield parts


def _split_into_pieces(
    parts: Sequence[bytes], length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Compute each piece's part index, start, size, anchor, hits and digest in a single pass."""
    data = b"".join(parts)
    sizes = np.array([len(part) for part in parts])
    part_ends = np.cumsum(sizes)
    part_starts = part_ends - sizes
    hashes = _hash_substrings(data, length - choices + 1)
    # Rank by high hash bits and break ties by position, so identical windows get the same anchor.
    ranks = (hashes >> 32).astype(np.uint32) & ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint32)
    min_ranks = _sliding_window_reduce(ranks, choices, np.minimum)
    changes = min_ranks[1:] != min_ranks[:-1]
    changes[part_starts[1:] - 1] = True
    starts = _find_run_starts(changes)
    part_idx = np.searchsorted(part_ends, starts, side="right")
    in_bounds = starts + length <= part_ends[part_idx]
    starts = starts[in_bounds]
    part_idx = part_idx[in_bounds]
    anchors = hashes[min_ranks[starts] & _POSITION_MASK].view(np.int64)

    # Periodic text repeats the same anchor at every step, so merge those runs into one piece.
    group_keys = np.stack(
        [anchors, part_idx, (starts - part_starts[part_idx]) // PIECE_WINDOWS]
    )
    first_idx = _find_run_starts((group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0))
    hits = np.diff(first_idx, append=len(starts))
    starts = starts[first_idx]
    part_idx = part_idx[first_idx]
    stops = np.minimum(
        np.append(starts[1:], len(data)) + length - 1, part_ends[part_idx]
    )
    bounds = zip(starts.tolist(), stops.tolist())
    digests = np.array(
        [xxh3_128_digest(data[start:stop]) for start, stop in bounds], object
    )
    return (
        part_idx,
        starts - part_starts[part_idx],
        stops - starts,
        anchors[first_idx],
        hits,
        digests,
    )


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes, reading up to eight bytes as one integer."""
    width = min(8, 2 ** (size.bit_length() - 1))
    values = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    return (
        _sliding_window_reduce(values, size, _hash_pair, covered=width)
        * _HASH_MULTIPLIER
    )


def _sliding_window_reduce(
    values: np.ndarray, size: int, combine, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``size`` positions by doubling. The halves may overlap."""
    while covered < size:
        step = min(covered, size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _find_run_starts(changes: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], changes]).nonzero()[0]


def _search_blocks(
    batches: Iterator[pa.RecordBatch],
    searches: dict[int, _SearchConfig],
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Group pieces into blocks without splitting an anchor, and search each for duplicates.

    The input must be sorted by kind and anchor.
    """
    pieces = (piece for batch in batches for piece in zip(*batch.to_pydict().values()))
    for kind, kind_group in groupby(pieces, itemgetter(0)):
        block, size, length = [], 0, searches[kind].length
        for _, anchor_group in groupby(kind_group, itemgetter(1)):
            for _, _, digest, text, copies in anchor_group:
                block.append((digest, text, copies))
                size += len(text) + 1
            if size >= block_bytes:
                yield _search_block(block, length)
                block, size = [], 0
        if block:
            yield _search_block(block, length)


def _search_block(block: list[tuple[bytes, bytes, int]], length: int) -> pa.RecordBatch:
    digests, texts, copies = zip(*block)
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes)
    # Windows that overlap a separator have zero weight, so the separator need not be reserved.
    raw_bytes = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    symbols = (
        (np.cumsum(np.bincount(raw_bytes) > 0) - 1).astype(np.uint8).take(raw_bytes)
    )
    weights = np.repeat(
        np.stack([np.minimum(copies, 2), np.zeros_like(sizes)], 1)
        .ravel()
        .astype(np.int8),
        np.stack([sizes - length, np.full_like(sizes, length)], 1).ravel(),
    )

    suffixes = bwt.sort_suffixes(symbols, length)
    lcp = bwt.compute_bounded_lcp(np.roll(symbols, 1).take(suffixes), length)
    valid_idx = weights.take(suffixes).nonzero()[0]
    windows = suffixes[valid_idx]
    interval_ids = np.cumsum(lcp < length, dtype=np.int32)[valid_idx]
    is_duplicate = np.zeros(len(symbols), np.int8)
    is_duplicate[windows] = (
        np.bincount(interval_ids, weights[windows])[interval_ids] > 1
    )

    boundaries = np.diff(is_duplicate, prepend=np.int8(0)).nonzero()[0]
    piece_idx = np.searchsorted(ends, boundaries[::2], side="right")
    piece_starts = (ends - sizes)[piece_idx]
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()).take(piece_idx),
            "first": boundaries[::2] - piece_starts,
            "last": boundaries[1::2] - 1 - piece_starts,
        }
    )


def _remove_ranges(text: bytes, ranges: Iterable[list[int]] | None) -> Iterator[tuple]:
    spans = []
    for start, end in sorted(ranges or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    yield len(text), spans, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
