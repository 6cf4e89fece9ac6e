"""SimHash near-duplicate detection using a range join on per-segment fingerprint bit counts.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count
vectors is a lower bound on the fingerprints' Hamming distance.

Vectors within distance r differ in at most r segments. Segments are assigned to bands round-robin,
and each choice of r bands to exclude defines a grid, with unit cells along the segments of the
remaining bands. Two vectors within range therefore share a cell in at least one grid. Candidate
pairs in a cell are filtered by Manhattan distance and then verified by exact Hamming distance.

Short segments keep the cells selective. With 32 segments in 6 bands, three in a million random
pairs collide in one of the 20 grids; with 16 segments it is one in a thousand. Beyond a few billion
fingerprints, even those random collisions cost more than the shuffle, so more, finer grids are used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytally.llm.frames import (
    column,
    select_kept_rows,
    row_key,
    settled,
    to_utf8_bytes,
    with_component_representative,
)
from skytally.llm.memory import frugal
from skytally.llm.words import each_value, chunk_text
from skytally.operators.components import union_sets
from skytally.operators.groups import spread, with_group_totals

# Assumed cost of assigning a fingerprint to a grid cell, in units of pairwise comparisons.
PLACING_COST = 500


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. The last three fields affect only performance."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segment_bits: int = 2
    grid_bands: int = 3
    block_rows: int = 4096

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")
        if self.max_distance + self.grid_bands > 64 // self.segment_bits:
            raise ValueError(
                "there are too few segments for this distance and number of bands"
            )

    def scaled_to(self, n_fingerprints: int) -> "SimHash":
        """Return a copy with bands added as needed to minimize join cost on random fingerprints."""
        n_segments = 64 // self.segment_bits
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(grid_bands: int) -> float:
            n_bands = self.max_distance + grid_bands
            n_candidates = n_fingerprints * collision_prob ** (
                n_segments * grid_bands / n_bands
            )
            return math.comb(n_bands, grid_bands) * (PLACING_COST + n_candidates)

        band_counts = range(self.grid_bands, n_segments - self.max_distance + 1)
        return replace(self, grid_bands=min(band_counts, key=estimate_cost))


def near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Null texts and texts without words have fingerprint zero and are matched like any other. Tied
    bits resolve to zero. Duplicate rows each get a result, and ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, config, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicates` component, keeping the minimum id."""
    members = _assign_components(docs, config, id_col, text_col)
    keep_flags = members.selectExpr("id", "key", "key = first.key AS kept")
    return select_kept_rows(
        docs,
        column(id_col),
        row_key(column(id_col), to_utf8_bytes(text_col)),
        keep_flags,
    )


def fingerprint(text: Column, config: SimHash = SimHash()) -> Column:
    """Compute the 64-bit SimHash fingerprint of a binary text column.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as one shingle.
    """

    @F.arrow_udf("long")
    @frugal
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_compute_fingerprint(text, config) for text in each_value(texts)],
                pa.int64(),
            )

    return simhash(text)


def _compute_fingerprint(text: bytes, config: SimHash) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, config.shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(config.seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    words, n_words = [], 0
    for chunk in chunk_text(text):
        chunk_words = chunk.lower().split()
        words = words[max(0, len(words) - shingle_size + 1) :] + chunk_words
        n_words += len(chunk_words)
        yield map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    if 0 < n_words < shingle_size:
        yield iter([b" ".join(words)])


def _assign_components(
    docs: DataFrame, config: SimHash, id_col: str, text_col: str
) -> DataFrame:
    fingerprints = settled(
        docs.select(
            column(id_col).cast("long").alias("id"),
            row_key(column(id_col), to_utf8_bytes(text_col)).alias("key"),
            fingerprint(to_utf8_bytes(text_col), config).alias("node"),
        )
    )
    return with_component_representative(
        fingerprints,
        find_spanning_edges(fingerprints.select("node").distinct(), config),
    )


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the near-duplicate graph of distinct ``node`` values.

    The edges give the same connected components as all pairs within ``max_distance``. To handle
    skew, large cells are hashed into blocks, and every pair of blocks is compared in some task.
    """
    points = settled(
        fingerprints.withColumn("counts", _segment_bit_counts(config.segment_bits))
    )
    grid_masks = _build_grid_masks(config.scaled_to(points.count()))
    cell_exprs = [
        f"xxhash64({grid}, counts & {mask}L)" for grid, mask in enumerate(grid_masks)
    ]
    cell_members = points.withColumn(
        "cell", F.expr(f"explode(array({', '.join(cell_exprs)}))")
    )
    with_cell_sizes = with_group_totals(
        cell_members, ["cell"], ["node"], crowd=(F.count("*"), F.sum)
    )
    block_pairs = (
        with_cell_sizes.filter("crowd > 1")
        .withColumn(
            "blocks", F.greatest(F.ceil(F.col("crowd") / config.block_rows), F.lit(2))
        )
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn(
            "other", F.expr("explode(array_remove(sequence(0L, blocks - 1), own))")
        )
        .withColumn(
            "meeting", F.expr("least(own, other) * blocks + greatest(own, other)")
        )
    )
    candidates = spread(block_pairs, "cell", "meeting").groupBy("cell", "meeting")
    candidates = candidates.agg(
        F.collect_list(F.struct("node", "counts")).alias("mates")
    ).select("mates")
    return candidates.mapInArrow(
        lambda batches: (
            _link_candidates(batch["mates"], config.max_distance) for batch in batches
        ),
        "a long, b long",
    )


def _segment_bit_counts(width: int) -> Column:
    """Return the bit count of each segment of ``node``, unary-encoded at the segment's offset.

    With this encoding, the Manhattan distance between two vectors is the popcount of their XOR.
    """
    count_exprs = {
        offset: f"bit_count(shiftright(node, {offset}) & {2**width - 1})"
        for offset in range(0, 64, width)
    }
    unary_exprs = [
        f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
        for offset, count in count_exprs.items()
    ]
    return F.expr(" | ".join(unary_exprs))


def _build_grid_masks(config: SimHash) -> list[int]:
    """Return a bitmask of the segments that each grid partitions on, as a signed long."""
    band_masks = [0] * (config.max_distance + config.grid_bands)
    for segment, offset in enumerate(range(0, 64, config.segment_bits)):
        band_masks[segment % len(band_masks)] |= (2**config.segment_bits - 1) << offset
    grid_masks = [sum(subset) for subset in combinations(band_masks, config.grid_bands)]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _link_candidates(candidates: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each list, vectorized across lists, and return a spanning forest."""
    members = candidates.flatten()
    hashes, counts = (
        members.field(name).to_numpy().view(np.uint64) for name in ("node", "counts")
    )
    nodes, node_idx = np.unique(hashes.view(np.int64), return_inverse=True)
    sizes = candidates.value_lengths().to_numpy()
    list_end = np.repeat(np.cumsum(sizes), sizes)

    parent = np.arange(len(nodes))
    left, step = np.arange(len(hashes)), 1
    while len(left := left[left + step < list_end[left]]):
        in_range = left[
            np.bitwise_count(counts[left] ^ counts[left + step]) <= max_distance
        ]
        matches = in_range[
            np.bitwise_count(hashes[in_range] ^ hashes[in_range + step]) <= max_distance
        ]
        union_sets(parent, node_idx[matches], node_idx[matches + step])
        step += 1
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[parent[has_parent]]})
