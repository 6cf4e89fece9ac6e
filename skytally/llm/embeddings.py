"""Find near-duplicate vectors with the epsilon grid order join (Böhm et al., SIGMOD 2001).

For unit vectors, a cosine similarity threshold is equivalent to a maximum distance epsilon, and
projecting onto the leading principal axes never increases distances. Vectors are sorted by their
cell in a grid of width epsilon on those axes, so each interval of the sorted sequence has a small
bounding box. Intervals are joined recursively, pruning pairs whose boxes are over epsilon apart.

Spark runs the recursion from whole sequences down to block pairs. Neighboring pairs form a tile,
whose few blocks are sent to one task, which continues the recursion within each pair. The result
is exact. Pruning depends on how much variance the axes explain: isotropic vectors need close to
an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import (
    column,
    row_key,
    salted_join,
    settled,
    with_component_representative,
)
from skytally.operators.components import union_sets
from skytally.operators.groups import number_large_groups, spread

FAN_OUT = 8
LEAF_ROWS = 256
# Fit PCA on at most this many leading dimensions to bound the size of the covariance matrix.
MAX_PCA_DIMENSIONS = 1024
_ROUNDING_TOLERANCE = 1e-7


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    places: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    rough_units: np.ndarray


def find_near_duplicates(
    vectors_df: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    grid_axes: int = 8,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest connected id) and ``kept``.

    Rows are linked if they have the same label and dimension and a cosine similarity of at least
    ``min_cosine``. A row is never linked if its label is null, or if its vector is null, zero or
    has a null or non-finite element. Duplicate rows count as separate vectors, and all rows with
    a component's smallest id are kept; a null id is chosen only if there is no other. Other columns
    are ignored, and empty input produces empty output. ``grid_axes`` and ``block_rows`` affect only
    performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector = column(vector_col).cast("array<double>")
    label = column(label_col) if label_col else F.lit(0)
    keyed_df = vectors_df.select(
        column(id_col).cast("long").alias("id"),
        row_key(label, vector).alias("key"),
        F.struct(label.alias("label"), F.size(vector).alias("length")).alias("group"),
        vector.alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("group.label")
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    points_df = settled(
        keyed_df.filter(is_valid)
        .groupBy("key", "group", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    matches_df = settled(
        _join_in_grid_order(points_df, min_cosine, grid_axes, block_rows)
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    degrees_df = points_df.join(link_counts_df, "node", "left").selectExpr(
        "key", "node", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    row_degrees_df = settled(
        salted_join(settled(keyed_df.select("id", "key")), degrees_df, "key", "id")
    )
    linked_df = with_component_representative(
        row_degrees_df.filter("n_links > 0"),
        matches_df.selectExpr("node AS a", "leader AS b"),
    ).selectExpr("id", "n_links", "first.id AS component_id")
    isolated_df = row_degrees_df.filter("coalesce(n_links, 0) = 0").selectExpr(
        "id", "0L", "id AS component_id"
    )
    result_df = linked_df.union(isolated_df).withColumn(
        "kept", F.expr("id <=> component_id")
    )
    return result_df.withColumnRenamed("id", id_col)


def _join_in_grid_order(
    points_df: DataFrame, min_cosine: float, grid_axes: int, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and union-find ``leader``, per tile."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    axes = _fit_principal_axes(points_df, grid_axes)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projections = _normalize_and_resize(vectors, len(axes)) @ axes
        return pa.FixedSizeListArray.from_arrays(
            projections.ravel(), axes.shape[1]
        ).cast(pa.list_(pa.float64()))

    cell = F.transform("place", lambda value: F.floor(value / epsilon))
    grid_df = settled(
        points_df.withColumn("place", project("vector")).withColumn("cell", cell)
    )
    ordered_df = number_large_groups(grid_df.drop("key"), ["group"], ["cell", "node"])
    ordered_df = ordered_df.withColumn("block", F.expr(f"pos div {block_rows}"))

    member = F.struct("pos", "node", "copies", "place", "vector")
    members = F.sort_array(F.collect_list(member)).alias("rows")
    blocks_df = ordered_df.groupBy("group", "block").agg(members)
    assignments_df = _assign_blocks_to_tiles(
        _find_candidate_block_pairs(ordered_df, axes.shape[1], epsilon)
    )
    tiles_df = spread(
        assignments_df.join(blocks_df.hint("merge"), ["group", "block"]), "tile"
    )
    tiles_df = tiles_df.select("tile", "block", "mates", "rows").sortWithinPartitions(
        "tile"
    )
    return tiles_df.mapInArrow(
        partial(_join_tiles, min_cosine=min_cosine, epsilon=epsilon),
        "node long, links long, leader long",
    )


def _fit_principal_axes(points_df: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading covariance eigenvectors of all distinct unit vectors, as columns."""
    dim = min(points_df.agg(F.max("group.length")).first()[0] or 1, MAX_PCA_DIMENSIONS)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(
                _normalize_and_resize(batch["vector"], dim), 0, 1.0, axis=1
            )
            gram_matrix += augmented.T @ augmented
        indices = np.flatnonzero(np.tril(gram_matrix))
        yield pa.record_batch({"cell": indices, "moment": gram_matrix.flat[indices]})

    partial_sums_df = points_df.select("vector").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    indices, sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("moment")).toArrow().columns
    )
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[indices.to_numpy()] = sums.to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :num_axes]


def _normalize_and_resize(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``dim`` dimensions."""
    values = vectors.flatten().to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    starts = np.cumsum(sizes) - sizes
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    values = values / np.maximum.reduceat(np.abs(values), starts)[row_indices]
    values /= np.sqrt(np.bincount(row_indices, values**2))[row_indices]
    col_indices = np.arange(len(values)) - starts[row_indices]
    in_bounds = col_indices < dim
    matrix = np.zeros((len(sizes), dim))
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def _find_candidate_block_pairs(
    ordered_df: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Return each group's block pairs ``a`` <= ``b`` that survive top-down bounding box pruning."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("group", interval.alias("interval")).agg(
            F.array([F.min(F.col(low_col)[axis]) for axis in range(axes)]).alias("low"),
            F.array([F.max(F.col(high_col)[axis]) for axis in range(axes)]).alias(
                "high"
            ),
        )

    blocks_df = settled(
        compute_bounding_boxes(ordered_df, F.col("block"), "place", "place")
    )
    last_block = blocks_df.agg(F.max("interval")).first()[0] or 0
    span = 1
    while span <= last_block:
        span *= FAN_OUT

    gaps = [
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0)"
        for i in range(axes)
    ]
    within_epsilon = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2
    pairs_df = blocks_df.filter("interval = 0").selectExpr(
        "group", "interval AS a", "interval AS b"
    )
    while span := span // FAN_OUT:
        level_df = compute_bounding_boxes(
            blocks_df, F.expr(f"interval div {span}"), "low", "high"
        )
        for side in "ab":
            first_child = F.col(side) * FAN_OUT
            pairs_df = pairs_df.withColumn(
                side, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
            )
            boxes_df = level_df.toDF("group", side, f"low_{side}", f"high_{side}")
            pairs_df = pairs_df.join(boxes_df, ["group", side])
        pairs_df = pairs_df.filter(F.expr("a <= b") & within_epsilon).select(
            "group", "a", "b"
        )
    return pairs_df


def _assign_blocks_to_tiles(pairs_df: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and ``block``, with ``mates`` listing b for each pair (block, b).

    A tile joins `FAN_OUT` blocks with `FAN_OUT` others, so its size does not depend on the group,
    and a block is shuffled once per tile rather than once per pair.
    """
    tile_key = row_key(
        F.col("group"), *[F.expr(f"{side} div {FAN_OUT}") for side in "ab"]
    )
    exploded_df = pairs_df.select(
        "*", tile_key.alias("tile"), F.explode(F.array("a", "b")).alias("block")
    )
    paired_blocks = F.collect_set(F.expr("IF(block = a, b, NULL)")).alias("mates")
    return exploded_df.groupBy("group", "block", "tile").agg(paired_blocks)


def _join_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """Buffer and join the blocks of one tile at a time. The input must be sorted by tile."""
    records = (record for batch in batches for record in zip(*batch.columns))
    for _, tile_records in groupby(records, itemgetter(0)):
        blocks, pairs = {}, []
        for _, block_id, paired_ids, rows in tile_records:
            blocks[block_id.as_py()] = _unpack_block(rows.values)
            pairs += [(block_id.as_py(), paired_id) for paired_id in paired_ids.as_py()]
        yield _join_blocks(blocks, pairs, min_cosine, epsilon)


def _join_blocks(
    blocks: dict[int, _Block],
    pairs: list[tuple[int, int]],
    min_cosine: float,
    epsilon: float,
) -> pa.RecordBatch:
    """Count the links within the pairs of blocks, and reduce them to a spanning forest."""
    nodes = np.concatenate([block.nodes for block in blocks.values()])
    offsets = dict(
        zip(
            blocks,
            accumulate((len(block.nodes) for block in blocks.values()), initial=0),
        )
    )
    parent = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left_id, right_id in pairs:
        left, right = blocks[left_id], blocks[right_id]
        for a, b in _join_intervals(
            left, right, left_id == right_id, min_cosine, epsilon
        ):
            left_indices = a + offsets[left_id]
            right_indices = b + offsets[right_id]
            np.add.at(link_counts, left_indices, right.copies[b])
            np.add.at(link_counts, right_indices, left.copies[a])
            union_sets(parent, left_indices, right_indices)
    result = pa.record_batch(
        {"node": nodes, "links": link_counts, "leader": nodes[parent]}
    )
    return result.filter(link_counts > 0)


def _unpack_block(rows: pa.StructArray) -> _Block:
    _, nodes, copies, *matrices = rows.flatten()
    projections, vectors = (
        lists.flatten().to_numpy().reshape(len(rows), -1) for lists in matrices
    )
    # Scale by a power of two to avoid overflow and underflow without adding rounding error.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = (vectors**2).sum(axis=1)
    unit_vectors_f32 = (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    projections = np.asfortranarray(projections)
    return _Block(
        nodes.to_numpy(),
        copies.to_numpy(),
        projections,
        vectors,
        squared_norms,
        unit_vectors_f32,
    )


def _join_intervals(
    left: _Block, right: _Block, is_self_join: bool, min_cosine: float, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of linked rows in two blocks, bisecting the longer of nearby intervals."""
    stack = [(slice(0, len(left.nodes)), slice(0, len(right.nodes)))]
    while stack:
        a, b = stack.pop()
        coords_a = left.places[a]
        coords_b = right.places[b]
        gaps = np.maximum(
            coords_a.min(0) - coords_b.max(0), coords_b.min(0) - coords_a.max(0)
        ).clip(0)
        if gaps @ gaps > epsilon**2 or (is_self_join and a.start >= b.stop):
            continue
        if len(coords_a) > max(len(coords_b), LEAF_ROWS):
            stack += [(half, b) for half in _split_interval(a)]
        elif len(coords_b) > LEAF_ROWS:
            stack += [(a, half) for half in _split_interval(b)]
        elif len(candidates := _filter_candidates(left, a, right, b, min_cosine)):
            norm_products = np.sqrt(
                np.outer(left.squares[candidates], right.squares[b])
            )
            i, j = np.nonzero(
                left.vectors[candidates] @ right.vectors[b].T / norm_products
                >= min_cosine
            )
            i, j = candidates[i], j + b.start
            yield (i[i < j], j[i < j]) if is_self_join else (i, j)


def _filter_candidates(
    left: _Block, a: slice, right: _Block, b: slice, min_cosine: float
) -> np.ndarray:
    """Prefilter the rows of ``a`` in float32, allowing twice the worst-case rounding error."""
    cosines = left.rough_units[a] @ right.rough_units[b].T
    tolerance = (left.vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    return a.start + np.flatnonzero(cosines.max(axis=1) >= min_cosine - tolerance)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
