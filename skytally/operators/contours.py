"""Contour line extraction from a half-degree gridded surface using marching squares.

A square's corners are numbered anticlockwise from the south-west, and edge n runs from corner
n to corner n + 1.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import clamp
from skytally.operators.grids import CELLS_PER_DEGREE, SURFACE_COLUMNS, wrap_column

_CORNER_X_OFFSETS = "array(0, 1, 1, 0)"
_CORNER_Y_OFFSETS = "array(0, 0, 1, 1)"

# A segment starts on an edge that falls below the level and ends on one that rises to it. A saddle
# has two of each, so the value at the centre of the square resolves the ambiguity.
_END_SIDE = """
    start + CASE
        WHEN corners[(start + 2) % 4] < level THEN IF(corners[(start + 3) % 4] >= level, 2, 3)
        WHEN corners[(start + 3) % 4] >= level OR middle >= level THEN 1
        ELSE 3
    END
"""


def contour_lines(
    surface: DataFrame,
    within: Sequence[str] = (),
    levels: Sequence[float] | float = 5.0,
    max_level: float = 10_000.0,
) -> DataFrame:
    """Return one row per vertex: the keys, ``level``, ``line``, ``closed``, ``pos``, ``x``, ``y``.

    ``levels`` is a list of levels, or an interval whose multiples are traced over the value range.
    Generated levels stop at +/- ``max_level``, so an outlier cannot produce unbounded output.

    Lines are oriented with higher values on the left and end at the surface boundary. A closed
    line repeats its first vertex. Lines continue across the date line, where ``x`` jumps by 360.
    Segments are stitched in one task per surface and level; the grid size bounds their count.
    """
    keys = [*within, "level"]

    def stitch_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        vertices = _stitch_segments(group)
        for name, value in zip(keys, key):
            vertices = vertices.append_column(name, pa.repeat(value, len(vertices)))
        return vertices

    segments = contour_segments(surface, within, levels, max_level)
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in segments.select(keys).dtypes
    )
    vertex_schema = "line long, closed boolean, pos long, x double, y double"
    return segments.groupBy(keys).applyInArrow(
        stitch_group, f"{key_schema}, {vertex_schema}"
    )


def contour_segments(
    surface: DataFrame,
    within: Sequence[str],
    levels: Sequence[float] | float,
    max_level: float,
) -> DataFrame:
    """Return the directed segments for each level and square of four populated cell centres."""
    corners = [F.expr(f"max(IF(corner = {n}, value, NULL))") for n in range(4)]
    squares = (
        # Round so that floating-point noise on a flat surface does not create spurious contours.
        surface.withColumn("value", F.expr("rint(value * 1e9) / 1e9"))
        .withColumn("corner", F.expr("explode(array(0, 1, 2, 3))"))
        .groupBy(
            *within,
            wrap_column(F.expr(f"cell_x - {_CORNER_X_OFFSETS}[corner]")).alias("west"),
            F.expr(f"cell_y - {_CORNER_Y_OFFSETS}[corner]").alias("south"),
        )
        .agg(
            F.array(*corners).alias("corners"),
            F.count("*").alias("n_corners"),
            F.min("value").alias("low"),
            F.avg("value").alias("middle"),
            F.max("value").alias("high"),
        )
        .filter("n_corners = 4 AND low < high")
    )
    return (
        squares.withColumn("level", F.explode(_levels_of_square(levels, max_level)))
        .filter("low < level AND level <= high")
        .withColumn("start", F.expr("explode(array(0, 1, 2, 3))"))
        .filter("corners[start] >= level AND corners[(start + 1) % 4] < level")
        .withColumn("finish", F.expr(_END_SIDE))
        .selectExpr(
            *within,
            "level",
            *_edge_crossing_sql("start"),
            *_edge_crossing_sql("finish"),
        )
    )


def _levels_of_square(levels: Sequence[float] | float, max_level: float) -> Column:
    if isinstance(levels, Sequence):
        return F.lit([float(level) for level in levels])
    first, last = (
        F.floor(clamp(bound, -max_level, max_level) / levels)
        for bound in ("low", "high")
    )
    return F.transform(F.sequence(first, last), lambda index: index * float(levels))


def _edge_crossing_sql(edge_col: str) -> list[str]:
    """Build SQL for an edge's id, shared by both adjacent squares, and its level crossing point."""
    (x0, x1), (y0, y1), (v0, v1) = (
        (f"({corner_expr}[{edge_col} % 4])", f"({corner_expr}[({edge_col} + 1) % 4])")
        for corner_expr in (
            f"west + {_CORNER_X_OFFSETS}",
            f"south + {_CORNER_Y_OFFSETS}",
            "corners",
        )
    )
    fraction = f"(level - {v0}) / ({v1} - {v0})"
    x, y = (
        f"({start} + {fraction} * ({end} - {start}) + 0.5) / {CELLS_PER_DEGREE}"
        for start, end in ((x0, x1), (y0, y1))
    )
    width = 2 * SURFACE_COLUMNS
    return [
        f"({y0} + {y1}) * {width} + pmod({x0} + {x1}, {width}) AS {edge_col}_side",
        f"({x} + 180) % 360 - 180 AS {edge_col}_x",
        f"{y} AS {edge_col}_y",
    ]


def _stitch_segments(segments: pa.Table) -> pa.Table:
    """Stitch segments into polylines, numbering open lines before rings, each by starting edge id.

    A ring starts at its smallest edge id.
    """
    segments = segments.sort_by("start_side")
    start_edges, finish_edges = (
        segments[f"{end}_side"].to_numpy() for end in ("start", "finish")
    )
    indices = np.arange(len(start_edges))
    successors = np.searchsorted(start_edges, finish_edges) % len(start_edges)
    has_successor = start_edges[successors] == finish_edges
    predecessors = indices.copy()
    predecessors[successors[has_successor]] = indices[has_successor]

    head, _, min_index = _rank_by_pointer_doubling(predecessors)
    is_closed = predecessors[head] != head
    head, pos, _ = _rank_by_pointer_doubling(
        np.where(is_closed & (min_index == indices), indices, predecessors)
    )
    line_ids = np.unique(is_closed * len(indices) + head, return_inverse=True)[1]
    is_first = pos == 0
    vertices = {
        "line": np.r_[line_ids[is_first], line_ids],
        "closed": np.r_[is_closed[is_first], is_closed],
        "pos": np.r_[pos[is_first], pos + 1],
    }
    for axis in "xy":
        start, finish = (
            segments[f"{end}_{axis}"].to_numpy() for end in ("start", "finish")
        )
        vertices[axis] = np.r_[start[is_first], finish]
    return pa.table(vertices)


def _rank_by_pointer_doubling(
    predecessors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's list head, its distance to the head and the minimum index on that path."""
    min_index = np.arange(len(predecessors))
    rank = (predecessors != min_index).astype(np.int64)
    for _ in range(len(predecessors).bit_length()):
        rank = rank + rank[predecessors]
        min_index = np.minimum(min_index, min_index[predecessors])
        predecessors = predecessors[predecessors]
    return predecessors, rank, min_index
