"""Render each layer of coloured points as an image fitted to its bounding box."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.drawing import figure, png
from skytally.operators.groups import spread, with_group_totals

# Fallback scale, in pixels per degree, for a layer whose points all coincide.
SINGLE_POINT_SCALE = 200.0

# Flat colours need only a small hash table, and zlib updates every slot for each 32 KB of pixels.
PNG_MEMORY_LEVEL = 6


def with_pixels(points: DataFrame, layer: Sequence[str], order_col: str) -> DataFrame:
    """Add each point's centre pixel ``px``, ``py`` and its layer's `figure.View`.

    Both axes use the same scale, chosen so that the points fill the plot area along one of them.
    """
    bounds = {
        f"{bound}_{axis}": (agg_func(axis), agg_func)
        for axis in "xy"
        for bound, agg_func in (("low", F.min), ("high", F.max))
    }
    degrees_per_pixel = f"greatest((high_x - low_x) / {figure.ROOM_X}, (high_y - low_y) / {figure.ROOM_Y})"
    fitted = with_group_totals(points, layer, [order_col], **bounds).selectExpr(
        *points.columns,
        *[f"(low_{axis} + high_{axis}) / 2 AS mid_{axis}" for axis in "xy"],
        *[
            f"({axis} - low_{axis}) - (high_{axis} - low_{axis}) / 2 AS d{axis}"
            for axis in "xy"
        ],
        f"IF({degrees_per_pixel} > 1e-300, 1 / {degrees_per_pixel}, {SINGLE_POINT_SCALE}D) AS scale",
    )
    return fitted.selectExpr(
        "* EXCEPT (dx, dy)",
        f"int({figure.MIDDLE_X} + rint(dx * scale)) AS px",
        f"int({figure.MIDDLE_Y} - rint(dy * scale)) AS py",
    )


def render_images(points: DataFrame, layer: Sequence[str], order_col: str) -> DataFrame:
    """Render the output of `with_pixels`, returning each layer's keys and ``png``.

    Points with a higher ``order_col`` are drawn on top. Only the top point at each centre pixel is
    visible, so each layer is deduplicated to at most one row per pixel before rendering.
    """
    keys = [*layer, *figure.View._fields]

    def render_layer(markers: pa.Table) -> pa.Table:
        view = figure.View(*(markers[name][0].as_py() for name in figure.View._fields))
        markers = markers.sort_by(order_col)
        image = figure.draw(
            view, *(markers[name].to_numpy() for name in ("px", "py", "color_index"))
        )
        png_bytes = png.encode(image, PNG_MEMORY_LEVEL)
        return markers.select(layer).slice(0, 1).append_column("png", [[png_bytes]])

    top_points = points.groupBy(*keys, "px", "py").agg(
        F.max(order_col).alias(order_col),
        F.max_by("color_index", order_col).alias("color_index"),
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in points.select(*layer).dtypes
    )
    return (
        spread(top_points, *layer)
        .groupBy(*layer)
        .applyInArrow(render_layer, f"{key_schema}, png binary")
    )
