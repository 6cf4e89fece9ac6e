"""Render coloured point layers as transparent PNG tiles for web maps."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.drawing import png
from skytally.drawing.colors import build_palette
from skytally.functions.sphere import has_valid_coordinates

TILE_PIXELS = 256
MERCATOR_LIMIT = math.degrees(math.atan(math.sinh(math.pi)))


def unrenderable_reason(mercator: bool = False) -> Column:
    """Return the reason a coloured point cannot be rendered, or null if it can."""
    return (
        F.when(F.isnull("color_index"), "no_value")
        .when(~F.coalesce(has_valid_coordinates(), F.lit(False)), "not_mappable")
        .when(F.lit(mercator) & (F.abs("y") > MERCATOR_LIMIT), "beyond_mercator")
    )


def rasterize(
    points: DataFrame,
    layer_keys: Sequence[str],
    zoom_levels: Sequence[int],
    radius: int,
    mercator: bool,
) -> DataFrame:
    """Compute the ``color_index`` of each pixel (``zoom``, ``px``, ``py``) covered by a marker.

    Colours of overlapping markers are averaged, so draw order cannot hide a point. Points are
    aggregated per pixel before being expanded into markers, which bounds the work in dense areas.
    """
    height = F.expr(f"shiftleft({TILE_PIXELS}L, zoom)")
    width = 2 * height
    x_norm = (F.col("x") + 180) / 360
    y_norm = (90 - F.col("y")) / 180
    if mercator:
        width = height
        y_norm = 0.5 - F.asinh(F.tan(F.radians("y"))) / (2 * math.pi)
    offsets = F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    return (
        points.where(unrenderable_reason(mercator).isNull())
        .withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            *layer_keys,
            "zoom",
            F.floor(x_norm * width).alias("px"),
            F.floor(y_norm * height).alias("py"),
        )
        .agg(F.sum("color_index").alias("total"), F.count("*").alias("n"))
        .withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .where(f"dx * dx + dy * dy <= {radius * (radius + 1)}")
        .withColumns({"px": F.pmod(F.expr("px + dx"), width), "py": F.expr("py + dy")})
        .where(F.col("py").between(0, height - 1))
        .groupBy(*layer_keys, "zoom", "px", "py")
        .agg(F.expr("int(round(sum(total) / sum(n))) AS color_index"))
    )


def draw_tiles(
    points: DataFrame,
    layer_keys: Sequence[str],
    zoom_levels: Sequence[int] = (0, 1, 2, 3),
    radius: int = 3,
    mercator: bool = False,
) -> DataFrame:
    """Render non-empty tiles, returning one row per layer, ``zoom``, ``tile_x`` and ``tile_y``.

    ``png`` is the image and ``n_pixels`` is its number of painted pixels. A task receives at most
    one row per tile pixel, regardless of the number of points.

    By default, tiles use the equirectangular projection, which has two tiles at zoom 0 and includes
    the poles. Web Mercator has one tile at zoom 0 and ends at 85 degrees; see `unrenderable_reason`.
    """
    tile_keys = [*layer_keys, "zoom", "tile_x", "tile_y"]
    palette = build_palette()

    def render_tile(key: tuple, pixels: pd.DataFrame) -> pd.DataFrame:
        image = np.zeros((TILE_PIXELS, TILE_PIXELS, 4), dtype=np.uint8)
        image[pixels["py"] % TILE_PIXELS, pixels["px"] % TILE_PIXELS] = palette[
            pixels["color_index"]
        ]
        tile = *key, len(pixels), png.encode(image)
        return pd.DataFrame([tile], columns=[*tile_keys, "n_pixels", "png"])

    pixels = rasterize(points, layer_keys, zoom_levels, radius, mercator).withColumns(
        {f"tile_{axis}": F.expr(f"int(p{axis} div {TILE_PIXELS})") for axis in "xy"}
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pixels.select(tile_keys).dtypes
    )
    return pixels.groupBy(tile_keys).applyInPandas(
        render_tile, f"{key_schema}, n_pixels int, png binary"
    )
