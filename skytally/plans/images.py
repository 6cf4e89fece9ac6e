"""Publish heat-map layers as images or as folders of image tiles."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.drawing import png
from skytally.drawing.colors import VIRIDIS, to_color_indexes
from skytally.layout import HOURLY_FIELDS, TEMPERATURE, WIND_SPEED, match_hourly_fields
from skytally.operators.groups import spread
from skytally.operators.heatmaps import averages_heatmap
from skytally.operators.pictures import render_images, with_pixels
from skytally.operators.tiles import draw_tiles, unrenderable_reason
from skytally.plans.exports import replace_runs
from skytally.sources.blobs import (
    move_files,
    run_for_side_effects,
    save_files,
    with_file_exists,
)
from skytally.sources.result_text import parse_averages
from skytally.storage import files
from skytally.storage.partitions import write_partitioned
from skytally.storage.scratch import checkpoint_reliably

LEGEND_COLUMNS = ("title", "lo", "hi")
IMAGE_KEYS = ["run_id", "field"]


def publish_images(
    lines: DataFrame, output: str, patterns: Sequence[str] = (TEMPERATURE, WIND_SPEED)
) -> DataFrame:
    """From averages text to ``<output>/pictures/run_id=<run>/<field>_heatmap_plot.png``.

    Lines that are not well-formed go to ``quarantined_lines``, and points without a value or a
    place on the globe to ``undrawn_points``. Only the runs at hand are replaced, and a picture that
    one of them no longer has is kept under ``_stale/``. Returns the drawn points with their centre
    pixel and their picture's ``path``.
    """
    output = files.qualified(output)
    averages, malformed = parse_averages(lines)
    points = averages_heatmap(averages, match_hourly_fields(patterns))
    points = checkpoint_reliably(points.withColumn("reason", unrenderable_reason()))
    unrenderable = points.dropna(subset="reason").select(
        *IMAGE_KEYS, "line_no", "reason"
    )
    replace_runs(
        lines, output, quarantined_lines=malformed, undrawn_points=unrenderable
    )

    projected_points = with_pixels(
        points.filter("reason IS NULL").drop("reason"), IMAGE_KEYS, "line_no"
    )
    projected_points = checkpoint_reliably(
        projected_points.withColumn("path", _image_path(f"{output}/pictures"))
    )
    if files.exists(f"{output}/pictures"):
        _move_stale_images(lines, projected_points, output)
    images = render_images(projected_points, ["path"], "line_no")
    run_for_side_effects(save_files(images.withColumnRenamed("png", "content")))
    return projected_points


def with_rendered_colors(projected_points: DataFrame) -> DataFrame:
    """Add ``width``, ``height`` and each point's ``shown_index``, read from the saved image."""

    def read_pixel_colors(centers: pa.Table) -> pa.Table:
        with files.open_file(centers["path"][0].as_py()) as source:
            image = png.decode(source.read())
        color_indexes = to_color_indexes(
            image[centers["py"].to_numpy(), centers["px"].to_numpy()]
        )
        height, width = ([size] * len(centers) for size in image.shape[:2])
        for name, values in (
            ("width", width),
            ("height", height),
            ("shown_index", color_indexes),
        ):
            centers = centers.append_column(name, pa.array(values, pa.int32()))
        return centers

    pixel_keys = ["path", "px", "py"]
    centers = spread(projected_points.select(pixel_keys).distinct(), "path").groupBy(
        "path"
    )
    schema = "path string, px int, py int, width int, height int, shown_index int"
    return projected_points.join(
        centers.applyInArrow(read_pixel_colors, schema), pixel_keys
    )


def _image_path(folder: str) -> Column:
    encoded_run_id = F.url_encode(F.col("run_id").cast("string"))
    return F.format_string(
        "%s/run_id=%s/%s_heatmap_plot.png", F.lit(folder), encoded_run_id, "field"
    )


def _move_stale_images(
    lines: DataFrame, projected_points: DataFrame, output: str
) -> None:
    all_fields = F.explode(F.lit(list(HOURLY_FIELDS)))
    candidates = lines.select("run_id").distinct().withColumn("field", all_fields)
    stale_images = candidates.join(
        projected_points.select(IMAGE_KEYS).distinct(), IMAGE_KEYS, "left_anti"
    ).select(
        _image_path(f"{output}/pictures").alias("path"),
        _image_path(f"{output}/_stale/{uuid.uuid4().hex}").alias("target"),
    )
    move_files(with_file_exists(stale_images).filter("present"))


def publish_tiles(
    points: DataFrame,
    layer_keys: Sequence[str],
    output: str,
    zooms: Sequence[int] = (0, 1, 2, 3),
    mercator: bool = False,
) -> DataFrame:
    """Render heat-map points to ``<output>/<key>=<value>/.../<zoom>/<x>/<y>.png``.

    Also writes a ``legend.json`` to each layer's folder and records unrenderable points in
    ``<output>/undrawn_points``. Returns one row per tile.
    """
    output, points = files.qualified(output), checkpoint_reliably(points)
    unrenderable = points.withColumn("reason", unrenderable_reason(mercator)).dropna(
        subset="reason"
    )
    write_partitioned(unrenderable, f"{output}/undrawn_points", "reason")
    partition_dirs = [
        F.concat(F.lit(f"{key}="), F.url_encode(F.col(key).cast("string")))
        for key in layer_keys
    ]

    def build_file_columns(relative_path: Column, content: Column) -> list[Column]:
        path = F.concat_ws("/", F.lit(output), *partition_dirs, relative_path)
        return [path.alias("path"), content.cast("binary").alias("content")]

    tiles = checkpoint_reliably(
        draw_tiles(points, [*layer_keys, *LEGEND_COLUMNS], zooms, mercator=mercator)
    )
    tile_path = F.format_string("%d/%d/%d.png", "zoom", "tile_x", "tile_y")
    legend = F.to_json(F.struct(*LEGEND_COLUMNS, F.lit(list(VIRIDIS)).alias("colors")))
    legends = tiles.select(build_file_columns(F.lit("legend.json"), legend)).distinct()
    run_for_side_effects(
        save_files(
            tiles.select(build_file_columns(tile_path, F.col("png"))).union(legends)
        )
    )
    return tiles
