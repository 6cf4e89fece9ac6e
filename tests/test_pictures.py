"""Test heatmap rendering and the PNG files it writes."""

import tracemalloc
import zlib

import numpy as np
import pytest

from skytally.drawing import figure, png
from skytally.drawing.colors import to_color_indexes, build_palette
from skytally.layout import TEMPERATURE, WIND_SPEED
from skytally.plans.images import publish_images, with_rendered_colors
from skytally.queries import jobs
from tests.compare import assert_same_rows
from tests.samples import create_df

VIEW = figure.View("Map", lo=0.0, hi=1.0, mid_x=0.0, mid_y=0.0, scale=10.0)


def test_palette_colors_round_trip_to_within_one_index():
    assert (abs(to_color_indexes(build_palette()) - np.arange(256)) <= 1).all()


def test_png_has_valid_chunk_checksums_and_round_trips():
    image = np.random.default_rng(0).integers(0, 256, (3, 5, 4), np.uint8)
    content = png.encode(image)
    offset = 8
    chunk_types = []
    while offset < len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        assert zlib.crc32(content[offset + 4 : end]) == int.from_bytes(
            content[end : end + 4]
        )
        chunk_types.append(content[offset + 4 : offset + 8])
        offset = end + 4
    assert content[:8] == b"\x89PNG\r\n\x1a\n" and chunk_types == [
        b"IHDR",
        b"IDAT",
        b"IEND",
    ]
    assert (png.decode(content) == image).all()


@pytest.mark.parametrize("n_markers", [0, 1, 60])
def test_markers_are_drawn_as_discs_with_later_markers_on_top(n_markers):
    rng = np.random.default_rng(0)
    px, py = np.divmod(rng.choice(1600, n_markers, replace=False), 40)
    px = px + figure.LEFT + 16
    py = py + figure.TOP + 16
    colors = rng.integers(0, 256, n_markers)
    expected = figure.draw(VIEW, px[:0], py[:0], colors[:0])
    rows, columns = np.ogrid[: figure.HEIGHT, : figure.WIDTH]
    for x, y, color in zip(px, py, colors):
        expected[np.hypot(columns - x, rows - y) <= 8.5] = build_palette()[color]
    assert (figure.draw(VIEW, px, py, colors) == expected).all()


def test_draw_and_decode_allocate_only_one_image_buffer():
    def measure_peak_bytes(action) -> int:
        tracemalloc.start()
        try:
            action()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    marker = np.array([[figure.MIDDLE_X], [figure.MIDDLE_Y], [7]])
    image = figure.draw(VIEW, *marker)
    content = png.encode(image)
    assert measure_peak_bytes(lambda: figure.draw(VIEW, *marker)) < 1.2 * image.nbytes
    assert measure_peak_bytes(lambda: png.decode(content)) < 1.2 * image.nbytes


def test_renders_duplicate_lines_and_skips_null_or_empty_lines(spark, tmp_path):
    low = "('1', '2', [[3]])"
    high = "('1', '2', [[4]])"
    texts = [
        (1, low),
        (1, low),
        (2, high),
        (2, high),
        (3, None),
        (4, ""),
        (5, "('', '2', [[3]])"),
    ]
    lines = [{"run_id": 1, "line_no": n, "line": text} for n, text in texts]
    markers_df = publish_images(
        create_df(spark, lines, "averages_lines"), str(tmp_path)
    )
    rendered_df = with_rendered_colors(markers_df).select(
        "line_no", "color_index", "shown_index"
    )
    assert_same_rows(rendered_df, 2 * [(1, 0, 255), (2, 255, 255)])


def test_each_image_is_scaled_to_its_points_and_shows_topmost_markers(spark, tables):
    points = jobs.heatmap_from_averages(spark, tables).toPandas()
    points = points.query("abs(x) <= 180 and abs(y) <= 90 and color_index >= 0")
    rendered = jobs.heatmap_pictures(spark, tables).toPandas()
    joined = rendered.merge(points, on=["run_id", "line_no", "field", "color_index"])
    assert len(joined) == len(rendered) == len(points) > 0
    assert set(zip(joined["width"], joined["height"])) == {(1000, 500)}
    for _, markers in joined.sort_values("line_no").groupby(["run_id", "field"]):
        pixels = markers[["px", "py"]].to_numpy()
        coords = markers[["x", "y"]].to_numpy() * [1, -1]
        assert (pixels - 9 > [figure.LEFT, figure.TOP]).all()
        assert (pixels + 9 < [figure.RIGHT, figure.BOTTOM]).all()
        if np.ptp(coords, axis=0).any():
            scale = np.ptp(pixels, axis=0).max() / np.ptp(coords, axis=0).max()
            assert np.ptp(pixels - scale * coords, axis=0).max() <= 2
            assert (np.ptp(pixels, axis=0) >= [500, 250]).any()
        overlaps = np.hypot(*(pixels[:, None] - pixels).T) <= 8.5
        topmost_colors = [
            markers["color_index"].to_numpy()[mask][-1] for mask in overlaps
        ]
        assert (abs(markers["shown_index"] - topmost_colors) <= 1).all()


def test_rerun_overwrites_only_images_with_the_same_run_id(spark, tmp_path):
    def publish(run_id, *texts):
        lines = [
            {"run_id": run_id, "line_no": n, "line": text}
            for n, text in enumerate(texts, 1)
        ]
        publish_images(create_df(spark, lines, "averages_lines"), str(tmp_path))

    publish(
        1, "('1', '2', [[3, 4]])", "('91', '2', [[3]])", "('1', '2', [[nan]])", "junk"
    )
    publish(2, "('1', '2', [[3, 4]])")
    publish(2, "('1', '2', [[3]])")
    paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("pictures/*/*")
    )
    expected = [(1, TEMPERATURE), (1, WIND_SPEED), (2, TEMPERATURE)]
    assert paths == [
        f"pictures/run_id={n}/{field}_heatmap_plot.png" for n, field in expected
    ]
    skipped_df = spark.read.parquet(f"{tmp_path}/undrawn_points").select(
        "run_id", "line_no", "reason"
    )
    assert_same_rows(skipped_df, [(1, 2, "not_mappable"), (1, 3, "no_value")])

    image = png.decode((tmp_path / paths[0]).read_bytes())
    colors = to_color_indexes(image)
    black_mask = (image[..., :3] == 0).all(axis=2)
    assert (colors[:, : figure.RIGHT] == 0).sum() == 225
    assert len(np.unique(colors[:, figure.BAR_LEFT + 5])) > 250
    assert (
        black_mask[: figure.TOP - 5].any()
        and black_mask[:, figure.BAR_RIGHT + 8 :].any()
    )
