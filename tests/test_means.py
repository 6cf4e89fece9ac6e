"""Test means, heatmap layers and tiles on small inputs with hand-computed expected results."""

import json

import numpy as np
import pytest

from skytally.drawing.colors import build_palette
from skytally.drawing.png import decode
from skytally.operators import heatmaps, means, requests
from skytally.operators.readings import monthly_readings, timed_rows
from skytally.plans.images import publish_tiles
from skytally.queries import maps
from tests.compare import assert_same_rows
from tests.samples import HEADER_ROW, create_df, make_observation

RESPELLED = ("40.50", "-74.0")
NORTH = ("61.2", "-150.0")
ROWS = [
    HEADER_ROW,
    make_observation("2023-01-01T00:51:00", 10, 4),
    make_observation("2023-01-15T12:51:00", "45s", 8),
    make_observation("2023-01-31T23:59:00", 20),
    make_observation("2023-02-01T00:00:00", "M", 3),
    make_observation("2023-02-02T00:00:00", None, 5),
    make_observation("2023-03-12T02:30:00", 60, "*"),
    make_observation("2023-01-20T06:00:00", 30, 12, station="B"),
    make_observation("2023-01-05T06:00:00", -4, 0, RESPELLED, "C"),
    make_observation("2024-01-05T06:00:00", 8, 2, RESPELLED, "C"),
    make_observation("2023-06-01T06:00:00", None, 7, NORTH, "D"),
]


@pytest.fixture
def monthly(spark):
    return means.monthly_means(timed_rows(create_df(spark, ROWS)))


def test_monthly_means(monthly):
    assert_same_rows(
        monthly,
        [
            ("40.5", "-74.0", "2023-01", 4, 20.0, 8.0),
            ("40.5", "-74.0", "2023-02", 2, None, 4.0),
            ("40.5", "-74.0", "2023-03", 1, 60.0, None),
            (*RESPELLED, "2023-01", 1, -4.0, 0.0),
            (*RESPELLED, "2024-01", 1, 8.0, 2.0),
            (*NORTH, "2023-06", 1, None, 7.0),
        ],
    )


def test_heatmap_weights_months_equally_and_leaves_null_values_uncolored(monthly):
    layer_df = heatmaps.heatmap(monthly, ["temperature"])
    assert_same_rows(
        layer_df.select("lat", "x", "value", "scaled", "color_index"),
        [
            ("40.5", -74.0, 40.0, 1.0, 255),
            ("40.50", -74.0, 2.0, 0.0, 0),
            ("61.2", -150.0, *[None] * 3),
        ],
    )


def test_strict_readings_skip_header_rows_and_raise_on_invalid_date(spark):
    assert (
        len(monthly_readings(create_df(spark, ROWS), strict=True).collect())
        == len(ROWS) - 1
    )
    with pytest.raises(Exception, match="DATE is not a time"):
        monthly_readings(
            create_df(spark, [make_observation("2023-01-01")]), strict=True
        ).collect()


def test_large_layers_are_nested_in_bounded_pages(spark):
    points_df = spark.range(10_000).selectExpr(
        "'f' AS field", "id AS pos", "id / 2 AS value"
    )
    layers_df = heatmaps.nest_layers(points_df, ["field"], "pos")
    assert sorted(len(row.points) for row in layers_df.collect()) == [1808, 4096, 4096]
    assert_same_rows(heatmaps.explode_layers(layers_df), points_df.collect())


def test_unmatched_requests_are_reported(spark):
    pattern_lists = [None, [], [None], ["S\N{KELVIN SIGN}y"], ["sky", None]]
    rows = [
        {"request_id": n, "patterns": patterns}
        for n, patterns in enumerate(pattern_lists)
    ]
    unmatched_df = requests.unmatched_requests(create_df(spark, rows, "field_requests"))
    assert sorted(row.request_id for row in unmatched_df.collect()) == [0, 1, 2, 3]


def test_tiles_blend_overlapping_markers_and_wrap_at_the_date_line(spark, tmp_path):
    points = [
        (0.0, 0.0, 0),
        (0.0, 0.0, 254),
        (180.0, 90.0, 255),
        (9.0, 9.0, None),
        (999.0, 0.0, 7),
    ]
    layer_df = spark.createDataFrame(
        points, "x double, y double, color_index int"
    ).selectExpr("*", "'../f' AS field", "'Map' AS title", "0D AS lo", "1D AS hi")
    publish_tiles(layer_df, ["field"], str(tmp_path), zooms=[0])
    assert (
        json.loads((tmp_path / "field=..%2Ff/legend.json").read_text())["title"]
        == "Map"
    )
    west_tile, east_tile = (
        decode((tmp_path / f"field=..%2Ff/0/{x}/0.png").read_bytes()) for x in (0, 1)
    )
    image = np.hstack([west_tile, east_tile])
    assert list(image[128, 256]) == list(build_palette()[127])
    assert list(image[0, 0]) == list(image[0, 511]) == [0xFD, 0xE7, 0x25, 0xFF]
    assert np.count_nonzero(image[..., 3]) == 37 + 22

    [tile] = publish_tiles(
        layer_df, ["field"], f"{tmp_path}/web", [0], mercator=True
    ).collect()
    assert tile.n_pixels == 37 and decode(tile.png)[128, 128, 3] == 255
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/web/undrawn_points").select("x", "reason"),
        [(180.0, "beyond_mercator"), (9.0, "no_value"), (999.0, "not_mappable")],
    )


def test_every_mappable_point_is_rendered_at_expected_pixel(spark, tables):
    tiles = maps.heatmap_tiles(spark, tables).filter("zoom = 0").collect()
    images = {(tile.field, tile.tile_x): decode(tile.png) for tile in tiles}
    points_df = maps.heatmap_layer(spark, tables).filter(
        "abs(x) <= 180 AND abs(y) <= 90"
    )
    for point in points_df.filter("scaled >= 0").collect():
        tile_x, pixel_x = divmod(int((point.x + 180) / 360 * 512) % 512, 256)
        pixel_y = min(int((90 - point.y) / 180 * 256), 255)
        assert images[point.field, tile_x][pixel_y, pixel_x, 3] == 255
