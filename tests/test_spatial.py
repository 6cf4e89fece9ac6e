"""Test spatial searches against all-pairs SQL on dense and sparse data, and contour geometry."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from skytally.operators.contours import contour_lines
from skytally.operators.grids import interpolate_surface
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.proximity import _join_cubes
from skytally.queries import spatial
from skytally.queries.catalog import load_reference_sql
from skytally.queries.inputs import read_monthly
from tests.by_hand import group_by
from tests.compare import assert_matches_sql
from tests.samples import NOON, make_observation, write_tables

DEGREES_PER_KM = 180 / math.pi / 6371


def write_location_tables(folder, locations) -> str:
    rng = random.Random(3)
    rows = [
        make_observation(
            NOON + dt.timedelta(day), rng.randrange(90), at=location, station=str(n)
        )
        for n, location in enumerate(locations)
        for day in rng.sample([0, 1, 2, 40], 3)
    ]
    return write_tables(folder, observations=rows)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    rng = random.Random(4)

    def sample_points(count, lat, lon, span):
        return [
            (round(lat + rng.random() * span, 6), round(lon + rng.random() * span, 6))
            for _ in range(count)
        ]

    dense = sample_points(150, 48, 2, 0.02)
    colocated = sample_points(20, 48, 2, 0.00003)
    sparse = sample_points(40, -85, -85, 170)
    format_variants = [("10." + "0" * n, "20") for n in range(12)]
    poles = [(lat, lon) for lat in (90, 89.95, -89.9) for lon in range(-180, 181, 60)]
    date_line_chain = [(-20, (359 + n * 0.14) % 360 - 180) for n in range(25)]
    # Two dense rows of points a few metres beyond the merge distance, and two just within it.
    borderline = [
        (lat, lon + n * 0.002)
        for lon, gap_km in ((100, 15.003), (110, 14.9999))
        for lat in (0, gap_km * DEGREES_PER_KM)
        for n in range(25)
    ]
    locations = [
        *dense,
        *colocated,
        *sparse,
        *format_variants,
        *poles,
        *date_line_chain,
        *borderline,
    ]
    return write_location_tables(tmp_path_factory.mktemp("crowded"), locations)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        spatial.nearest_locations,
        spatial.neighbour_agreement,
        spatial.merge_nearby_locations,
        spatial.interpolated_surface,
    ],
)
def test_spatial_searches_match_reference_sql(spark, crowded, query):
    assert_matches_sql(
        query(spark, crowded), load_reference_sql()[query.__name__], crowded
    )


@pytest.mark.parametrize("places", [[(1, 1)], [(0, 0), (1, 179), (-80, 3)]])
def test_nearest_locations_handles_single_or_distant_locations(spark, tmp_path, places):
    folder = write_location_tables(tmp_path, places)
    result_df = spatial.nearest_locations(spark, folder)
    assert_matches_sql(result_df, load_reference_sql()["nearest_locations"], folder)


def test_cube_join_salts_skewed_join_keys(spark):
    indexed_df = spark.range(4_100).selectExpr(
        "string(id) AS lat",
        "'2' AS lon",
        "9 AS level",
        "greatest(id - 3999, 0) AS cube",
    )
    probes_df = spark.createDataFrame([(9, 0), (9, 7)], "level int, cube long")
    joined_df = _join_cubes(probes_df, indexed_df)
    assert joined_df.agg(F.count("*"), F.count_distinct("lat")).first() == (
        4_001,
        4_001,
    )
    assert (
        joined_df.groupBy("level", "cube", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 700
    )


def trace(spark, values: dict, levels) -> list[list]:
    cells = [
        ((x + 360) % 720 - 360, y, float(value)) for (x, y), value in values.items()
    ]
    surface_df = spark.createDataFrame(cells, "cell_x int, cell_y int, value double")
    vertices = (
        contour_lines(surface_df, levels=levels)
        .orderBy("level", "line", "pos")
        .collect()
    )
    return list(group_by(vertices, lambda vertex: (vertex.level, vertex.line)).values())


def test_linear_gradient_gives_straight_open_contours_with_higher_values_on_the_left(
    spark,
):
    lines = trace(
        spark, {(x, y): 10 * x for x in range(3) for y in range(4)}, [2.5, 15, 99]
    )
    assert [[(vertex.x, vertex.y) for vertex in line] for line in lines] == [
        [(x, y) for y in (1.75, 1.25, 0.75, 0.25)] for x in (0.375, 1.0)
    ]
    assert not any(line[0].closed for line in lines)


def test_peak_on_date_line_gives_one_closed_contour(spark):
    surface = {
        (360 + x, y): -math.hypot(x, y) for x in range(-8, 9) for y in range(-8, 9)
    }
    [ring] = trace(spark, surface, [-5.5])
    assert ring[0].closed and (ring[0].x, ring[0].y) == pytest.approx(
        (ring[-1].x, ring[-1].y)
    )
    for vertex in ring:
        assert math.hypot(vertex.x % 360 - 180.25, vertex.y - 0.25) == pytest.approx(
            2.75, abs=0.02
        )


@pytest.mark.parametrize(
    ("level", "cut_off"), [(4, {(1, 0), (0, 1)}), (6, {(0, 0), (1, 1)})]
)
def test_saddle_ambiguity_is_resolved_by_midpoint_value(spark, level, cut_off):
    lines = trace(spark, {(0, 0): 10, (1, 0): 0, (1, 1): 10, (0, 1): 0}, [level])
    assert {
        (round((a.x + b.x) / 2), round((a.y + b.y) / 2)) for a, b in lines
    } == cut_off


def test_isotherm_levels_match_interpolated_surface(spark, typical):
    points_df = filter_mappable(read_monthly(spark, typical)).withColumnRenamed(
        "temperature", "value"
    )
    surface = {
        tuple(row[:3]): row.value
        for row in interpolate_surface(points_df, ["month"]).collect()
    }
    vertices = spatial.isotherm_lines(spark, typical).collect()
    assert len(vertices) > 100
    for vertex in vertices:
        x, y = round(vertex.x * 2 - 0.5, 9), round(vertex.y * 2 - 0.5, 9)
        low, high = (
            surface[vertex.month, (round_fn(x) + 360) % 720 - 360, round_fn(y)]
            for round_fn in (math.floor, math.ceil)
        )
        assert low + (high - low) * (x % 1 + y % 1) == pytest.approx(
            vertex.level, abs=1e-6
        )
