"""Cluster locations into sites: connected components linked by proximity or shared stations."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.sphere import (
    chord_distance,
    arc_to_chord,
    get_grid_cell,
    get_neighboring_cells,
)
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.components import connected_components
from skytally.operators.groups import with_group_totals
from skytally.operators.proximity import with_position
from skytally.storage.scratch import checkpoint_reliably

SUBDIVISION_FACTOR = 8
POINT_SIZE_KM = 1e-9


def merge_nearby_locations(df: DataFrame, distance_km: float = 15.0) -> DataFrame:
    """Label each mappable location with its site's minimum location and location count.

    Grid cells are small enough that all locations in a cell are linked. The graph is built on
    cells, so its node count and degree are bounded by the Earth's surface regardless of density.
    """
    if distance_km < 0.02:
        raise ValueError("the linking distance must be at least 0.02 km")
    search_radius = arc_to_chord(distance_km)
    cell_size = search_radius / math.sqrt(3) * (1 - 1e-9)
    station_locations = with_position(
        df.select("station", *LOCATION_COLUMNS).distinct()
    )
    station_locations = checkpoint_reliably(
        station_locations.withColumn(
            "cell", _encode_cell_id(get_grid_cell("point", cell_size))
        )
    )
    with_min_cell = with_group_totals(
        station_locations, ["station"], LOCATION_COLUMNS, a=(F.min("cell"), F.min)
    )
    station_edges = with_min_cell.selectExpr("a", "cell AS b")
    edges = reduce(
        DataFrame.union,
        _find_connected_cells(station_locations, search_radius, cell_size),
        station_edges,
    )

    components = connected_components(edges).withColumnRenamed("node", "cell")
    members = (
        station_locations.select(*LOCATION_COLUMNS, "cell")
        .distinct()
        .join(components, "cell", "left")
        .select(*LOCATION_COLUMNS, F.coalesce("component", "cell").alias("site"))
    )
    sites = with_group_totals(
        members,
        ["site"],
        LOCATION_COLUMNS,
        lowest=(F.min(F.struct(*LOCATION_COLUMNS)), F.min),
        n_locations=(F.count("*"), F.sum),
    )
    return sites.selectExpr(
        *LOCATION_COLUMNS,
        "lowest.lat AS site_lat",
        "lowest.lon AS site_lon",
        "n_locations",
    )


def _encode_cell_id(cell: Column) -> Column:
    return (cell["i"] * 2**21 + cell["j"]) * 2**21 + cell["k"]


def _find_connected_cells(
    points: DataFrame, search_radius: float, cell_size: float
) -> list[DataFrame]:
    """Find cell pairs ``a`` and ``b`` linked by two points within ``search_radius`` of each other.

    One matching pair of points is enough, which avoids an all-pairs comparison. Two bounding boxes
    are linked if their sample points are within the radius, and pruned if the boxes themselves are
    not. Only unresolved pairs are subdivided, until none remain.
    """
    boxes = _bounding_boxes(points, cell_size, cell_size)
    centre = F.zip_with("box.low", "box.high", lambda low, high: (low + high) / 2)
    box_centres = boxes.select("box", centre.alias("centre"))
    # A box's diagonal is at most the search radius, so linked boxes have centres within twice that.
    probes = box_centres.select(
        F.col("box").alias("a"),
        F.explode(
            get_neighboring_cells("centre", 2 * search_radius, 4 * search_radius)
        ).alias("area"),
    )
    targets = box_centres.select(
        F.col("box").alias("b"),
        get_grid_cell("centre", 4 * search_radius).alias("area"),
    )
    pairs = probes.join(targets.hint("merge"), "area").filter("a.cell < b.cell")

    squared_distance_sql = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(3)
    )
    max_diagonal = F.greatest(
        chord_distance("a.low", "a.high"), chord_distance("b.low", "b.high")
    )
    edge_dfs = []
    while True:
        classified = checkpoint_reliably(
            pairs.filter(F.sqrt(F.expr(squared_distance_sql)) <= search_radius).select(
                F.col("a.cell").alias("a"),
                F.col("b.cell").alias("b"),
                F.col("a.cube").alias("parent_a"),
                F.col("b.cube").alias("parent_b"),
                (chord_distance("a.sample", "b.sample") <= search_radius).alias(
                    "linked"
                ),
                (max_diagonal > POINT_SIZE_KM).alias("divisible"),
            )
        )
        edge_dfs.append(classified.filter("linked").select("a", "b"))
        unresolved = classified.filter("divisible AND NOT linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return edge_dfs
        cells = unresolved.select(F.explode(F.array("a", "b")).alias("cell"))
        boxes = _bounding_boxes(
            points.join(cells, "cell", "left_semi"),
            cell_size,
            cell_size / SUBDIVISION_FACTOR,
        )
        cell_size /= SUBDIVISION_FACTOR
        pairs = unresolved.select("parent_a", "parent_b")
        for side in "ab":
            pairs = pairs.join(
                boxes.toDF(f"parent_{side}", side).hint("merge"), f"parent_{side}"
            )


def _bounding_boxes(
    points: DataFrame, parent_cell_size: float, cell_size: float
) -> DataFrame:
    """Return the bounding box, a sample point and the ``parent`` of each non-empty grid cell."""
    return (
        points.groupBy(
            "cell",
            get_grid_cell("point", parent_cell_size).alias("parent"),
            get_grid_cell("point", cell_size).alias("cube"),
        )
        .agg(
            F.expr("array(min(point[0]), min(point[1]), min(point[2])) AS low"),
            F.expr("array(max(point[0]), max(point[1]), max(point[2])) AS high"),
            F.min("point").alias("sample"),
        )
        .select(
            "parent", F.struct("cell", "cube", "low", "high", "sample").alias("box")
        )
    )
