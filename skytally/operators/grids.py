"""Temperature aggregation and interpolation on regular longitude/latitude grids."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import as_column, clamp
from skytally.functions.sphere import (
    EARTH_RADIUS_KM,
    great_circle_distance,
    to_cartesian,
)
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.groups import spread
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.means import location_means

CELLS_PER_DEGREE = 2
SURFACE_COLUMNS = 360 * CELLS_PER_DEGREE
SURFACE_ROWS = 180 * CELLS_PER_DEGREE


def temperature_points(monthly: DataFrame) -> DataFrame:
    """Return the mappable locations, with the mean of their monthly temperatures as ``value``."""
    means = location_means(monthly, ["temperature"])
    return filter_mappable(means.selectExpr(*LOCATION_COLUMNS, "temperature AS value"))


def bin_points(points: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Compute the count, mean, min and max value per grid cell, for each cell size in degrees."""
    cell_size = F.col("cell_size")
    return (
        points.withColumn("cell_size", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            cell_size,
            F.floor(F.col("x") / cell_size).cast("int").alias("cell_x"),
            F.floor(F.col("y") / cell_size).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("n_locations"),
            F.avg("value").alias("value"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def area_cell(degrees: int = 5) -> dict[str, Column]:
    """Return expressions for a point's grid ``row``, ``column`` and relative ``cell_area``."""
    row = F.least(F.floor(F.col("y") / degrees), F.lit(math.ceil(90 / degrees) - 1))
    column = F.least(F.floor(F.col("x") / degrees), F.lit(math.ceil(180 / degrees) - 1))
    return {
        "row": row,
        "column": column,
        "cell_area": F.cos(F.radians((row + 0.5) * degrees)),
    }


def area_weighted_means(monthly: DataFrame, degrees: int = 5) -> DataFrame:
    """Compute monthly hemispheric and global temperatures, weighting populated cells by area."""
    cell_columns = area_cell(degrees)
    cells = (
        filter_mappable(monthly)
        .withColumns(cell_columns)
        .groupBy("month", *cell_columns)
        .agg(
            F.count("*").alias("n_locations"), F.avg("temperature").alias("temperature")
        )
    )
    hemisphere = F.when(F.col("row") >= 0, "north").otherwise("south")
    return (
        cells.withColumn("area", F.explode(F.array(hemisphere, F.lit("globe"))))
        .groupBy("month", "area")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_locations").alias("n_locations"),
            F.expr("sum(cell_area * temperature) / sum(cell_area)").alias(
                "temperature"
            ),
        )
    )


def cell_centre(index: Column | str) -> Column:
    """Return the centre longitude of a surface column, or the centre latitude of a row."""
    return (as_column(index) + 0.5) / CELLS_PER_DEGREE


def wrap_column(index: Column) -> Column:
    """Wrap a surface column index around the date line."""
    half_columns = SURFACE_COLUMNS // 2
    return (F.pmod(index + half_columns, F.lit(SURFACE_COLUMNS)) - half_columns).cast(
        "int"
    )


def interpolate_surface(
    points: DataFrame, within: Sequence[str] = (), radius_km: float = 150.0
) -> DataFrame:
    """Interpolate points onto a half-degree grid using inverse-distance-squared weighting.

    Each point is exploded to the cells within ``radius_km`` and aggregated by cell, which avoids
    a join and combines dense regions map-side. Distances are clamped to a minimum of 1 km.
    """
    radius_rad = radius_km / EARTH_RADIUS_KM * (1 + 1e-6)

    def get_index_bounds(
        centre_col: str, radius_deg: Column | float
    ) -> tuple[Column, Column]:
        low = F.col(centre_col) - radius_deg
        high = F.col(centre_col) + radius_deg
        return F.floor(low * CELLS_PER_DEGREE), F.floor(high * CELLS_PER_DEGREE)

    half_rows = SURFACE_ROWS // 2
    row_bounds = [
        clamp(row, -half_rows, half_rows - 1).cast("int")
        for row in get_index_bounds("y", math.degrees(radius_rad))
    ]
    # Longitude extent from the spherical law of cosines. Near a pole it can span whole grid rows.
    point_lat = F.radians("y")
    cell_lat = F.radians(cell_centre("cell_y"))
    cos_dlon = (math.cos(radius_rad) - F.sin(point_lat) * F.sin(cell_lat)) / (
        F.cos(point_lat) * F.cos(cell_lat)
    )
    west, east = get_index_bounds("x", F.degrees(F.acos(clamp(cos_dlon, -1.0, 1.0))))
    column_indices = F.sequence(west, F.least(east, west + SURFACE_COLUMNS - 1))
    distance = great_circle_distance(
        "point", to_cartesian(cell_centre("cell_x"), cell_centre("cell_y"))
    )
    return (
        spread(points, *within, *LOCATION_COLUMNS)
        .select(*within, "x", "y", "value", to_cartesian().alias("point"))
        .withColumn("cell_y", F.explode(F.sequence(*row_bounds)))
        .withColumn("column", F.explode(column_indices))
        .withColumn("cell_x", wrap_column(F.col("column")))
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius_km)
        .withColumn("weight", 1 / F.greatest("distance", F.lit(1.0)) ** 2)
        .groupBy(*within, "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_sources"),
            F.expr("sum(weight * value) / sum(weight)").alias("value"),
        )
    )
