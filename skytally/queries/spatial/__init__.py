"""Spatial queries: nearest neighbours, site clustering, interpolation and isotherms."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import grids, proximity, sites
from skytally.operators.contours import contour_lines
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.readings import data_rows
from skytally.queries.inputs import read_monthly, read_observations, read_timed


def nearest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each location's five nearest neighbours, with no distance limit."""
    return proximity.nearest_locations(data_rows(read_observations(spark, folder)))


def neighbour_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bias and correlation of daily temperatures between locations at most 50 km apart."""
    return proximity.neighbour_agreement(read_timed(spark, folder))


def merge_nearby_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations with reformatted, moved or adjacent coordinates into sites."""
    return sites.merge_nearby_locations(data_rows(read_observations(spark, folder)))


def interpolated_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the long-term mean temperature onto a half-degree grid."""
    return grids.interpolate_surface(
        grids.temperature_points(read_monthly(spark, folder))
    )


def isotherm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of isotherms at five-degree intervals on each month's surface."""
    points = filter_mappable(read_monthly(spark, folder)).withColumnRenamed(
        "temperature", "value"
    )
    return contour_lines(grids.interpolate_surface(points, ["month"]), ["month"])
