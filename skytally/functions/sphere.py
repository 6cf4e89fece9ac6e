"""Spherical geometry helpers. ``x`` is longitude and ``y`` is latitude, both in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.cells import as_column, number

EARTH_RADIUS_KM = 6371.0


def parse_coordinates() -> dict[str, Column]:
    """Parse the ``lon`` and ``lat`` strings into ``x`` and ``y``, each null if not numeric."""
    return {"x": number("lon"), "y": number("lat")}


def has_valid_coordinates() -> Column:
    """Check whether ``x`` and ``y`` are a valid longitude and latitude. Never returns null."""
    return F.expr("coalesce(abs(x) <= 180 AND abs(y) <= 90, false)")


def to_cartesian(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Convert longitude and latitude to Earth-centered 3D Cartesian coordinates in km.

    Spatial searches use these coordinates to avoid special cases at the date line and the poles.
    """
    longitude, latitude = F.radians(x), F.radians(y)
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return F.array(
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        F.sin(latitude) * EARTH_RADIUS_KM,
    )


def chord_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance in km between two Cartesian points."""
    a, b = as_column(a), as_column(b)
    return F.sqrt(sum((a[axis] - b[axis]) ** 2 for axis in range(3)))


def great_circle_distance(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance in km between two Cartesian points."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_distance(a, b) / diameter, F.lit(1.0))) * diameter


def arc_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(distance_km / diameter, math.pi / 2))


def get_grid_cell(point: Column | str, side_km: Column | float) -> Column:
    """Return the cell containing a point, in a 3D grid with the given cell side length."""
    point = as_column(point)
    return F.struct(
        *[F.floor(point[n] / side_km).alias(axis) for n, axis in enumerate("ijk")]
    )


def get_neighboring_cells(
    point: Column | str, radius_km: Column | float, side_km: Column | float
) -> Column:
    """Return an array of all grid cells that may contain points within the search radius."""
    point = as_column(point)
    ranges = [
        F.sequence(
            F.floor((coord - radius_km) / side_km),
            F.floor((coord + radius_km) / side_km),
        )
        for coord in (point[0], point[1], point[2])
    ]

    def build_row(i: Column, j: Column) -> Column:
        return F.transform(
            ranges[2], lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k"))
        )

    def build_plane(i: Column) -> Column:
        return F.flatten(F.transform(ranges[1], lambda j: build_row(i, j)))

    return F.flatten(F.transform(ranges[0], build_plane))
