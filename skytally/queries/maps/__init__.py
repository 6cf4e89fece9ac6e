"""Point layers and grids for map rendering."""

from pyspark.sql import DataFrame, SparkSession

from skytally.layout import HOURLY_FIELDS, TEMPERATURE, WIND_SPEED
from skytally.operators import grids, heatmaps
from skytally.operators.means import monthly_means
from skytally.operators.readings import data_rows, cast_numeric_fields
from skytally.plans.images import publish_tiles
from skytally.queries.inputs import read_monthly, read_observations, read_timed
from skytally.storage.partitions import write_partitioned
from skytally.storage.scratch import create_scratch_folder


def _field_means(
    spark: SparkSession, folder: str, fields: tuple[str, ...]
) -> DataFrame:
    return monthly_means(
        cast_numeric_fields(read_timed(spark, folder, *fields), fields), fields
    )


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's map point, flagging unmappable and overlapping points."""
    return heatmaps.geo_points(data_rows(read_observations(spark, folder)))


def field_layers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an ordered, nested layer of location means per hourly field and return it exploded."""
    layers = heatmaps.field_layers(
        _field_means(spark, folder, HOURLY_FIELDS), HOURLY_FIELDS
    )
    stored = write_partitioned(
        layers, output or create_scratch_folder(spark, "layers"), "field"
    )
    return heatmaps.explode_layers(stored)


def heatmap_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build temperature and wind maps over the full history, each with its own colour scale."""
    fields = (TEMPERATURE, WIND_SPEED)
    return heatmaps.heatmap(_field_means(spark, folder, fields), fields).drop(
        "n_rows", "n_months"
    )


def heatmap_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Render the temperature and wind maps as PNG tiles at four zoom levels."""
    points = heatmap_layer(spark, folder)
    return publish_tiles(
        points, ["field"], output or create_scratch_folder(spark, "tiles")
    )


def monthly_heatmap_frames(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly temperature maps with a shared colour scale, partitioned by month."""
    frames = heatmaps.monthly_frames(read_monthly(spark, folder))
    return write_partitioned(
        frames, output or create_scratch_folder(spark, "frames"), "month"
    )


def yearly_change_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-over-year temperature change per location."""
    return heatmaps.yearly_change(read_monthly(spark, folder))


def extreme_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten warmest and ten coldest locations of each month."""
    return heatmaps.extreme_locations(read_monthly(spark, folder))


def gridded_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the temperature map into grid cells of 1, 4 and 16 degrees."""
    return grids.bin_points(grids.temperature_points(read_monthly(spark, folder)))


def area_weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area-weighted monthly mean temperature per hemisphere and globally."""
    return grids.area_weighted_means(read_monthly(spark, folder))
