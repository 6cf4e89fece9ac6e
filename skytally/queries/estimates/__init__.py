"""Approximate aggregations, sampling, statistical fits and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.layout import HOURLY_FIELDS, LOCATION_COLUMNS
from skytally.models import breakpoints, levels, patterns, predictions, seasons
from skytally.operators import estimates
from skytally.operators.readings import timed_rows
from skytally.queries.inputs import read_monthly, read_observations, read_timed


def approx_field_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of every hourly field, for colour scales robust to outliers."""
    return estimates.field_quantiles(read_timed(spark, folder, *HOURLY_FIELDS))


def approx_network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct stations, locations and station-hours per month, per year and overall."""
    return estimates.network_coverage(read_timed(spark, folder))


def sampled_monthly_estimates(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Estimate the network's monthly mean temperature from a 10% random sample of the readings."""
    row_id = F.xxhash64("_metadata.file_name", "_metadata.row_index", "STATION", "DATE")
    observations = timed_rows(
        read_observations(spark, folder).withColumn("row_id", row_id), "row_id"
    )
    return estimates.sampled_means(observations, F.col("row_id"), seed=seed)


def gap_adjusted_location_means(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust location means for missing months, avoiding a warm bias in summer-only records."""
    return levels.gap_adjusted_means(read_monthly(spark, folder))


def seasonal_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each location's level, trend and annual amplitude."""
    return seasons.seasonal_trend_fit(read_monthly(spark, folder))


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations into five climate zones by their seasonal temperatures."""
    return seasons.climate_zones(read_monthly(spark, folder))


def impute_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Predict temperatures from 2023 onwards using dew point and humidity."""
    return predictions.impute_temperatures(read_observations(spark, folder))


def predict_unmeasured_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each monthly mean with its location held out from training."""
    return predictions.predict_locations(read_observations(spark, folder))


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily mean temperatures one day ahead, from 2023 onwards."""
    return predictions.forecast_next_day(read_timed(spark, folder))


def anomaly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three anomaly patterns as map rows per location and index rows per month."""
    maps, indexes = patterns.anomaly_patterns(read_monthly(spark, folder))
    combined = maps.withColumn("kind", F.lit("map")).unionByName(
        indexes.withColumn("kind", F.lit("index")), allowMissingColumns=True
    )
    return combined.select(
        "pattern", "explained", "kind", *LOCATION_COLUMNS, "x", "y", "month", "value"
    )


def station_breakpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and remove persistent level shifts in each station's monthly series."""
    return breakpoints.homogenize(read_timed(spark, folder))
