"""Data quality checks on the observations used to compute the means."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import quality
from skytally.operators.clipping import clipped_means
from skytally.operators.readings import temperature_rows
from skytally.queries.inputs import read_observations, read_timed


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the values included in and excluded from the means, per year and hourly field."""
    return quality.field_profile(read_observations(spark, folder))


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data coverage per location and month, including missing months."""
    return quality.monthly_coverage(read_timed(spark, folder))


def cleaning_effect_on_means(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how duplicates, uneven reporting and dropped suspect values affect monthly means."""
    return quality.cleaning_effects(read_timed(spark, folder))


def suspect_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and stuck sensor readings, which parse as valid numbers but skew the means."""
    return quality.suspect_temperatures(
        temperature_rows(read_observations(spark, folder))
    )


def station_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's coordinate history."""
    return quality.station_location_history(read_timed(spark, folder))


def reconcile_monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile computed monthly means with the summaries reported by the stations."""
    return quality.reconcile_summaries(read_observations(spark, folder))


def clipped_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean temperatures, excluding outliers beyond three standard deviations."""
    return clipped_means(temperature_rows(read_observations(spark, folder)))


def contradictory_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find station-months with impossible readings, such as a dew point above the temperature."""
    return quality.count_rule_violations(read_observations(spark, folder))


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each month's arrival delays in days, to help choose a cutoff for late data."""
    return quality.delivery_delays(read_timed(spark, folder, "received_at"))
