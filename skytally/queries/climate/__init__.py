"""Time series and climate statistics."""

from pyspark.sql import DataFrame, SparkSession

from skytally.layout import CODED_FIELDS
from skytally.operators import climate, series
from skytally.queries.inputs import read_monthly, read_timed


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily min, max and mean temperature and mean wind speed per location."""
    return climate.daily_summaries(read_timed(spark, folder))


def diurnal_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the typical diurnal temperature cycle per location and season."""
    return climate.diurnal_cycle(read_timed(spark, folder))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each monthly mean with the location's normal for that calendar month."""
    return climate.monthly_anomalies(read_monthly(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample temperatures to an hourly grid, filling gaps of up to six hours."""
    return series.hourly_series(read_timed(spark, folder))


def rolling_day_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 24-hour temperature mean and range at every report time."""
    return series.trailing_means(read_timed(spark, folder))


def heat_and_frost_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive hot days or frost days."""
    return climate.temperature_spells(read_timed(spark, folder))


def monthly_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly heating and cooling degree days, with year-to-date totals."""
    return climate.degree_days(read_timed(spark, folder))


def monthly_wind_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean wind vectors, since an arithmetic mean of directions is meaningless."""
    return climate.wind_vectors(read_timed(spark, folder, "HourlyWindDirection"))


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly precipitation per station without double-counting any hour."""
    return climate.precipitation_totals(
        read_timed(spark, folder, "HourlyPrecipitation")
    )


def coded_field_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly frequencies of sky and weather codes."""
    return climate.code_frequencies(read_timed(spark, folder, *CODED_FIELDS))
