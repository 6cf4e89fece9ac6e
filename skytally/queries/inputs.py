"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.means import monthly_temperatures
from skytally.operators.readings import timed_rows
from skytally.sources.tables import read_table


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw observations."""
    return read_table(spark, folder, "observations")


def read_timed(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Read typed observations that have a valid timestamp, plus any extra raw columns."""
    return timed_rows(read_observations(spark, folder), *extra_columns)


def read_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean temperature per location and month, excluding null means."""
    return monthly_temperatures(read_timed(spark, folder))
