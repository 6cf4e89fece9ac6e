"""Readings and their means by location and month."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skytally.layout import HOURLY_FIELDS, LOCATION_COLUMNS, TEMPERATURE, WIND_SPEED
from skytally.operators import correlations, means, requests
from skytally.operators.readings import data_rows, location_histories, timed_rows
from skytally.sources.tables import read_table
from skytally.storage.partitions import write_table
from skytally.storage.scratch import create_scratch_table_path

MAX_LOGGED_REQUESTS = 20

log = logging.getLogger(__name__)


def readings_by_location(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each location's raw temperature and wind history, ordered by DATE."""
    observations = data_rows(
        read_table(spark, folder, "observations"), TEMPERATURE, WIND_SPEED
    )
    renamed = observations.withColumnsRenamed(
        {TEMPERATURE: "temperature_text", WIND_SPEED: "wind_text"}
    )
    histories = location_histories(renamed, ["temperature_text", "wind_text"])
    sorted_histories = histories.sortWithinPartitions(*LOCATION_COLUMNS, "pos")
    return write_table(
        sorted_histories, output or create_scratch_table_path(spark, "readings")
    )


def monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean temperature and wind speed per location and month."""
    return means.monthly_means(timed_rows(read_table(spark, folder, "observations")))


def monthly_series(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one nested record of ordered monthly means per location, and read it back."""
    series = means.monthly_series(monthly_means(spark, folder))
    return write_table(
        series, output or create_scratch_table_path(spark, "series")
    ).selectExpr(
        *LOCATION_COLUMNS,
        "series.month AS months",
        "series.temperature AS temperatures",
        "series.wind_speed AS wind_speeds",
    )


def location_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-term mean temperature and wind speed per location, weighting months equally."""
    return means.location_means(monthly_means(spark, folder))


def select_hourly_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly fields selected by each request, with their counts of numeric values."""
    observations = read_table(spark, folder, "observations")
    return requests.field_inventory(
        _read_and_check_requests(spark, folder), observations
    )


def requested_field_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly location means of the hourly fields selected by each request."""
    observations = read_table(spark, folder, "observations")
    return requests.requested_means(
        _read_and_check_requests(spark, folder), observations
    )


def field_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between hourly fields at each location."""
    observations = timed_rows(read_table(spark, folder, "observations"), *HOURLY_FIELDS)
    return correlations.field_correlations(observations)


def _read_and_check_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all requests, logging the count and first IDs of those that match no hourly field."""
    field_requests = read_table(spark, folder, "field_requests")
    unmatched = requests.unmatched_requests(field_requests)
    if count := unmatched.count():
        first_ids = [
            row.request_id
            for row in unmatched.orderBy("request_id").take(MAX_LOGGED_REQUESTS)
        ]
        log.error(
            "%d requests select no hourly field, starting with %s", count, first_ids
        )
    return field_requests
