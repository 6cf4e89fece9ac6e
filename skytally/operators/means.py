"""Monthly means and their per-location averages.

Rows are not deduplicated. Nulls are ignored per field, and an all-null group still yields a row.
``within`` lists additional grouping keys, such as an archive or a year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import number
from skytally.functions.times import to_day, format_month
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE

STANDARD_FIELDS = ("temperature", "wind_speed")


def aggregate_by_month(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, time: str = "obs_time"
) -> DataFrame:
    """Aggregate by the keys and ``month``. The month label is formatted per group, not per row."""
    month_start = F.trunc(to_day(time), "month").alias("month")
    return (
        df.groupBy(*keys, month_start)
        .agg(*aggregates)
        .withColumn("month", format_month("month"))
    )


def aggregate_by_day(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate timestamped rows by the keys and ``day``."""
    return df.groupBy(*keys, to_day("obs_time").alias("day")).agg(*aggregates)


def mean_columns(fields: Sequence[str]) -> list[Column]:
    """Return a mean expression for each field, aliased to the field name."""
    return [F.expr(f"avg({field}) AS {field}") for field in fields]


def finite_mean(field: str) -> Column:
    """Return an overflow-safe mean of a field, for outputs that cannot represent an overflow."""
    scaled_mean = f"avg({field} / pow(2, 64)) * pow(2, 64)"
    return F.expr(f"IF(abs(avg({field})) < double('inf'), avg({field}), {scaled_mean})")


def monthly_means(
    df: DataFrame, fields: Sequence[str] = STANDARD_FIELDS, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and numeric field means per location and month from timestamped rows."""
    return aggregate_by_month(
        df,
        [*within, *LOCATION_COLUMNS],
        F.count("*").alias("n_rows"),
        *mean_columns(fields),
    )


def monthly_temperatures(
    df: DataFrame, keys: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Compute monthly mean ``temperature`` and reading count ``n``, dropping all-null months."""
    monthly = aggregate_by_month(
        df, keys, *mean_columns(["temperature"]), F.count("temperature").alias("n")
    )
    return monthly.filter("n > 0")


def location_means(
    monthly: DataFrame,
    fields: Sequence[str] = STANDARD_FIELDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_months`` and the unweighted mean of the monthly means for each location."""
    n_months = F.count("*").alias("n_months")
    return monthly.groupBy(*within, *LOCATION_COLUMNS).agg(
        n_months, *mean_columns(fields)
    )


def monthly_series(
    monthly: DataFrame,
    fields: Sequence[str] = STANDARD_FIELDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Collect each location's monthly means into a ``series`` array sorted by month.

    The array grows by at most twelve elements per year, regardless of the number of readings.
    """
    series = F.sort_array(F.collect_list(F.struct("month", *fields)))
    return monthly.groupBy(*within, *LOCATION_COLUMNS).agg(series.alias("series"))


def raw_monthly_temperatures(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Parse ``temperature`` from raw timestamped rows and compute its `monthly_means`."""
    return monthly_means(
        df.withColumn("temperature", number(TEMPERATURE)), ["temperature"], within
    )
