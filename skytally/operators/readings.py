"""Parse raw, all-string observations into rows with a location, timestamp and numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import number, evaluate_once, short_number
from skytally.functions.times import format_month, parse_time
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE, WIND_SPEED
from skytally.operators.groups import number_rows, number_small_groups

IDENTITY_COLUMNS = {
    "STATION": "station",
    "LATITUDE": "lat",
    "LONGITUDE": "lon",
    "DATE": "date_text",
}


def is_header() -> Column:
    """Return whether a row is a header. Concatenated files also contain headers mid-file."""
    return F.col("LATITUDE").eqNullSafe("LATITUDE")


def drop_header_rows(observations: DataFrame) -> DataFrame:
    """Drop header rows, keeping rows with a null latitude."""
    return observations.filter(~is_header())


def data_rows(observations: DataFrame, *columns: str) -> DataFrame:
    """Drop headers and select ``station``, ``lat``, ``lon``, ``date_text`` and raw ``columns``."""
    rename_exprs = [
        f"{raw_name} AS {alias}" for raw_name, alias in IDENTITY_COLUMNS.items()
    ]
    return drop_header_rows(observations).selectExpr(
        *rename_exprs, *dict.fromkeys(columns)
    )


def typed_rows(
    observations: DataFrame, *columns: str, strict: bool = False
) -> DataFrame:
    """Return `data_rows` with ``obs_time``, ``temperature`` and ``wind_speed``, null if missing.

    If ``strict`` is set, an unparseable DATE fails the job instead.
    """
    numeric_columns = {
        "temperature": short_number(TEMPERATURE),
        "wind_speed": short_number(WIND_SPEED),
    }
    return (
        data_rows(observations, TEMPERATURE, WIND_SPEED, *columns)
        .withColumn("obs_time", evaluate_once(parse_time("date_text", strict)))
        .withColumns(numeric_columns)
    )


def timed_rows(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the `typed_rows` with a non-null timestamp. This is the input to most operators."""
    return typed_rows(observations, *columns).filter("obs_time IS NOT NULL")


def temperature_rows(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the `timed_rows` with a non-null temperature."""
    readings = timed_rows(observations, *columns)
    return readings.withColumn(
        "temperature", evaluate_once(F.col("temperature"))
    ).dropna(subset="temperature")


def cast_numeric_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the raw strings in ``fields`` with their parsed numeric values."""
    return df.withColumns({field: number(field) for field in fields})


def cell_counts(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and parsed ``value`` of each raw ``cell``, per key and ``field``.

    Instrument readings have low cardinality, so aggregating first leaves little to parse or shuffle.
    """
    return (
        df.select(*keys, F.posexplode(F.array(*fields)).alias("place", "cell"))
        .groupBy(*keys, "place", "cell")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"field": F.get(F.lit(list(fields)), "place"), "value": number("cell")}
        )
        .select(*keys, "field", "cell", "n", "value")
    )


def monthly_readings(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Return every data row with its timestamp, month, temperature and wind speed."""
    return typed_rows(observations, strict=strict).select(
        *IDENTITY_COLUMNS.values(),
        "obs_time",
        format_month("obs_time").alias("month"),
        "temperature",
        "wind_speed",
    )


def location_histories(
    df: DataFrame,
    fields: Sequence[str],
    extra_keys: Sequence[str] = (),
    assume_small_groups: bool = False,
) -> DataFrame:
    """Number and count each location's raw readings, ordered by DATE string, then by value.

    The output has one row per reading, because a large history would not fit in a single row.
    Set ``assume_small_groups`` to skip hot key detection when every history fits in one task.
    """
    keys = [*extra_keys, *LOCATION_COLUMNS]
    order_by = ["date_text", *fields]
    add_row_numbers = number_small_groups if assume_small_groups else number_rows
    numbered = add_row_numbers(df.select(*keys, *order_by), keys, order_by)
    return numbered.select(
        *keys, "pos", F.col("group_size").alias("n_readings"), *order_by
    )
