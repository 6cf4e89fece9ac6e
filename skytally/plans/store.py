"""Observation tables, partitioned by year so that reads benefit from partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import number
from skytally.layout import CODED_FIELDS, COLUMNS, HOURLY_FIELDS, LOCATION_COLUMNS
from skytally.operators.groups import materialize_with_size
from skytally.operators.readings import drop_header_rows
from skytally.sources.station_csv import (
    get_valid_rows,
    read_station_files,
    get_folder_rejects,
    list_station_files,
    scan_observations,
    validate_cells,
    list_available_years,
)
from skytally.sources.tables import table_path
from skytally.storage.files import qualified
from skytally.storage.partitions import read_back, replace_partitions
from skytally.storage.scratch import staged

STORED_COLUMNS = ("ELEVATION", "NAME", "REPORT_TYPE", *HOURLY_FIELDS)


def typed_observations(df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Cast timestamped rows with `STORED_COLUMNS` to the table schema, keeping codes as strings."""
    return df.select(
        *lineage_columns,
        "station",
        "obs_time",
        *LOCATION_COLUMNS,
        number("ELEVATION").alias("elevation"),
        F.col("NAME").alias("name"),
        F.col("REPORT_TYPE").alias("report_type"),
        *[
            field if field in CODED_FIELDS else number(field).alias(field)
            for field in HOURLY_FIELDS
        ],
    )


def load_store(
    spark: SparkSession,
    root: str,
    output: str,
    years: Sequence[int] | None = None,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Load ``<root>/<year>/*.csv`` into a typed table and return the full table.

    Overwrites the year partitions in ``<output>/observations`` and ``<output>/quarantine``.
    ``origins`` optionally maps each ``file`` under the root to its source ``url``, which defaults
    to the file's path.
    """
    years = list_available_years(root) if years is None else years
    listing = list_station_files(spark, root, years)
    raw_rows = read_station_files(spark, root, years, STORED_COLUMNS)
    with staged(validate_cells(raw_rows, STORED_COLUMNS)) as validated:
        replace_partitions(
            get_folder_rejects(validated, listing),
            f"{output}/quarantine",
            "year",
            years,
        )
        valid_rows, url = get_valid_rows(validated), F.concat_ws(
            "/", F.lit(qualified(root)), "file"
        )
        if origins is not None:
            valid_rows = valid_rows.join(
                materialize_with_size(origins).as_lookup(), "file", "left"
            )
            url = F.coalesce("url", url)
        observations = typed_observations(
            valid_rows.withColumn("url", url), "year", "url"
        )
        replace_partitions(observations, f"{output}/observations", "year", years)
    return read_back(observations, f"{output}/observations")


def import_observations(
    spark: SparkSession, root: str, data_folder: str, years: Sequence[int] | None = None
) -> None:
    """Import ``<root>/<year>/*.csv`` into the raw ``observations`` table in ``data_folder``.

    Sets ``received_at`` to the current time. Partitions for other years are left unchanged.
    """
    years = list_available_years(root) if years is None else years
    rows = scan_observations(spark, root, years).withColumn(
        "received_at", F.localtimestamp()
    )
    replace_partitions(
        rows, table_path(data_folder, "observations"), "file_year", years
    )


def store_raw(observations: DataFrame, table: str) -> None:
    """Write the data rows' 125 columns unchanged, overwriting the input's file-year partitions."""
    rows = drop_header_rows(observations).selectExpr("file_year AS year", *COLUMNS)
    replace_partitions(rows, table, "year")


def read_raw(spark: SparkSession, table: str, years: Sequence[int]) -> DataFrame:
    """Read the given years from a table written by `store_raw`."""
    schema = "".join(f"{name} string, " for name in COLUMNS) + "year int"
    return (
        spark.read.schema(schema).parquet(table).filter(F.col("year").isin(list(years)))
    )
