"""Schemas and readers for the raw tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skytally.layout import COLUMNS
from skytally.storage import files

SCHEMAS = {
    "observations": "".join(f"{name} string, " for name in COLUMNS)
    + "file_year int, received_at timestamp_ntz",
    "csv_lines": "file_id long, line_no long, landed_at timestamp_ntz, line string",
    "station_files": "url string, year int, status int, modified_at timestamp_ntz, content binary",
    "listing_pages": (
        "page_id long, year int, url string, fetched_at timestamp_ntz, status int, html string"
    ),
    "weather_archives": "archive_id long, year int, landed_at timestamp_ntz, content binary",
    "averages_lines": "run_id long, line_no long, line string",
    "field_requests": "request_id long, patterns array<string>",
}

SMALL_TABLE_BYTES = 256 << 20


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it across all cores if it is small.

    Text and file contents compress so well that one or two input splits can take minutes to parse.
    A larger table already has enough splits and is not shuffled.
    """
    df = read_table(spark, folder, name)
    if files.total_size(table_path(folder, name)) > SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, *df.columns[:2])
