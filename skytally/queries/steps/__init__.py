"""Individual job steps, exposed as queries so that each step's output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import format_month, parse_time
from skytally.layout import COLUMNS, HOURLY_FIELDS, TEMPERATURE, match_hourly_fields
from skytally.operators import readings
from skytally.operators.means import STANDARD_FIELDS, monthly_means
from skytally.queries.inputs import read_observations, read_timed
from skytally.sources import result_text, station_csv
from skytally.sources.landing import land_station_files
from skytally.sources.tables import read_repartitioned
from skytally.storage.scratch import checkpoint_reliably, create_scratch_folder


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 125 raw columns of every data row in the station file folders."""
    root = create_scratch_folder(spark, "files")
    land_station_files(read_repartitioned(spark, folder, "station_files"), root)
    return station_csv.scan_observations(spark, root).selectExpr("file_year", *COLUMNS)


def scan_year(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Return one year's monthly mean temperatures. Partition pruning skips other years' files."""
    root = create_scratch_folder(spark, "files")
    land_station_files(read_repartitioned(spark, folder, "station_files"), root)
    year_df = station_csv.scan_observations(spark, root).filter(
        F.col("file_year") == year
    )
    return monthly_means(readings.timed_rows(year_df), ["temperature"])


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the identifying columns of each observation, excluding repeated header rows."""
    return readings.data_rows(
        read_observations(spark, folder), "file_year", "received_at"
    )


def location_readings(
    spark: SparkSession, folder: str, patterns: tuple[str, ...] = (TEMPERATURE,)
) -> DataFrame:
    """Return each data row's location, DATE and the raw hourly fields that match the patterns."""
    df = readings.data_rows(
        read_observations(spark, folder), *match_hourly_fields(patterns)
    )
    return df.drop("station")


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and successfully parsed rows per DATE format, with digits masked as 9."""
    dates_df = readings.data_rows(read_observations(spark, folder)).select(
        F.translate("date_text", "012345678", "9" * 9).alias("spelling"),
        parse_time("date_text").alias("obs_time"),
    )
    return dates_df.groupBy("spelling").agg(
        F.count("*").alias("n_rows"),
        F.count("obs_time").alias("n_times"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
    )


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per year folder and month, which exposes rows stored under the wrong year."""
    typed_df = readings.typed_rows(read_observations(spark, folder), "file_year")
    by_month = typed_df.groupBy("file_year", format_month("obs_time").alias("month"))
    return by_month.agg(F.count("*").alias("n_rows"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hourly field's distinct raw values, with their counts and parsed numbers."""
    df = readings.drop_header_rows(read_observations(spark, folder))
    return readings.cell_counts(df, [], HOURLY_FIELDS)


def write_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly temperature and wind means as sharded averages text and read them back.

    Locations that the text format cannot represent are written to ``<output>/quarantine``.
    """
    monthly_df = checkpoint_reliably(monthly_means(read_timed(spark, folder)))
    output = output or create_scratch_folder(spark, "results")
    text_df, rejected_df = result_text.averages_lines(monthly_df, STANDARD_FIELDS)
    text_df.write.text(f"{output}/averages")
    rejected_df.write.parquet(f"{output}/quarantine")
    lines_df = spark.read.schema("line string").text(f"{output}/averages")
    return result_text.parse_named_averages(lines_df, STANDARD_FIELDS, strict=True)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored averages text into one row per line and month, with a column per field."""
    lines_df = read_repartitioned(spark, folder, "averages_lines")
    return result_text.parse_named_averages(lines_df, STANDARD_FIELDS)
