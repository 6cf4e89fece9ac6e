"""Parse raw text into validated, typed rows."""

from pyspark.sql import DataFrame, SparkSession

from skytally.layout import (
    DEW_POINT,
    HUMIDITY,
    LOCATION_COLUMNS,
    TEMPERATURE,
    WIND_SPEED,
)
from skytally.operators import readings
from skytally.plans import exports, store
from skytally.sources.landing import land_station_files, landed_file_path
from skytally.sources.result_text import explode_averages
from skytally.sources.station_csv import audit_files, parse_lines
from skytally.sources.tables import read_repartitioned, read_table
from skytally.storage.scratch import create_scratch_folder

_RAW_COLUMNS = (
    "STATION AS station",
    "DATE AS date_text",
    "LATITUDE AS lat",
    "LONGITUDE AS lon",
)


def parse_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct CSV line into its kind, cell count and selected fields."""
    lines = (
        read_table(spark, folder, "csv_lines")
        .select("file_id", "line_no", "line")
        .distinct()
    )
    return parse_lines(
        lines, ["NAME", TEMPERATURE, "REM", "WindEquipmentChangeDate"]
    ).selectExpr(
        "file_id",
        "line_no",
        "kind",
        "n_cells",
        *_RAW_COLUMNS,
        "NAME AS name",
        f"{TEMPERATURE} AS temperature_text",
        "REM AS rem",
        "WindEquipmentChangeDate AS wind_change_date",
    )


def audit_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each downloaded file's response, header, line structure and timestamps."""
    return audit_files(read_repartitioned(spark, folder, "station_files"))


def load_observation_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station files from year folders into the typed store, and read it back."""
    landing_dir = create_scratch_folder(spark, "files")
    land_station_files(read_repartitioned(spark, folder, "station_files"), landing_dir)
    source_urls = read_table(spark, folder, "station_files").select(
        landed_file_path().alias("file"), "url"
    )
    stored = store.load_store(
        spark, landing_dir, create_scratch_folder(spark, "store"), origins=source_urls
    )
    return stored.selectExpr(
        "year",
        "url",
        "station",
        "obs_time",
        *LOCATION_COLUMNS,
        "name",
        "report_type",
        f"{TEMPERATURE} AS temperature",
        f"{DEW_POINT} AS dew_point",
        f"{HUMIDITY} AS humidity",
        f"{WIND_SPEED} AS wind_speed",
    )


def select_year(
    spark: SparkSession, folder: str, years: tuple[int, ...] = (2023,)
) -> DataFrame:
    """Store all raw observations partitioned by year, and read only the given years."""
    table_path = create_scratch_folder(spark, "store")
    store.store_raw(read_table(spark, folder, "observations"), table_path)
    selected = store.read_raw(spark, table_path, years)
    return selected.selectExpr(
        "year", *_RAW_COLUMNS, f"{TEMPERATURE} AS temperature_text"
    )


def monthly_readings(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse each data row's timestamp, month and values. If strict, an invalid DATE fails the job."""
    return readings.monthly_readings(read_table(spark, folder, "observations"), strict)


def read_averages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored averages text into one typed row per value."""
    lines = read_repartitioned(spark, folder, "averages_lines")
    values = explode_averages(
        exports.import_averages(lines, create_scratch_folder(spark, "averages"))
    )
    return values.select(
        "run_id", "line_no", "month_pos", "field_pos", *LOCATION_COLUMNS, "value"
    )
