"""Jobs that export and import results as text with one line per location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.layout import (
    LOCATION_COLUMNS,
    TEMPERATURE,
    WIND_SPEED,
    match_hourly_fields,
)
from skytally.operators.heatmaps import averages_heatmap, explode_layers, nest_layers
from skytally.sources.result_text import (
    averages_lines,
    parse_averages,
    format_readings_chunks,
)
from skytally.sources.station_csv import (
    read_station_files,
    get_folder_rejects,
    list_station_files,
    compute_means_and_rejects,
    validate_cells,
    list_available_years,
)
from skytally.storage.partitions import replace_partitions
from skytally.storage.scratch import staged
from skytally.storage.table_sets import TableSet
from skytally.storage.text_sink import write_lines


def export_readings(
    spark: SparkSession,
    root: str,
    output: str,
    years: Sequence[int] | None = None,
    patterns: Sequence[str] = (TEMPERATURE,),
) -> DataFrame:
    """Export each location's raw readings from ``<root>/<year>/*.csv`` as text, ordered by DATE.

    Rows without a timestamp are kept, and line length is unbounded. Overwrites the year partitions
    in ``<output>/readings`` and ``<output>/readings_quarantine``. Returns ``year`` and ``line``,
    read lazily from the output; Spark can only read back lines of up to 2 GB.
    """
    fields = match_hourly_fields(patterns)
    years = list_available_years(root) if years is None else years
    listing = list_station_files(spark, root, years)
    raw_rows = read_station_files(spark, root, years, fields)
    with staged(validate_cells(raw_rows, fields, keep_date_text=True)) as validated:
        is_malformed = F.col("reason").eqNullSafe("malformed")
        rejects = get_folder_rejects(validated.filter(is_malformed), listing)
        replace_partitions(rejects, f"{output}/readings_quarantine", "year", years)
        chunks = format_readings_chunks(
            validated.filter(~is_malformed), fields, ["year"]
        )
        write_lines(chunks, f"{output}/readings", "year", LOCATION_COLUMNS, years)
    return _read_text(spark, f"{output}/readings", years)


def export_averages(
    spark: SparkSession,
    root: str,
    output: str,
    years: Sequence[int] | None = None,
    patterns: Sequence[str] = (TEMPERATURE,),
    strict: bool = False,
) -> DataFrame:
    """Export each location's monthly means from ``<root>/<year>/*.csv`` as text, in month order.

    Overwrites the year partitions in ``<output>/averages`` and ``<output>/averages_quarantine``.
    Returns ``year`` and ``line``, read back from the output. In strict mode, an invalid DATE fails
    the job before any output is written.
    """
    fields = match_hourly_fields(patterns)
    years = list_available_years(root) if years is None else years
    listing = list_station_files(spark, root, years)
    validated = validate_cells(
        read_station_files(spark, root, years, fields), fields, strict
    )
    monthly, invalid_lines = compute_means_and_rejects(
        validated, fields, ["year"], ["file"]
    )
    lines, format_rejects = averages_lines(monthly, fields, ["year"])
    rejects = get_folder_rejects(invalid_lines, listing).unionByName(
        format_rejects, allowMissingColumns=True
    )
    replace_partitions(
        rejects.hint("rebalance"), f"{output}/averages_quarantine", "year", years
    )
    sorted_lines = lines.sortWithinPartitions("year", "line")
    replace_partitions(
        sorted_lines, f"{output}/averages", "year", years, file_format="text"
    )
    return _read_text(spark, f"{output}/averages", years)


def _read_text(spark: SparkSession, folder: str, years: Sequence[int]) -> DataFrame:
    lines = spark.read.schema("line string").text(folder)
    if "year" not in lines.columns:
        lines = lines.withColumn("year", F.lit(None).cast("int"))
    return lines.filter(F.col("year").isin(list(years)))


def import_averages(lines: DataFrame, output: str) -> DataFrame:
    """Parse averages text and overwrite each input run's quarantine with its malformed lines."""
    averages, malformed = parse_averages(lines)
    replace_runs(lines, output, quarantined_lines=malformed)
    return averages


def replace_runs(lines: DataFrame, output: str, **tables: DataFrame) -> TableSet:
    """Atomically replace the runs in ``lines`` across the given tables, preserving other runs."""
    table_set = TableSet(lines.sparkSession, output, "run_id")
    table_set.replace(lines, tables)
    table_set.publish()
    return table_set


def read_runs(spark: SparkSession, output: str, table: str = "layers") -> DataFrame:
    """Read the latest committed version of a table keyed by ``run_id``."""
    return TableSet(spark, output, "run_id").read(table)


def map_averages(
    lines: DataFrame, output: str, patterns: Sequence[str] = (TEMPERATURE, WIND_SPEED)
) -> DataFrame:
    """Build a heat map per run and field from averages text (``run_id``, ``line_no``, ``line``).

    ``patterns`` must match those used to export the text. Each layer is written to
    ``<output>/layers`` as a nested record, paginated if it is large. The input runs are replaced
    atomically in ``layers`` and ``quarantined_lines``; other runs are preserved even if the job is
    interrupted. Returns the input runs' points, read back from the output.
    """
    averages, malformed = parse_averages(lines)
    points = averages_heatmap(averages, match_hourly_fields(patterns))
    layers = nest_layers(points, ["run_id", "field", "title", "lo", "hi"], "line_no")
    table_set = replace_runs(lines, output, layers=layers, quarantined_lines=malformed)
    return explode_layers(table_set.read_new("layers")).select(points.columns)
