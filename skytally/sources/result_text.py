"""Serialize and parse readings and monthly averages as text with one line per location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import evaluate_once
from skytally.functions.tuple_text import (
    LINE_SUFFIX,
    count_inner_lists,
    format_inner_list,
    parse_line_averages,
    parse_line_location,
    format_line_prefix,
    format_location_line,
    format_double,
    quoted,
)
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.groups import number_in_read_order
from skytally.operators.means import monthly_series
from skytally.operators.readings import location_histories

READINGS_PER_CHUNK = 4_096


def format_readings_chunks(
    df: DataFrame,
    fields: Sequence[str],
    within: Sequence[str] = (),
    piece_size: int = READINGS_PER_CHUNK,
) -> DataFrame:
    """Format each location's raw readings, sorted by DATE text and value, as chunks of one line.

    Concatenating a location's ``text`` in ``piece`` order gives its line, including the line feed.
    Chunks are sorted and formatted across the cluster, and `write_lines` never concatenates them.
    """
    keys = [*within, *LOCATION_COLUMNS]
    reading = F.struct("pos", format_inner_list(*map(quoted, fields)).alias("text"))
    chunk_text = F.array_join(F.sort_array(F.collect_list(reading))["text"], ", ")
    prefix = F.when(F.col("piece") == 0, format_line_prefix()).otherwise(", ")
    suffix = F.when(
        F.max("pos") == F.max("n_readings") - 1, f"{LINE_SUFFIX}\n"
    ).otherwise("")
    return (
        location_histories(df, fields, within)
        .withColumn("piece", F.expr(f"pos div {piece_size}"))
        .groupBy(*keys, "piece")
        .agg(F.concat(prefix, chunk_text, suffix).alias("text"))
    )


def add_readings_metadata(lines: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and ``n_readings`` to lines of readings text."""
    return lines.withColumns(
        {**parse_line_location("line"), "n_readings": count_inner_lists("line")}
    )


def averages_lines(
    monthly: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Format one ``line`` per location, with an inner list of means for each month, in order.

    Returns ``(lines, rejects)``. The format has no escaping, so monthly rows whose location
    contains a single quote or backslash are rejected for quarantine, with a ``reason`` and the
    record as JSON in ``line``.
    """
    has_unsafe_chars = F.concat_ws("", *LOCATION_COLUMNS).rlike(r"['\\]")
    rejects = monthly.filter(has_unsafe_chars).select(
        *within,
        F.lit("bad_location").alias("reason"),
        F.to_json(F.struct(*LOCATION_COLUMNS, "month", *fields)).alias("line"),
    )
    months = F.transform(
        "series",
        lambda month: format_inner_list(
            *[format_double(month[field]) for field in fields]
        ),
    )
    line = format_location_line(F.array_join(months, ", "))
    series = monthly_series(monthly.filter(~has_unsafe_chars), fields, within)
    return series.select(*within, line.alias("line")), rejects


def parse_averages(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse averages lines into ``lat``, ``lon`` and ``months``, returning ``(valid, rejects)``.

    In strict mode, intended for text that was just written, a malformed line fails the job.
    """
    months = parse_line_averages("line")
    if strict:
        error_message = F.concat_ws(": ", F.lit("not an averages line"), "line")
        months = F.coalesce(months, F.raise_error(error_message))
    parsed = lines.withColumn("months", evaluate_once(months))
    valid = (
        parsed.filter("months IS NOT NULL")
        .withColumns(parse_line_location("line"))
        .drop("line")
    )
    rejects = (
        parsed.filter("months IS NULL")
        .drop("months")
        .withColumn("reason", F.lit("malformed"))
    )
    return valid, rejects


def explode_averages(averages: DataFrame) -> DataFrame:
    """Explode parsed averages into one row per ``value``, with ``month_pos`` and ``field_pos``."""
    return (
        averages.select("*", F.posexplode("months").alias("month_pos", "values"))
        .select("*", F.posexplode("values").alias("field_pos", "value"))
        .drop("months", "values")
    )


def parse_named_averages(
    lines: DataFrame, fields: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse valid averages lines into one row per ``month_pos``, with a column per field.

    The text has no labels, so ``fields`` names the values of an inner list by position.
    """
    averages, _ = parse_averages(lines, strict)
    months = averages.select("*", F.posexplode("months").alias("month_pos", "values"))
    with_fields = months.withColumns(
        {field: F.get("values", i) for i, field in enumerate(fields)}
    )
    return with_fields.drop("months", "values")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path as ``run_id`` (the folder name), ``line_no`` and ``line``.

    Lines are numbered from 1 within each folder, ordered by file name and position in the file.
    """
    reader = spark.read.schema("line string").option("recursiveFileLookup", True)
    lines = reader.text(path).select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("run_id"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        "line",
    )
    numbered = number_in_read_order(lines, ["run_id"], "block")
    return numbered.selectExpr("run_id", "pos + 1 AS line_no", "line")
