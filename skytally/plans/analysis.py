"""Analysis job: compute readings, monthly series and heat maps from a folder of ZIP archives.

The outputs form one `TableSet`. Each run commits its results to all tables atomically, so an
interrupted run updates either all of its archives or none of them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.layout import TEMPERATURE, match_hourly_fields
from skytally.operators.heatmaps import heatmap
from skytally.operators.means import monthly_means, monthly_series
from skytally.operators.readings import location_histories, cast_numeric_fields
from skytally.sources.archive_rows import staged_rows
from skytally.sources.blobs import list_files
from skytally.sources.station_csv import get_valid_rows
from skytally.storage.scratch import written, materialize_with_metrics
from skytally.storage.table_sets import TableSet

INPUT_BYTES_PER_PART = 1 << 30


def analyze_archives(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    patterns: Sequence[str] = (TEMPERATURE,),
) -> None:
    """Analyze each archive in a folder independently, for hourly fields matching the patterns.

    Writes the `write_analysis` tables and ``archives``, all keyed by ``archive`` (the file name).
    Skips archives that were already analyzed for these fields and have not changed since.
    """
    fields = match_hourly_fields(patterns)
    table_set = TableSet(spark, output, "archive")
    listing = list_files(spark, [archive_folder], ".zip").withColumnRenamed(
        "name", "archive"
    )
    listing = listing.withColumn("fields", F.lit(list(fields)))
    archives, num_parts = pending_inputs(listing, table_set, "archives")

    def commit_tables(tables: dict[str, DataFrame]) -> None:
        table_set.replace(archives, tables | {"archives": archives}, num_parts)
        table_set.publish()

    if num_parts:
        write_analysis(archives, fields, ["archive"], commit_tables)
    else:
        table_set.tidy()


def pending_inputs(
    listing: DataFrame, table_set: TableSet, table: str
) -> tuple[DataFrame, int]:
    """Return the listed files not yet recorded in ``table`` and the number of output parts needed.

    A part count of zero means there is nothing to process.
    """
    if table in table_set:
        listing = listing.join(table_set.read(table), listing.columns, "left_anti")
    pending, metrics = materialize_with_metrics(
        listing, files=F.count("*"), size=F.sum("size")
    )
    if table in table_set and not metrics["files"]:
        return pending, 0
    return pending, math.ceil((metrics["size"] or 1) / INPUT_BYTES_PER_PART)


def write_analysis(
    archives: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    write_tables: Callable[[dict[str, DataFrame]], None],
    keep_untimed: bool = False,
    skip_changed: bool = False,
) -> DataFrame:
    """Write ``readings``, ``series``, ``heatmap`` and ``quarantine`` using ``write_tables``.

    The archives are decompressed and parsed once, into scratch storage that is cleaned up after
    the outputs are written. Returns the archive catalog.
    """
    with staged_rows(archives, fields, keys, True, skip_changed) as parsed:
        valid_rows = get_valid_rows(parsed.rows)
        rows = (
            parsed.rows.filter("reason IS DISTINCT FROM 'malformed'")
            if keep_untimed
            else valid_rows
        )
        monthly = written(
            monthly_means(cast_numeric_fields(valid_rows, fields), fields, keys)
        )
        tables = {
            "readings": location_histories(rows, fields, keys, parsed.all_small),
            "series": monthly_series(monthly, fields, keys),
            "heatmap": heatmap(monthly, fields, keys, parsed.all_small),
            "quarantine": parsed.rejects,
        }
        write_tables(tables)
    return parsed.catalog


def read_analysis(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the latest committed version of an analysis table."""
    return TableSet(spark, output, "archive").read(table)
