"""Recovery job: recover station files that are in corrupt archives or lack a header.

A single bad checksum quarantines an entire archive, and a missing header an entire file, even
though most of their rows are valid. This job reads only quarantined data and stores the recovered
rows, with their origin, separately from the regular results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.layout import COLUMNS
from skytally.operators.means import raw_monthly_temperatures
from skytally.operators.readings import IDENTITY_COLUMNS
from skytally.plans.analysis import pending_inputs
from skytally.sources.blobs import list_files
from skytally.sources.salvage import (
    RECOVERED_OUTCOMES,
    find_recovery_candidates,
    parse_recovered_files,
)
from skytally.sources.station_csv import (
    get_valid_rows,
    get_rejected_rows,
    validate_cells,
)
from skytally.storage.scratch import staged, written
from skytally.storage.table_sets import TableSet

FILE_KEYS = ["origin", "member"]


def recover_files(
    spark: SparkSession, archive_folder: str, csv_folder: str, output: str
) -> None:
    """Recover each ``*.zip`` in ``archive_folder`` and ``*.csv`` in ``csv_folder`` independently.

    All tables have ``origin`` (the source file name) and ``member`` (null for a standalone file).
    ``files`` holds each candidate's ``outcome``, ``observations`` the recovered timestamped rows,
    ``monthly_means`` their mean temperatures, and ``lost`` the ``reason`` for every unrecoverable
    archive, file and line. The tables are updated atomically, and unchanged inputs are skipped.
    """
    table_set = TableSet(spark, output, "origin")
    listing = list_files(spark, [archive_folder], ".zip")
    listing = listing.union(list_files(spark, [csv_folder], ".csv"))
    inputs, num_parts = pending_inputs(
        listing.withColumnRenamed("name", "origin"), table_set, "origins"
    )
    if not num_parts:
        table_set.tidy()
        return

    candidates = written(find_recovery_candidates(inputs.select("origin", "path")))
    value_columns = [name for name in COLUMNS if name not in IDENTITY_COLUMNS]
    output_columns = [
        F.col(IDENTITY_COLUMNS.get(name, name)).alias(name) for name in COLUMNS
    ]
    failed = candidates.filter(~F.col("outcome").isin(*RECOVERED_OUTCOMES))
    failed = failed.selectExpr(*FILE_KEYS, "outcome AS reason")
    raw_rows = parse_recovered_files(candidates, "origin")
    with staged(
        validate_cells(raw_rows, value_columns, keep_date_text=True)
    ) as validated:
        tables = {
            "origins": inputs,
            "files": candidates.filter("outcome != 'unreadable'").select(
                *FILE_KEYS, "outcome"
            ),
            "observations": get_valid_rows(validated).select(
                *FILE_KEYS, *output_columns
            ),
            "monthly_means": raw_monthly_temperatures(
                get_valid_rows(validated), FILE_KEYS
            ),
            "lost": get_rejected_rows(validated, *FILE_KEYS).unionByName(
                failed, allowMissingColumns=True
            ),
        }
        table_set.replace(inputs, tables, num_parts)
    table_set.publish()


def read_recovery(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the latest committed version of a recovery table."""
    return TableSet(spark, output, "origin").read(table)


def recovery_report(spark: SparkSession, output: str) -> DataFrame:
    """Return each candidate's ``outcome``, stored ``n_rows`` and the mean of its monthly means."""
    table_set = TableSet(spark, output, "origin")
    row_counts = table_set.read("observations").groupBy(FILE_KEYS).count()
    means = table_set.read("monthly_means").select(*FILE_KEYS, "temperature")
    combined = (
        table_set.read("files").unionByName(row_counts, True).unionByName(means, True)
    )
    return combined.groupBy(FILE_KEYS).agg(
        F.max("outcome").alias("outcome"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.avg("temperature").alias("temperature"),
    )
