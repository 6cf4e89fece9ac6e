"""Incremental table updates, where each batch rewrites only the affected data.

Batches may arrive out of order or be replayed. An interrupted update leaves the last version
readable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import trim_whitespace
from skytally.functions.times import timestamp_to_seconds, extract_year
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE, WIND_SPEED
from skytally.operators.means import aggregate_by_month, raw_monthly_temperatures
from skytally.operators.readings import timed_rows, typed_rows
from skytally.sources.archives import validate_members
from skytally.sources.station_csv import get_valid_rows
from skytally.storage.partitions import write_batch
from skytally.storage.scratch import checkpoint_reliably
from skytally.storage.snapshots import SnapshotTable, hash_fraction

FILE_KEYS = ["year", "member"]
REPORT_KEYS = ["station", "obs_time", "report_type"]
MONTH_KEYS = [*LOCATION_COLUMNS, "month"]


def merge_file_versions(catalog: DataFrame, table: SnapshotTable) -> None:
    """Update a table of monthly means per station file from an archive catalog.

    The archives have ``archive_id``, ``year`` and ``landed_at``. A file is keyed by year and member
    name, and its latest usable version replaces all of its rows. Superseded versions are not parsed.
    """

    def replace_files(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(
            changes.select(FILE_KEYS), FILE_KEYS, "left_anti"
        ).unionByName(changes)

    version = F.struct("landed_at", "archive_id").alias("version")
    latest = F.max(F.struct(version, "path", "slice", "member_size"))
    latest_files = (
        catalog.filter("usable")
        .groupBy(*FILE_KEYS, "usable")
        .agg(latest.alias("latest"))
        .select(*FILE_KEYS, "usable", "latest.*")
    )
    clustering_key = F.col("year") + hash_fraction("member")
    if table.version():
        existing = table.read_near(latest_files, clustering_key)
        current_versions = existing.groupBy(FILE_KEYS).agg(
            F.max("version").alias("standing")
        )
        joined = latest_files.join(current_versions, FILE_KEYS, "left")
        latest_files = joined.filter("standing IS NULL OR version > standing")
    latest_files = checkpoint_reliably(latest_files)
    rows = get_valid_rows(validate_members(latest_files, [TEMPERATURE], "year"))
    means = raw_monthly_temperatures(rows, FILE_KEYS)
    # A version with no timestamped rows keeps a tombstone of nulls so older versions stay superseded.
    changes = latest_files.select(*FILE_KEYS, "version").join(
        means.hint("merge"), FILE_KEYS, "left"
    )
    table.merge(changes, clustering_key, replace_files)


def read_file_means(table: SnapshotTable) -> DataFrame:
    """Read the monthly means for the current version of each file."""
    means = table.read().filter("month IS NOT NULL")
    return means.select(
        *FILE_KEYS, *MONTH_KEYS, "version.archive_id", "n_rows", "temperature"
    )


def upsert_reports(
    observations: DataFrame, table: SnapshotTable, quarantine_path: str, batch_id: int
) -> None:
    """Upsert the latest version of each report and quarantine data rows without a timestamp.

    Reports are keyed by station, timestamp and trimmed report type. Ties on ``received_at`` are
    broken by temperature text, then wind text.
    """
    rows = typed_rows(observations, "REPORT_TYPE", "received_at").select(
        "station",
        "obs_time",
        trim_whitespace("REPORT_TYPE").alias("report_type"),
        "received_at",
        F.col("received_at").alias("first_received_at"),
        F.col(TEMPERATURE).alias("temperature_text"),
        F.col(WIND_SPEED).alias("wind_text"),
        "date_text",
    )
    rejects = rows.filter("obs_time IS NULL").drop("obs_time", "first_received_at")
    write_batch(
        rejects.withColumn("reason", F.lit("bad_time")), quarantine_path, batch_id
    )
    table.merge(
        rows.filter("obs_time IS NOT NULL").drop("date_text"),
        timestamp_to_seconds("obs_time") + hash_fraction("station"),
        lambda existing, changes: _get_latest_versions(existing.unionByName(changes)),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(REPORT_KEYS)
        .agg(
            F.max(F.struct("received_at", "temperature_text", "wind_text")).alias(
                "latest"
            ),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("*", "latest.*")
        .select(versions.columns)
    )


def merge_delivery(
    observations: DataFrame, table: SnapshotTable, delivery_id: str
) -> None:
    """Merge a delivery's temperatures into a table of monthly sums, unless already merged.

    Unlike means, sums and counts are additive, so earlier observations never need to be reread.
    """

    def merge_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_rows", "n", "total")]
        return existing.unionByName(changes).groupBy(MONTH_KEYS).agg(*sums)

    monthly = aggregate_by_month(
        timed_rows(observations),
        LOCATION_COLUMNS,
        F.count("*").alias("n_rows"),
        F.count("temperature").alias("n"),
        F.sum("temperature").alias("total"),
    )
    table.merge(
        monthly,
        extract_year("month") + hash_fraction(*LOCATION_COLUMNS),
        merge_totals,
        source=delivery_id,
    )


def monthly_changes(table: SnapshotTable, since_version: int) -> DataFrame:
    """Compare the current monthly means of a `merge_delivery` table with an earlier version."""
    mean_expr = "try_divide(total, n)"
    previous = table.read(since_version).selectExpr(
        *MONTH_KEYS, "n_rows AS n_old", f"{mean_expr} AS old"
    )
    current = table.read().selectExpr(
        *MONTH_KEYS, "n_rows", f"{mean_expr} AS temperature"
    )
    change_type = F.when(F.col("n_old") == 0, "inserted").when(
        F.col("n_new") == 0, "unchanged"
    )
    n_old = F.coalesce(F.max("n_old"), F.lit(0))
    return (
        current.unionByName(previous, allowMissingColumns=True)
        .groupBy(MONTH_KEYS)
        .agg(
            n_old.alias("n_old"),
            (F.max("n_rows") - n_old).alias("n_new"),
            F.max("old").alias("old_temperature"),
            F.max("temperature").alias("temperature"),
        )
        .withColumn("change", change_type.otherwise("updated"))
    )
