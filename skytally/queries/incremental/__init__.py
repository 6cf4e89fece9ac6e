"""Queries that load tables incrementally over several batches and read back the result."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_to_seconds, seconds_to_timestamp
from skytally.plans import incremental, sync
from skytally.queries.inputs import read_observations
from skytally.sources.archives import catalog_archives
from skytally.sources.landing import land_archives
from skytally.sources.servers import make_replay_server
from skytally.sources.tables import read_repartitioned, read_table
from skytally.storage.scratch import checkpoint_reliably, create_scratch_folder
from skytally.storage.snapshots import SnapshotTable


def merge_redelivered_files(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Compute monthly means per station file, with redelivered files replacing earlier versions."""
    archives = read_repartitioned(spark, folder, "weather_archives")
    landed = land_archives(archives, create_scratch_folder(spark, "landing"))
    catalog = checkpoint_reliably(catalog_archives(landed))
    table = SnapshotTable(spark, create_scratch_folder(spark, "file-means"))
    for batch in _split_by_arrival(catalog, "landed_at", n_batches):
        incremental.merge_file_versions(batch, table)
    return incremental.read_file_means(table)


def upsert_corrected_reports(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Return the latest version of each report after upserting all duplicates and corrections."""
    table = SnapshotTable(spark, create_scratch_folder(spark, "reports"))
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    batches = _split_by_arrival(
        read_observations(spark, folder), "received_at", n_batches
    )
    for batch_id, batch in enumerate(batches):
        incremental.upsert_reports(batch, table, quarantine_dir, batch_id)
    return table.read()


def refresh_monthly_means(
    spark: SparkSession, folder: str, cutoff: str = "2023-07-01 00:00:00"
) -> DataFrame:
    """Store the monthly means as of the cutoff, merge in later rows, and return the changes."""
    observations = read_observations(spark, folder)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    table = SnapshotTable(spark, create_scratch_folder(spark, "monthly-sums"))
    incremental.merge_delivery(
        observations.filter(is_before_cutoff), table, f"before {cutoff}"
    )
    base_version = table.version()
    incremental.merge_delivery(
        observations.filter(~is_before_cutoff), table, f"from {cutoff}"
    )
    return incremental.monthly_changes(table, base_version)


def sync_listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all index pages in order and return the sync state of every file ever listed."""
    synced = sync.sync_files(
        read_table(spark, folder, "listing_pages"),
        make_replay_server(read_table(spark, folder, "station_files")),
        create_scratch_folder(spark, "synced"),
    )
    return synced.withColumn("known", F.array_compact("means.temperature")).selectExpr(
        *sync.FILE_KEYS,
        "state",
        "n_requests",
        "bigint(coalesce(array_size(means), 0)) AS n_means",
        "try_divide(aggregate(known, 0D, (sum, mean) -> sum + mean), size(known)) AS temperature",
    )


def _split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split the rows into batches that cover equal intervals of arrival time."""
    first, last = (
        df.agg(
            timestamp_to_seconds(F.min(arrival_col)),
            timestamp_to_seconds(F.max(arrival_col)),
        )
        .fillna(0)
        .first()
    )
    interval = (last - first) // n_batches + 1
    bounds = [
        seconds_to_timestamp(F.lit(first + interval * i)) for i in range(n_batches + 1)
    ]
    arrived_at = F.col(arrival_col)
    return [
        df.filter((arrived_at >= start) & (arrived_at < end))
        for start, end in pairwise(bounds)
    ]
