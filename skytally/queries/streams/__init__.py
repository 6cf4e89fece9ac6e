"""Queries that replay a table through a streaming job in micro-batches and return the result."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.layout import LOCATION_COLUMNS, TEMPERATURE
from skytally.operators.groups import number_large_groups
from skytally.queries.inputs import read_observations
from skytally.sources.blobs import list_files
from skytally.sources.landing import land_archives, landed_archive_id
from skytally.sources.tables import read_repartitioned, read_table, table_path
from skytally.storage.partitions import read_batches
from skytally.storage.scratch import checkpoint_reliably, create_scratch_folder
from skytally.storage.snapshots import SnapshotTable
from skytally.streaming import archives, observations
from skytally.streaming.deliveries import unique_delivery_name, read_deliveries
from skytally.streaming.feeds import replay_as_stream
from skytally.streaming.lines import ingest_lines

BATCHES = 3


def _prepare_landing_folder(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Write all archives to a new landing folder and return its path and the batch size."""
    landing = create_scratch_folder(spark, "landing")
    landed_df = land_archives(
        read_repartitioned(spark, folder, "weather_archives"), landing
    )
    return landing, math.ceil(landed_df.count() / BATCHES)


def _replay_observations(spark: SparkSession, folder: str) -> DataFrame:
    observations_df = read_observations(spark, folder).select(
        *observations.INPUT_COLUMNS
    )
    return replay_as_stream(
        observations_df, table_path(folder, "observations"), BATCHES
    )


def stream_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archive's monthly mean temperatures as it arrives."""
    landing, batch_size = _prepare_landing_folder(spark, folder)
    output = create_scratch_folder(spark, "analysis")
    archives.analyze_arrivals(spark, landing, output, batch_size).awaitTermination()
    means_ddl = "lat string, lon string, month string, n_rows long, temperature double"
    means_df = read_batches(
        spark, f"{output}/monthly_means", f"archive string, {means_ddl}"
    )
    return means_df.select(
        landed_archive_id("archive"),
        *LOCATION_COLUMNS,
        "month",
        "n_rows",
        "temperature",
    )


def retire_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives and return each one's final state and stored row count."""
    landing, batch_size = _prepare_landing_folder(spark, folder)
    output = create_scratch_folder(spark, "ingested")
    consumed_root = create_scratch_folder(spark, "consumed")
    destinations = [f"{consumed_root}/retired", f"{consumed_root}/quarantined"]
    archives.ingest_and_move(
        spark, landing, output, *destinations, batch_size
    ).awaitTermination()
    stored_df = read_batches(spark, f"{output}/observations", "archive string")
    counts_df = stored_df.groupBy("archive").agg(F.count("*").alias("n_rows"))
    return (
        _consumed(spark, consumed_root)
        .withColumn("archive", F.split("name", "-", 2)[1])
        .join(counts_df, "archive", "left")
        .select(landed_archive_id("archive"), "state", "size", "n_rows")
        .fillna(0, "n_rows")
    )


def analyze_on_arrival(
    spark: SparkSession,
    folder: str,
    patterns: tuple[str, ...] = ("drybulb", "windspeed"),
) -> DataFrame:
    """Return each archive's heatmaps and final state when deliveries reuse the same file names."""
    archives_df = read_table(spark, folder, "weather_archives")
    sort_keys = ["landed_at", "archive_id"]
    batch_size = F.ceil(F.col("group_size") / BATCHES)
    schedule_df = checkpoint_reliably(
        number_large_groups(archives_df.select(sort_keys), [], sort_keys).select(
            "archive_id",
            F.floor(F.col("pos") / batch_size).alias("turn"),
            F.format_string("weather-%d.zip", F.col("pos") % batch_size).alias(
                "archive"
            ),
        )
    )
    landing = create_scratch_folder(spark, "landing")
    output = create_scratch_folder(spark, "analysis")
    for batch_index in range(BATCHES):
        batch_df = archives_df.join(
            schedule_df.filter(F.col("turn") == batch_index), "archive_id"
        )
        land_archives(batch_df, landing, F.col("archive"))
        archives.analyze_and_move(spark, landing, output, patterns).awaitTermination()

    key_ddl = "archive string, lat string, lon string"
    delivery_keys = ["batch", "archive"]
    location = F.struct(*LOCATION_COLUMNS).alias("location")
    readings_df = read_batches(
        spark, f"{output}/readings", f"{key_ddl}, pos long, n_readings long"
    )
    counts_df = readings_df.filter("pos = 0").select(
        *delivery_keys, location, "n_readings"
    )
    heatmap_ddl = "n_months long, value double, lo double, hi double, color_index int"
    points_df = read_batches(
        spark, f"{output}/heatmap", f"{key_ddl}, field string, {heatmap_ddl}"
    )
    points_df = points_df.select("*", location).join(
        counts_df, [*delivery_keys, "location"]
    )
    delivery_index = (
        F.row_number().over(Window.partitionBy("archive").orderBy("batch")) - 1
    )
    deliveries_df = read_deliveries(spark, output).select(
        *delivery_keys, delivery_index.alias("turn")
    )
    return (
        schedule_df.join(deliveries_df, ["archive", "turn"])
        .join(
            _consumed(spark, output),
            F.col("name") == unique_delivery_name(F.col("batch")),
        )
        .join(points_df, delivery_keys, "left")
        .select(
            *["archive_id", "field", *LOCATION_COLUMNS, "n_readings", "n_months"],
            *["value", "lo", "hi", "color_index", "state"],
        )
    )


def _consumed(spark: SparkSession, root: str) -> DataFrame:
    """List retired and quarantined archives, with ``state`` set to the parent folder's name."""
    files_df = list_files(spark, [f"{root}/retired", f"{root}/quarantined"], ".zip")
    return files_df.withColumn("state", F.element_at(F.split("path", "/"), -2))


def stream_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw CSV lines and return every stored or quarantined line with its outcome."""
    lines_df = read_table(spark, folder, "csv_lines")
    stream_df = replay_as_stream(lines_df, table_path(folder, "csv_lines"), BATCHES)
    output = create_scratch_folder(spark, "ingested")
    ingest_lines(stream_df, output).awaitTermination()
    key_ddl = "file_id long, line_no long"
    data_ddl = f"station string, obs_time timestamp_ntz, lat string, lon string, {TEMPERATURE} double"
    stored_df = read_batches(spark, f"{output}/observations", f"{key_ddl}, {data_ddl}")
    rejected_df = read_batches(
        spark, f"{output}/quarantine", f"{key_ddl}, reason string"
    )
    return (
        rejected_df.withColumnRenamed("reason", "outcome")
        .unionByName(
            stored_df.withColumn("outcome", F.lit("stored")), allowMissingColumns=True
        )
        .withColumnRenamed(TEMPERATURE, "temperature")
        .drop("batch")
    )


def stream_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly means, updated incrementally as observations arrive."""
    output = create_scratch_folder(spark, "monthly-means")
    observations.track_monthly_means(
        _replay_observations(spark, folder), output
    ).awaitTermination()
    return SnapshotTable(spark, output).read()


def stream_live_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's temperature heatmap, recoloured whenever its colour scale changes."""
    output = create_scratch_folder(spark, "heatmap")
    observations.track_heatmap(
        _replay_observations(spark, folder), output
    ).awaitTermination()
    return SnapshotTable(spark, output).read()


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest temperature. Late-arriving rows never overwrite newer ones."""
    stream_df = _replay_observations(spark, folder)
    output = create_scratch_folder(spark, "conditions")
    observations.track_latest_conditions(stream_df, output).awaitTermination()
    return SnapshotTable(spark, output).read()


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily station statistics, which are finalised two days after the day ends."""
    output = create_scratch_folder(spark, "days")
    late_output = create_scratch_folder(spark, "late-rows")
    stream_df = _replay_observations(spark, folder)
    observations.track_closed_days(stream_df, output, late_output).awaitTermination()
    return observations.get_final_daily_stats(SnapshotTable(spark, output).read())


def stream_station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps of more than a day in each station's observations."""
    output = create_scratch_folder(spark, "presence")
    observations.track_presence(
        _replay_observations(spark, folder), output
    ).awaitTermination()
    return observations.find_outages(SnapshotTable(spark, output).read())
