"""Queries that run batch jobs end to end from input files and read back their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.addresses import stored_name
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.heatmaps import POINT_COLUMNS, SCALE_COLUMNS
from skytally.plans import (
    analysis,
    daily,
    daily_loop,
    exports,
    images,
    recovery,
    yearly_maps,
)
from skytally.sources.landing import (
    land_archives,
    land_station_files,
    land_unusable_files,
    landed_archive_id,
)
from skytally.sources.result_text import (
    explode_averages,
    add_readings_metadata,
    parse_averages,
)
from skytally.sources.servers import make_replay_server
from skytally.sources.tables import read_repartitioned, read_table
from skytally.storage.partitions import read_batches
from skytally.storage.scratch import create_scratch_folder


def analyze_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse each archive independently and return the temperature layers."""
    landing_dir = create_scratch_folder(spark, "landing")
    output = create_scratch_folder(spark, "analysis")
    land_archives(read_repartitioned(spark, folder, "weather_archives"), landing_dir)
    analysis.analyze_archives(spark, landing_dir, output)
    return analysis.read_analysis(spark, output, "heatmap").select(
        landed_archive_id("archive"),
        *LOCATION_COLUMNS,
        "n_rows",
        "n_months",
        "value",
        *POINT_COLUMNS,
        *SCALE_COLUMNS,
    )


def daily_analysis_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis for every landing date and return the run ledger."""
    archives = read_repartitioned(spark, folder, "weather_archives")
    landed = land_archives(archives, create_scratch_folder(spark, "landing"))
    renamed = landed.withColumnRenamed("archive_id", "archive")
    return daily.run_days(renamed, create_scratch_folder(spark, "daily"))


def export_location_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Export each year's raw temperatures as one text line per location."""
    landing_dir = create_scratch_folder(spark, "files")
    land_station_files(read_repartitioned(spark, folder, "station_files"), landing_dir)
    lines = exports.export_readings(
        spark, landing_dir, create_scratch_folder(spark, "export")
    )
    return add_readings_metadata(lines).select(
        "year", *LOCATION_COLUMNS, "n_readings", "line"
    )


def export_monthly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Export each year's monthly mean temperatures as text, then parse the text back into rows."""
    landing_dir = create_scratch_folder(spark, "files")
    land_station_files(read_repartitioned(spark, folder, "station_files"), landing_dir)
    lines = exports.export_averages(
        spark, landing_dir, create_scratch_folder(spark, "export")
    )
    averages, _ = parse_averages(lines, strict=True)
    return explode_averages(averages).select(
        "year",
        *LOCATION_COLUMNS,
        F.col("month_pos").alias("pos"),
        F.col("value").alias("temperature"),
    )


def heatmap_from_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Build a colour-scaled point layer per run and field from the stored averages text."""
    lines = read_repartitioned(spark, folder, "averages_lines")
    return exports.map_averages(lines, create_scratch_folder(spark, "maps"))


def listing_to_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch, archive and analyse every listed file to build one temperature map per year."""
    return yearly_maps.map_listed_files(
        read_table(spark, folder, "listing_pages"),
        make_replay_server(read_table(spark, folder, "station_files")),
        create_scratch_folder(spark, "maps"),
    )


def heatmap_pictures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Render a PNG per run and field of the stored averages text and return each point's pixel."""
    lines = read_repartitioned(spark, folder, "averages_lines")
    rendered_points = images.publish_images(
        lines, output or create_scratch_folder(spark, "pictures")
    )
    return images.with_rendered_colors(rendered_points).select(
        "run_id",
        "line_no",
        "field",
        "color_index",
        "px",
        "py",
        "width",
        "height",
        "shown_index",
    )


def daily_fetch_to_map(
    spark: SparkSession,
    folder: str,
    year: int = 2023,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Run the daily loop over a year's index pages and return each run's sample and map summary."""
    pages = read_table(spark, folder, "listing_pages")
    server = make_replay_server(read_table(spark, folder, "station_files"))
    staging_dir = create_scratch_folder(spark, "handover")
    output = create_scratch_folder(spark, "runs")
    daily_loop.fetch_to_map(pages, server, staging_dir, output, year, sample_size, seed)
    points = read_batches(
        spark, f"{output}/heatmap", "page_id long, n_rows long, value double"
    )
    map_stats = points.groupBy("page_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_locations"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    sampled = daily_loop.read_draws(spark, output).drop("path", "batch")
    return sampled.join(map_stats, "page_id", "left").fillna(
        0, ["n_rows", "n_locations"]
    )


def recover_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recover headerless files and members of corrupt archives, and report each outcome."""
    archives_dir, files_dir, output = (
        create_scratch_folder(spark, name)
        for name in ("archives", "files", "recovered")
    )
    land_archives(read_repartitioned(spark, folder, "weather_archives"), archives_dir)
    land_unusable_files(read_repartitioned(spark, folder, "station_files"), files_dir)
    recovery.recover_files(spark, archives_dir, files_dir, output)
    urls = read_table(spark, folder, "station_files")
    urls = urls.select(stored_name("url").alias("origin"), "url")
    report = recovery.recovery_report(spark, output).join(urls, "origin", "left")
    return report.select(
        F.when(F.isnotnull("member"), landed_archive_id("origin")).alias("archive_id"),
        F.coalesce("member", "url").alias("name"),
        "outcome",
        "n_rows",
        "temperature",
    )
