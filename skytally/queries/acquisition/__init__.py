"""List, download and archive station files. Server responses are replayed from ``station_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.groups import draw_with_replacement
from skytally.plans import acquisition
from skytally.sources import listings
from skytally.sources.blobs import with_digest
from skytally.sources.servers import make_replay_server
from skytally.sources.tables import read_repartitioned, read_table
from skytally.storage.scratch import create_scratch_folder


def listing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and URL of every station file on each successfully fetched index page."""
    entries = listings.parse_page_entries(read_table(spark, folder, "listing_pages"))
    return entries.select("page_id", "pos", "year", "name", "file_url", "in_trim")


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that the next fetch must add, refresh or remove."""
    return listings.listing_changes(read_table(spark, folder, "listing_pages"))


def sample_files(
    spark: SparkSession, folder: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of each year's station files, drawn with replacement."""
    candidates = read_table(spark, folder, "station_files").filter(
        F.col("url").endswith(".csv")
    )
    sampled = draw_with_replacement(candidates, ["year"], "url", size, seed)
    return sampled.withColumnRenamed("n_candidates", "n_files")


def fetch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every listed file and report each outcome with the saved file's checksum."""
    listed = listings.listed_files(read_table(spark, folder, "listing_pages"))
    outcomes = acquisition.mirror_files(
        listed.selectExpr("file_url AS url"),
        make_replay_server(read_repartitioned(spark, folder, "station_files")),
        create_scratch_folder(spark, "mirror"),
    )
    return with_digest(outcomes).selectExpr(
        "url AS file_url", "outcome", "status", "size", "sha256"
    )


def acquire_archives(
    spark: SparkSession,
    folder: str,
    year: int = 2023,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Archive a sample of each folder's files for one year and report the outcome of each draw."""
    return acquisition.acquire_archives(
        read_table(spark, folder, "listing_pages"),
        make_replay_server(read_table(spark, folder, "station_files")),
        create_scratch_folder(spark, "acquired"),
        year,
        sample_size,
        seed,
    )


def pack_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all fetched station files into archives of ten files and list their members."""
    responses = read_table(spark, folder, "station_files")
    return acquisition.pack_files(responses, create_scratch_folder(spark, "packed"))


def unpack_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every archive into a table of station files and report corrupt ones."""
    archives = read_repartitioned(spark, folder, "weather_archives")
    members = acquisition.unpack_to_table(
        archives, create_scratch_folder(spark, "members")
    )
    return members.select(
        "archive_id", "member", "readable", "n_copies", "size", "sha256", "usable"
    )
