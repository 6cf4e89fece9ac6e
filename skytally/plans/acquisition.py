"""Download station files from a server into a mirror, sampled archives or full archives."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.addresses import (
    extract_directory,
    extract_filename,
    stored_name,
)
from skytally.operators.groups import (
    broadcast_if_small,
    draw_with_replacement,
    number_rows,
    spread,
)
from skytally.session import observe_metrics
from skytally.sources.archives import (
    catalog_archives,
    member_name,
    unpack_members,
    write_and_verify_archives,
    write_archives,
)
from skytally.sources.blobs import list_files, move_files, with_file_exists
from skytally.sources.listings import is_successful_page, listed_files
from skytally.sources.servers import Server, download_all, is_fetched, request_all
from skytally.storage.files import qualified
from skytally.storage.partitions import replace_partitions
from skytally.storage.scratch import checkpoint_reliably, written
from skytally.storage.table_sets import TableSet


def _path_in(folder: str, *parts: Column | str) -> Column:
    return F.concat_ws("/", F.lit(qualified(folder)), *parts)


def failed_requests(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``year``, ``url``, ``status`` and ``request`` type for failed pages and files."""
    failed_listings = pages.filter(~is_successful_page()).selectExpr(
        "year", "url", "status", "'listing' AS request"
    )
    failed_files = responses.filter("outcome != 'ok'").selectExpr(
        "year", "url", "status", "'file'"
    )
    return failed_listings.union(failed_files)


def acquire_archives(
    pages: DataFrame,
    server: Server,
    destination: str,
    year: int,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample station files from each of a year's folders and pack them into one ZIP per folder.

    Writes archives to ``<destination>/<year>/`` and failed requests to ``<destination>/failures``.
    Returns one row per folder and draw, with the member size read back from the archive.
    """
    in_year = F.col("year") == year
    archive_name = F.concat(stored_name("folder_url"), F.lit(".zip"))
    request_columns = {
        "url": F.concat("folder_url", "name"),
        "year": F.lit(year),
        "path": _path_in(f"{destination}/{year}", archive_name),
        "member": member_name(F.col("name")),
    }
    candidates = listed_files(pages).filter(in_year)
    samples = draw_with_replacement(
        candidates, ["folder_url", "page_id"], "name", sample_size, seed
    )
    samples = written(samples.withColumns(request_columns))
    outcomes = write_and_verify_archives(
        request_all(samples.select(*request_columns), server)
    )
    failures = failed_requests(pages.filter(in_year), outcomes)
    replace_partitions(failures, f"{destination}/failures", "year", [year])
    return samples.join(outcomes, list(request_columns)).selectExpr(
        "folder_url",
        "draw",
        "page_id",
        "n_candidates AS n_listed",
        "name",
        "status",
        "outcome = 'ok' AS packed",
        "member_size AS size",
    )


def mirror_files(urls: DataFrame, server: Server, mirror_dir: str) -> DataFrame:
    """Download each distinct ``url`` that is not already in the mirror.

    Each file is saved by the task that downloads it, so completed downloads survive a restart.
    Returns ``url``, ``outcome`` (ok, failed or absent), ``status`` and the saved file's ``path``.
    """
    filename = stored_name("url")
    path = _path_in(mirror_dir, F.substring(filename, 1, 2), filename)
    requests = spread(urls.select("url"), "url", per_task=1000).distinct()
    requests = written(with_file_exists(requests.withColumn("path", path)))
    responses = download_all(requests.filter("NOT present").drop("present"), server)
    downloads = responses.selectExpr(
        "url", "outcome", "status", "IF(outcome = 'ok', path, NULL) path"
    )
    return downloads.union(
        requests.filter("present").selectExpr("url", "'ok'", "200", "path")
    )


def pack_files(
    responses: DataFrame, destination: str, files_per_archive: int = 10
) -> DataFrame:
    """Pack all fetched CSV files into numbered archives per folder, ordered by name.

    Stale archives from earlier runs are moved to ``_stale/``, which readers ignore.
    Returns one row per member, read back from the archives.
    """
    fetched = responses.filter(is_fetched() & F.col("url").endswith(".csv"))
    members = fetched.select(
        "url",
        extract_directory("url").alias("folder_url"),
        extract_filename("url").alias("member"),
    )
    archive_name = F.format_string("%s%06d.zip", stored_name("folder_url"), "shard")
    shard_assignments = checkpoint_reliably(
        number_rows(checkpoint_reliably(members), ["folder_url"], ["member"])
        .selectExpr(*members.columns, f"int(pos div {files_per_archive}) AS shard")
        .withColumn("path", _path_in(destination, archive_name))
    )
    write_archives(fetched.join(broadcast_if_small(shard_assignments), "url"))

    archives = shard_assignments.select("folder_url", "shard", "path").distinct()
    existing_archives = list_files(
        responses.sparkSession, [destination], ".zip"
    ).filter(F.col("name").rlike(r"\A[0-9a-f]{32}-.*\d{6}\.zip\z"))
    stale_path = _path_in(f"{destination}/_stale/{uuid.uuid4().hex}", "name")
    move_files(
        existing_archives.join(archives, "path", "left_anti").withColumn(
            "target", stale_path
        )
    )
    catalog = catalog_archives(archives, digests=True)
    return catalog.selectExpr(
        "folder_url", "member", "shard", "member_size AS size", "sha256"
    )


def unpack_to_table(archives: DataFrame, table: str) -> DataFrame:
    """Extract the archives in ``content`` and write their members, including bytes, to a table.

    Reprocessing an archive replaces only its own rows, and an interrupted run leaves the table
    unchanged. Returns the new rows, read back from the table.
    """
    table_set = TableSet(archives.sparkSession, table, "archive_id")
    members = unpack_members(archives).withColumnRenamed("member_size", "size")
    members, metrics = observe_metrics(members, revoked=F.count_if("revokes"))
    table_set.replace(archives, {"": members.drop("revokes")})
    if not metrics.get["revoked"]:
        table_set.publish()
        return table_set.read_new("")
    unreadable = table_set.read_new("").filter("NOT readable")
    table_set.replace(unreadable, {"": unreadable})
    table_set.publish()
    return table_set.read("").join(
        archives.select("archive_id"), "archive_id", "left_semi"
    )


def read_members(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest committed version of a table written by `unpack_to_table`."""
    return TableSet(spark, table, "archive_id").read("")
