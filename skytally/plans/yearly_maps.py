"""End-to-end job that fetches every file listed on the index pages and builds a map per year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.addresses import stored_name
from skytally.functions.sphere import parse_coordinates
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE
from skytally.operators.groups import with_group_totals
from skytally.operators.heatmaps import with_colors
from skytally.plans.acquisition import failed_requests
from skytally.sources.archive_rows import ArchiveContents, archive_means
from skytally.sources.archives import write_archives
from skytally.sources.blobs import list_files, with_size
from skytally.sources.listings import listed_files
from skytally.sources.servers import Server, request_all
from skytally.storage.files import qualified
from skytally.storage.partitions import read_back, replace_partitions
from skytally.storage.scratch import checkpoint_reliably, written

ARCHIVE_KEYS = ["year", "shard"]


def map_listed_files(
    pages: DataFrame,
    server: Server,
    output: str,
    years: Sequence[int] | None = None,
    files_per_archive: int = 32,
    retry_failed: bool = False,
) -> DataFrame:
    """Fetch all files listed for the given years (default: all) and return their temperature maps.

    Writes ``archives/`` under ``output``, along with ``monthly_means``, ``heatmap``, ``quarantine``
    and the ``failed_requests`` log, each partitioned by year. A restart refetches only missing or
    corrupt archives, plus those left incomplete by failed requests if ``retry_failed`` is set.
    Each archive is verified and parsed in a single pass, including on restart.
    """
    if years is None:
        years = [row.year for row in pages.select("year").distinct().collect()]
    output = qualified(output)
    in_years = F.col("year").isin(list(years))
    plan = checkpoint_reliably(
        _plan_archives(
            listed_files(pages).filter(in_years),
            f"{output}/archives",
            files_per_archive,
        )
    )
    completed = _read_completed_archives(
        plan, f"{output}/archives", must_be_full=retry_failed
    )
    pending = (
        plan
        if completed is None
        else plan.join(completed.catalog, ARCHIVE_KEYS, "left_anti")
    )
    responses = request_all(pending, server)
    failures = failed_requests(pages.filter(in_years), responses)
    log_writer = failures.withColumn("logged_at", F.current_timestamp()).write.mode(
        "append"
    )
    log_writer.partitionBy("year").parquet(f"{output}/failed_requests")
    write_archives(responses)

    fetched = _open_archives(pending)
    monthly_sums = fetched.rows
    rejects = fetched.rejects
    if completed is not None:
        monthly_sums = monthly_sums.unionByName(completed.rows)
        rejects = rejects.unionByName(completed.rejects)
    rejects = rejects.join(plan, [*ARCHIVE_KEYS, "member"]).drop("shard")
    replace_partitions(rejects, f"{output}/quarantine", "year", years)
    monthly_means = monthly_sums.groupBy("year", *LOCATION_COLUMNS, "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("try_divide(sum(total), sum(n)) AS temperature"),
    )
    layer = _build_temperature_layer(monthly_sums, monthly_means)
    replace_partitions(monthly_means, f"{output}/monthly_means", "year", years)
    replace_partitions(layer, f"{output}/heatmap", "year", years)
    return read_back(layer, f"{output}/heatmap").filter(in_years)


def _plan_archives(listed: DataFrame, folder: str, files_per_archive: int) -> DataFrame:
    """Shard each year's distinct URLs into archives of up to roughly ``files_per_archive`` files.

    Each archive is named by a hash of its URLs and their stamps, so an existing archive is known
    to be up to date, and a listing change invalidates only the affected archives.
    """
    urls = listed.groupBy("year", F.col("file_url").alias("url")).agg(
        F.max("stamp").alias("stamp")
    )
    n_shards = F.expr(
        f"bigint(pow(2, ceil(log2(ceil(n_files / {files_per_archive})))))"
    )
    digest = F.sha2(F.to_json("files"), 256)
    return (
        with_group_totals(urls, ["year"], ["url"], n_files=(F.count("*"), F.sum))
        .groupBy("year", F.pmod(F.xxhash64("url"), n_shards).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("url", "stamp"))).alias("files"))
        .withColumn(
            "path", F.format_string("%s/%d-%s.zip", F.lit(folder), "year", digest)
        )
        .select(*ARCHIVE_KEYS, "path", F.explode("files.url").alias("url"))
        .withColumn("member", stored_name("url"))
    )


def _open_archives(plan: DataFrame) -> ArchiveContents:
    """Compute monthly temperature sums and counts for each station file in the planned archives."""
    archives = written(with_size(plan.select(*ARCHIVE_KEYS, "path").distinct()))
    aggregations = {"n": F.count(TEMPERATURE), "total": F.sum(TEMPERATURE)}
    return archive_means(
        archives, [TEMPERATURE], ARCHIVE_KEYS, by_member=True, **aggregations
    )


def _read_completed_archives(
    plan: DataFrame, folder: str, must_be_full: bool
) -> ArchiveContents | None:
    """Read the planned archives that earlier runs left intact, or return None on the first run."""
    existing_files = list_files(plan.sparkSession, [folder], ".zip")
    if existing_files.isEmpty():
        return None
    contents = _open_archives(plan.join(existing_files, "path", "left_semi"))
    intact = contents.catalog.filter("readable AND member IS NULL")
    if must_be_full:
        missing_members = plan.join(
            contents.catalog, [*ARCHIVE_KEYS, "member"], "left_anti"
        )
        intact = written(intact.join(missing_members, ARCHIVE_KEYS, "left_anti"))
    rows, rejects = (
        df.join(intact, ARCHIVE_KEYS, "left_semi")
        for df in (contents.rows, contents.rejects)
    )
    return contents._replace(rows=rows, catalog=intact, rejects=rejects)


def _build_temperature_layer(
    monthly_sums: DataFrame, monthly_means: DataFrame
) -> DataFrame:
    keys = ["year", *LOCATION_COLUMNS]
    source_files = monthly_sums.select(*keys, "member").distinct()
    points = (
        monthly_means.unionByName(source_files, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.count("member").alias("n_files"), F.avg("temperature").alias("value"))
    )
    return with_colors(points.withColumns(parse_coordinates()), ["year"])
