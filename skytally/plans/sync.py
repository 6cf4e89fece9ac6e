"""Incrementally sync from index pages: fetch new or changed files and update their monthly means.

One table stores each listed file's state and means, plus each folder's last applied page in a row
with a null name. Each batch updates both in one atomic merge, so a page is never partially applied.

Rows are clustered by folder, then by file. A batch therefore reads only its folders' key ranges,
large folders can span several parts, and a changed file rewrites only the part that contains it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.csv_cells import has_standard_header
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE
from skytally.operators.groups import spread
from skytally.operators.means import raw_monthly_temperatures
from skytally.sources.listings import (
    is_successful_page,
    extract_station_files,
    page_fetch_index,
)
from skytally.sources.servers import Server, request_all
from skytally.sources.station_csv import (
    get_valid_rows,
    parse_file_contents,
    validate_cells,
)
from skytally.storage.partitions import add_partitions, list_partitions, write_batch
from skytally.storage.scratch import create_scratch_table_path, written
from skytally.storage.snapshots import SnapshotTable, hash_fraction, upsert_rows

FILE_KEYS = ["folder_url", "name"]
FOLDER_BUCKETS = 1 << 20

_SCHEMA = """
    folder_url string, name string, state string, stamp string, n_requests long,
    means array<struct<lat: string, lon: string, month: string, n_rows: long, temperature: double>>,
    page struct<fetched_at: timestamp_ntz, page_id: long>
"""


def sync_files(pages: DataFrame, server: Server, output: str) -> DataFrame:
    """Apply successful pages newer than each folder's last applied page, and return `read_files`.

    Each batch processes the next page of every folder. Failed requests and invalid files are
    recorded in ``<output>/problems``.
    """
    spark = pages.sparkSession
    table = file_table(spark, output)
    new_pages = pages.filter(is_successful_page())
    if table.version():
        folders = new_pages.selectExpr("url AS folder_url")
        applied = table.read_near(folders, _page_cluster_key()).filter("name IS NULL")
        new_pages = new_pages.join(
            applied.selectExpr("folder_url AS url", "page"), "url", "left"
        )
        new_pages = new_pages.filter(
            F.isnull("page") | (_page_version() > F.col("page"))
        ).drop("page")
    new_pages = new_pages.withColumn("turn", page_fetch_index())
    listed = extract_station_files(new_pages, "turn").selectExpr(
        "turn", *FILE_KEYS, "stamp AS listed_stamp"
    )
    folders = new_pages.select(
        "turn", F.col("url").alias("folder_url"), _page_version().alias("page")
    )
    batches = listed.unionByName(folders, True)
    staging_path = create_scratch_table_path(spark, "pages")
    add_partitions(batches, staging_path, "turn")
    for batch_id in range(len(list_partitions(staging_path))):
        batch = spark.read.schema(batches.drop("turn").schema).parquet(
            f"{staging_path}/turn={batch_id}"
        )
        _apply_pages(batch, server, table, f"{output}/problems")
    return read_files(spark, output)


def file_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the snapshot table that backs `read_files`."""
    return SnapshotTable(spark, f"{output}/listed_files")


def read_files(spark: SparkSession, output: str) -> DataFrame:
    """Read every file ever listed: ``state`` (held, failed, removed), stamp, request count, ``means``."""
    return _read_stored_files(file_table(spark, output))


def _page_version() -> Column:
    return F.struct("fetched_at", "page_id")


def _page_cluster_key() -> Column:
    """Return a key that clusters page rows before all file rows, since they change in every batch."""
    return hash_fraction("folder_url") - 1


def _folder_bucket() -> Column:
    return F.floor(hash_fraction("folder_url") * FOLDER_BUCKETS)


def _read_stored_files(
    table: SnapshotTable, folders: DataFrame | None = None
) -> DataFrame:
    if not table.version():
        df = table.spark.createDataFrame([], _SCHEMA).limit(0)
    elif folders is None:
        df = table.read()
    else:
        df = table.read_near(folders, _folder_bucket(), _folder_bucket() + 1)
        df = df.join(folders, "folder_url", "left_semi")
    return df.filter("name IS NOT NULL").drop("page")


def _full_join_by_file(*dfs: DataFrame) -> DataFrame:
    """Full outer join in one shuffle. Inputs need one row per file and disjoint non-key columns."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    value_columns = [name for name in unioned.columns if name not in FILE_KEYS]
    return unioned.groupBy(FILE_KEYS).agg(
        *[F.any_value(name, True).alias(name) for name in value_columns]
    )


def _apply_pages(
    batch: DataFrame, server: Server, table: SnapshotTable, errors_path: str
) -> None:
    folders = batch.filter("name IS NULL").select("folder_url", "page")
    listed = batch.filter("name IS NOT NULL").drop("page")
    is_removed = F.expr("listed_stamp IS NULL AND state != 'removed'")
    needs_fetch = F.expr(
        "listed_stamp IS NOT NULL AND listed_stamp IS DISTINCT FROM stamp"
    )
    stored_files = _read_stored_files(table, folders)
    changed_files = written(
        _full_join_by_file(stored_files, listed).filter(is_removed | needs_fetch)
    )

    requests = changed_files.filter(needs_fetch).select(
        *FILE_KEYS, F.concat(*FILE_KEYS).alias("url")
    )
    responses = request_all(requests, server, are_distinct=True)
    error = F.when(F.col("outcome") != "ok", F.col("outcome"))
    error = error.when(~has_standard_header("content"), "bad_header").alias("problem")
    failures = responses.select(*FILE_KEYS, "status", error).dropna(subset="problem")
    write_batch(failures, errors_path, table.version())

    fetched = responses.filter("outcome = 'ok'")
    outcomes = _full_join_by_file(
        changed_files,
        fetched.selectExpr(*FILE_KEYS, "true fetched"),
        _file_means(fetched),
    )
    updates = outcomes.withColumn("dropped", F.isnull("listed_stamp")).selectExpr(
        *FILE_KEYS,
        "IF(dropped, 'removed', IF(fetched OR state = 'held', 'held', 'failed')) AS state",
        "IF(dropped OR fetched, listed_stamp, stamp) AS stamp",
        "coalesce(n_requests, 0) + int(NOT dropped) AS n_requests",
        "IF(dropped OR fetched, new_means, means) AS means",
    )
    file_cluster_key = _folder_bucket() + hash_fraction("name")
    cluster_key = F.when(F.isnull("name"), _page_cluster_key()).otherwise(
        file_cluster_key
    )
    table.merge(
        updates.unionByName(folders, True),
        cluster_key,
        lambda old, new: upsert_rows(old, new, FILE_KEYS),
    )


def _file_means(responses: DataFrame) -> DataFrame:
    valid_files = responses.filter(has_standard_header("content")).select(
        *FILE_KEYS, "content"
    )
    cells = parse_file_contents(spread(valid_files, *FILE_KEYS), [TEMPERATURE])
    monthly = raw_monthly_temperatures(
        get_valid_rows(validate_cells(cells, [TEMPERATURE])), FILE_KEYS
    )
    mean_struct = F.struct(*LOCATION_COLUMNS, "month", "n_rows", "temperature")
    return monthly.groupBy(FILE_KEYS).agg(
        F.sort_array(F.collect_list(mean_struct)).alias("new_means")
    )
