"""Daily pipeline: sample station files, stage them as a ZIP, build heat maps and retire the ZIP.

Each index page triggers a run. A folder has a single handover path, so its runs are sequential,
but the next run of every folder is processed in the same numbered batch. Pages are read and ranked
only once, when the samples for all new batches are written.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.addresses import stored_name
from skytally.layout import TEMPERATURE, match_hourly_fields
from skytally.operators.groups import draw_with_replacement
from skytally.plans.analysis import write_analysis
from skytally.session import observe_metrics
from skytally.sources.archives import member_name, write_archives
from skytally.sources.blobs import move_files, with_file_exists
from skytally.sources.listings import extract_station_files, page_fetch_index
from skytally.sources.servers import Server, request_all
from skytally.storage.files import qualified
from skytally.storage.partitions import (
    list_partitions,
    read_batches,
    replace_partitions,
    write_batches,
)
from skytally.storage.progress import ProgressTracker

ARCHIVE_NAME = "weather.zip"

_DRAWS_SCHEMA = (
    "page_id long, draw int, folder_url string, n_listed long, name string, path string"
)


def fetch_to_map(
    pages: DataFrame,
    server: Server,
    handover: str,
    output: str,
    year: int,
    sample_size: int = 10,
    seed: int = 0,
    patterns: Sequence[str] = (TEMPERATURE,),
) -> None:
    """Run the pipeline for each of the year's successful, unprocessed pages that lists a file.

    Each run's archive is staged in a per-folder directory under ``handover``, then moved to
    ``<output>/retired``. The tables ``draws``, ``failures``, ``readings``, ``series``, ``heatmap``
    and ``quarantine`` are keyed by ``page_id``. A restarted job resumes where it stopped.
    """
    spark = pages.sparkSession
    progress = ProgressTracker(output)
    fields = match_hourly_fields(patterns)
    _plan_batches(
        pages.filter(F.col("year") == year), handover, output, sample_size, seed
    )
    for batch_id in progress.finished("drawn")[len(progress.finished("retired")) :]:
        samples = spark.read.schema(_DRAWS_SCHEMA).parquet(
            f"{output}/draws/batch={batch_id}"
        )
        _process_batch(samples, server, fields, output, batch_id)


def read_draws(spark: SparkSession, output: str) -> DataFrame:
    """Return the file sampled for each run (``page_id``) and ``draw``."""
    return read_batches(spark, f"{output}/draws", _DRAWS_SCHEMA)


def _plan_batches(
    pages: DataFrame, handover: str, output: str, sample_size: int, seed: int
) -> None:
    """Write samples for unsampled pages. A batch is committed only once marked ``drawn``."""
    progress = ProgressTracker(output)
    table = f"{output}/draws"
    if next_batch_id := len(progress.finished("drawn")):
        sampled_pages = read_draws(pages.sparkSession, output).filter(
            f"batch < {next_batch_id} AND draw = 0"
        )
        pages = pages.join(sampled_pages.select("page_id"), "page_id", "left_anti")
    keys = ["folder_url", "page_id", "fetched_at"]
    path_parts = (
        F.lit(qualified(handover)),
        stored_name("folder_url"),
        F.lit(ARCHIVE_NAME),
    )
    samples = draw_with_replacement(
        extract_station_files(pages, "fetched_at"), keys, "name", sample_size, seed
    )
    batch_plan = (
        samples.withColumnRenamed("n_candidates", "n_listed")
        .withColumns(
            {
                "path": F.concat_ws("/", *path_parts),
                "batch": next_batch_id + page_fetch_index("folder_url"),
            }
        )
        .drop("fetched_at")
    )
    batch_plan, metrics = observe_metrics(batch_plan, end=F.max("batch") + 1)
    uncommitted_batches = [
        partition
        for partition in list_partitions(table)
        if int(partition) >= next_batch_id
    ]
    replace_partitions(batch_plan, table, "batch", uncommitted_batches)
    for batch_id in range(next_batch_id, metrics.get["end"] or next_batch_id):
        progress.mark(batch_id, "drawn")


def _process_batch(
    samples: DataFrame,
    server: Server,
    fields: Sequence[str],
    output: str,
    batch_id: int,
) -> None:
    archives = samples.filter("draw = 0").select("page_id", "path")
    progress = ProgressTracker(output)
    if not progress.has(batch_id, "packed"):
        existing_archives = with_file_exists(archives).filter("present")
        if progress.has(batch_id, "begun"):
            samples = samples.join(existing_archives, "path", "left_anti")
        elif unprocessed := existing_archives.first():
            raise FileExistsError(
                f"{unprocessed.path} has not been analysed, and is not replaced"
            )
        progress.mark(batch_id, "begun")
        url = F.concat("folder_url", "name")
        member = member_name(F.col("name"))
        requests = samples.select(
            "page_id", "path", url.alias("url"), member.alias("member")
        )
        responses = request_all(requests, server)
        failures = responses.filter("outcome != 'ok'").select(
            "page_id", "url", "status"
        )
        failures.write.parquet(f"{output}/failures/batch={batch_id}", "append")
        write_archives(responses)
        progress.mark(batch_id, "packed")
    if not progress.has(batch_id, "analysed"):
        write_tables = partial(write_batches, output=output, batch_id=batch_id)
        write_analysis(archives, fields, ["page_id"], write_tables)
        progress.mark(batch_id, "analysed")
    retired_dir = F.lit(f"{qualified(output)}/retired")
    target = F.format_string(f"%s/%d-{ARCHIVE_NAME}", retired_dir, "page_id")
    move_files(archives.withColumn("target", target))
    progress.mark(batch_id, "retired")
