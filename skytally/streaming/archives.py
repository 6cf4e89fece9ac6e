"""Streaming jobs that process ZIP archives from a landing folder.

Move archives into the folder only once they are fully written. File names may be reused.

All tables are partitioned by ``batch``, and an ``archive`` name is unique within its batch. Archive
contents are listed in ``<output>/catalog``, and all corrupt input in ``<output>/quarantine``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.layout import TEMPERATURE, match_hourly_fields
from skytally.plans.analysis import write_analysis
from skytally.plans.store import STORED_COLUMNS, typed_observations
from skytally.sources.archive_rows import archive_means, staged_rows
from skytally.sources.blobs import move_files, filter_unchanged_files
from skytally.sources.station_csv import get_valid_rows
from skytally.storage import files
from skytally.storage.partitions import write_batch, write_batches
from skytally.storage.progress import ProgressTracker
from skytally.streaming.deliveries import unique_delivery_name, start_landing_stream

# Takes a batch of archives and its ID, writes the batch's outputs and returns the archive catalog.
Write = Callable[[DataFrame, int], DataFrame]
CleanupTarget = str | Callable[[DataFrame], None]


def analyze_arrivals(
    spark: SparkSession,
    landing: str,
    output: str,
    archives_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Add each archive's monthly mean temperatures to ``<output>/monthly_means``, exactly once.

    The archives stay where they are.
    """

    def write_means(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = archive_means(batch, [TEMPERATURE], ["archive"], skip_changed=True)
        means_df = parsed.rows.withColumnRenamed(TEMPERATURE, "temperature")
        write_batches(
            {"monthly_means": means_df, "quarantine": parsed.rejects}, output, batch_id
        )
        return parsed.catalog

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_once(batch, batch_id, output, write_means)

    return start_landing_stream(
        spark, landing, output, process_batch, True, archives_per_batch, poll_seconds
    )


def analyze_and_move(
    spark: SparkSession,
    landing: str,
    output: str,
    patterns: Sequence[str] = (TEMPERATURE,),
    archives_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Write each archive's ``readings``, ``series`` and ``heatmap``, then move the archive.

    Archives are moved to ``<output>/retired`` or, if unreadable, to ``<output>/quarantined``, so
    the output must be on the same file system as the landing folder. Readings include rows without
    a timestamp.
    """
    fields = match_hourly_fields(patterns)

    def write_outputs(batch: DataFrame, batch_id: int) -> DataFrame:
        write_tables = partial(write_batches, output=output, batch_id=batch_id)
        keys = ["archive"]
        return write_analysis(
            batch, fields, keys, write_tables, keep_untimed=True, skip_changed=True
        )

    process_batch = _make_batch_handler(
        output, write_outputs, f"{output}/retired", f"{output}/quarantined"
    )
    return start_landing_stream(
        spark, landing, output, process_batch, False, archives_per_batch, poll_seconds
    )


def ingest_and_move(
    spark: SparkSession,
    landing: str,
    output: str,
    retired: CleanupTarget,
    quarantined: str,
    archives_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Ingest each archive into ``<output>/observations``, then move it out of the landing folder.

    Readable archives are moved to ``retired`` and unreadable ones to ``quarantined``, with the
    batch ID prefixed to the file name.

    To delete readable archives instead of keeping them, pass a callback as ``retired``. It receives
    their ``path`` once their rows are committed, and may receive a path again after a restart.
    """

    def write_observations(batch: DataFrame, batch_id: int) -> DataFrame:
        with staged_rows(
            batch, STORED_COLUMNS, ["archive"], skip_changed=True
        ) as parsed:
            observations_df = typed_observations(
                get_valid_rows(parsed.rows), "archive", "member"
            )
            write_batches(
                {"observations": observations_df, "quarantine": parsed.rejects},
                output,
                batch_id,
            )
        return parsed.catalog

    process_batch = _make_batch_handler(
        output, write_observations, retired, quarantined
    )
    track_seen_files = callable(retired)
    return start_landing_stream(
        spark,
        landing,
        output,
        process_batch,
        track_seen_files,
        archives_per_batch,
        poll_seconds,
    )


def _make_batch_handler(
    output: str, write_outputs: Write, retired: CleanupTarget, quarantined: str
) -> Callable[[DataFrame, int], None]:
    """Build a handler that writes a batch's outputs and then moves its archives.

    The moves run last, so a restart can complete them without data loss.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        status_df = _write_batch_once(batch, batch_id, output, write_outputs).filter(
            "member IS NULL"
        )
        # A file that has changed since it was listed is a new delivery with the same name.
        processed_df = filter_unchanged_files(
            batch.join(status_df.select("archive", "readable"), "archive")
        )
        target_dir = F.lit(files.qualified(quarantined))
        if callable(retired):
            retired(processed_df.filter("readable"))
            processed_df = processed_df.filter("NOT readable")
        else:
            target_dir = F.when(F.col("readable"), files.qualified(retired)).otherwise(
                target_dir
            )
        target_path = F.concat_ws(
            "/", target_dir, unique_delivery_name(F.lit(batch_id))
        )
        move_files(processed_df.withColumn("target", target_path))

    return process_batch


def _write_batch_once(
    batch: DataFrame, batch_id: int, output: str, write_outputs: Write
) -> DataFrame:
    """Write a batch's outputs unless they are already complete, and return its catalog.

    A replayed batch must not be rewritten, because some of its archives may have been moved.
    """
    progress = ProgressTracker(output)
    if progress.has(batch_id, "written"):
        return batch.sparkSession.read.parquet(f"{output}/catalog/batch={batch_id}")
    catalog_df = write_batch(
        write_outputs(batch, batch_id), f"{output}/catalog", batch_id
    )
    progress.mark(batch_id, "written")
    return catalog_df
