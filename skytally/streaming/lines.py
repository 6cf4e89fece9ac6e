"""Ingest raw CSV lines from a source with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.plans.store import STORED_COLUMNS, typed_observations
from skytally.sources.station_csv import (
    get_valid_rows,
    get_rejected_rows,
    validate_lines,
)
from skytally.storage.partitions import write_batches
from skytally.storage.scratch import staged
from skytally.storage.snapshots import SnapshotTable
from skytally.streaming.feeds import STREAM, start

LINE_KEYS = ["file_id", "line_no"]


def ingest_lines(
    lines: DataFrame, output: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Append deduplicated lines to ``<output>/observations`` and rejects to ``<output>/quarantine``.

    Duplicates can arrive arbitrarily late, and a state store of every line seen would grow too
    large. The keys are instead stored in a table range-partitioned by file ID, so each batch reads
    and rewrites only the partitions that contain its files.
    """
    seen_lines = SnapshotTable(lines.sparkSession, f"{output}/seen_lines")
    range_key = F.col("file_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_lines.has_applied(STREAM, batch_id):
            return
        new_df = batch_df.distinct()
        if seen_lines.version():
            new_df = new_df.join(
                seen_lines.read_near(batch_df, range_key), LINE_KEYS, "left_anti"
            )
        with staged(validate_lines(new_df, STORED_COLUMNS)) as validated_df:
            tables = {
                "observations": typed_observations(
                    get_valid_rows(validated_df), *LINE_KEYS
                ),
                "quarantine": get_rejected_rows(validated_df, *LINE_KEYS),
            }
            write_batches(tables, output, batch_id)
            seen_lines.merge(
                validated_df.select(LINE_KEYS),
                range_key,
                DataFrame.union,
                STREAM,
                batch_id,
            )

    return start(lines.select(*LINE_KEYS, "line"), process_batch, output, poll_seconds)
