"""Write text files whose lines may be too large for a single row or a task's memory.

Spark's text writer requires each line as a single value. This sink takes a line as numbered chunks,
shuffles them to one task and orders them with Spark's external sort. The writer therefore holds
only the batch of chunks that it is currently appending to its shard.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skytally.sources.blobs import move_folders, run_for_side_effects
from skytally.storage import files
from skytally.storage.partitions import list_partitions

# Write-ahead log of an overwrite's pending moves: a list of {source: target} steps.
_PENDING_MOVES_FILE = "_pending_moves"


def write_lines(
    chunks_df: DataFrame,
    table: str,
    column: str,
    line_keys: Sequence[str],
    covered: Iterable[object] = (),
) -> None:
    """Overwrite the ``column`` partitions present in ``chunks_df`` with text shards.

    Each line concatenates the ``text`` of the rows with the same keys, ordered by ``piece``, and
    must include its own newline. ``covered`` lists additional partitions to clear even if they have
    no new rows. Once all shards are written, the old partitions are moved to ``_replaced/`` and the
    new ones are moved into place. If the job fails between these moves, `commit_pending_moves` or
    the next write completes them.
    """
    spark = chunks_df.sparkSession
    table = files.qualified(table)
    run_id = uuid.uuid4().hex
    commit_pending_moves(spark, table)
    staging_dir = f"{table}/_draft-{run_id}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}.txt"
        for path in write_shards(batches, f"{staging_dir}/{column}=", name):
            yield pa.record_batch({"path": [path]})

    keys = [column, *line_keys]
    sorted_df = chunks_df.repartition(*keys).sortWithinPartitions(*keys, "piece")
    labelled_df = sorted_df.selectExpr(
        f"string({column}) AS label", "binary(text) AS text"
    )
    files.make_folder(staging_dir)
    run_for_side_effects(labelled_df.mapInArrow(write_partition, "path string"))

    existing_parts = list_partitions(table)
    staged_parts = list_partitions(staging_dir)
    stale_paths = [
        existing_parts[label]
        for label in {*staged_parts, *map(str, covered)} & existing_parts.keys()
    ]
    backup_moves = {
        name: f"_replaced/{run_id}/{name}" for name in map(basename, stale_paths)
    }
    publish_moves = {
        f"{basename(staging_dir)}/{name}": name
        for name in map(basename, staged_parts.values())
    }
    _record_pending_moves(table, [backup_moves, publish_moves])
    commit_pending_moves(spark, table)
    fs, fs_path = files.resolve_path(staging_dir)
    fs.delete_dir(fs_path)


def commit_pending_moves(spark: SparkSession, table: str) -> None:
    """Apply the pending moves logged by `write_lines`. This is a no-op if there are none."""
    table = files.qualified(table)
    if not files.exists(f"{table}/{_PENDING_MOVES_FILE}"):
        return
    with files.open_file(f"{table}/{_PENDING_MOVES_FILE}") as log_file:
        steps = json.load(log_file)
    while steps:
        moves, *steps = steps
        move_folders(
            spark, {f"{table}/{src}": f"{table}/{dst}" for src, dst in moves.items()}
        )
        # The next step reuses the paths that this one freed, so this step must never be replayed.
        _record_pending_moves(table, steps)


def _record_pending_moves(table: str, steps: list[dict[str, str]]) -> None:
    files.write_bytes_atomic(
        f"{table}/{_PENDING_MOVES_FILE}", json.dumps(steps).encode()
    )


def write_shards(
    batches: Iterator[pa.RecordBatch], prefix: str, name: str
) -> Iterator[str]:
    """Stream each ``label``'s ``text`` to ``<prefix><label>/<name>`` and yield the paths written."""
    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["label"].to_pylist(), batch["text"])
    )
    for label, group in groupby(pairs, itemgetter(0)):
        path = f"{prefix}{quote(label, safe='')}/{name}"
        files.publish(
            path, lambda sink: sink.writelines(text.as_buffer() for _, text in group)
        )
        yield path
