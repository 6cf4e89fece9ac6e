"""Streaming source that emits one row per ZIP file delivered to a landing folder.

Spark's file source never reprocesses a path and emits no row for an empty file. Here, file names
are reused daily and empty files must be reported as corrupt, so a custom source is needed. Its
offset is the list of files in a batch, so the checkpoint holds everything required for a replay,
and Spark handles batch IDs, retries and commits.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from skytally.session import observe_metrics
from skytally.storage import files
from skytally.storage.partitions import read_batches, write_batch
from skytally.streaming.feeds import start

FILES_PER_BATCH = 10_000

_DELIVERY_SCHEMA = "path string, archive string, size long, modified_at timestamp_ntz"
_FILE_KEY_SCHEMA = pa.schema(
    {"archive": pa.string(), "size": pa.int64(), "modified_at": "timestamp[us]"}
)

# File name, size and modification time in microseconds.
_FileSignature = tuple[str, int, int]


class LandingFolderSource(DataSource):
    """Streaming source with the options ``folder``, ``limit`` (files per batch) and ``consumed``.

    Without ``consumed``, every file in the folder is treated as new, so each batch must move its
    files out. Otherwise ``consumed`` is the path of the table where each batch records its files,
    and a file is new unless it is recorded there with the same size and modification time.
    """

    @classmethod
    def name(cls) -> str:
        return "skytally_landing"

    def schema(self) -> str:
        return _DELIVERY_SCHEMA

    def streamReader(self, schema) -> "_LandingReader":
        return _LandingReader(self.options)


class _LandingReader(DataSourceStreamReader):
    """Lists the folder only when the backlog is empty, and tracks only files still present."""

    def __init__(self, options: Mapping[str, str]):
        self._folder = options["folder"]
        self._consumed = options.get("consumed")
        self._limit = int(options.get("limit", FILES_PER_BATCH))
        self._latest = self.initialOffset()
        self._backlog: Iterator[_FileSignature] = iter(())
        self._known: set[_FileSignature] | None = None

    def initialOffset(self) -> dict:
        return {"files": "[]"}

    def latestOffset(self) -> dict:
        if not (batch_files := list(islice(self._backlog, self._limit))):
            self._backlog = iter(
                sorted(self._new_files(), key=lambda signature: signature[::-1])
            )
            batch_files = list(islice(self._backlog, self._limit))
        if batch_files:
            # The timestamp keeps offsets distinct when identical files are redelivered.
            self._latest = {
                "listed_at": time.time_ns(),
                "files": json.dumps(batch_files),
            }
        return self._latest

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._latest = end
        return [InputPartition(json.loads(end["files"]))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            signatures = pa.record_batch(
                list(zip(*partition.value)), schema=_FILE_KEY_SCHEMA
            )
            paths = [f"{self._folder}/{name}" for name, *_ in partition.value]
            yield signatures.add_column(0, "path", pa.array(paths))

    def _new_files(self) -> set[_FileSignature]:
        current_files = {
            entry
            for entry in files.scan_folder(self._folder)
            if entry[0].endswith(".zip")
        }
        if self._consumed is None:
            return current_files
        new_files = current_files.difference(
            self._entered() if self._known is None else self._known
        )
        self._known = current_files
        return new_files

    def _entered(self) -> Iterator[_FileSignature]:
        if files.exists(self._consumed):
            fs, fs_path = files.resolve_path(self._consumed)
            for batch in ds.dataset(
                fs_path, _FILE_KEY_SCHEMA, "parquet", fs
            ).to_batches():
                columns = (
                    batch["archive"],
                    batch["size"],
                    batch["modified_at"].cast(pa.int64()),
                )
                yield from zip(*(column.to_pylist() for column in columns))


def start_landing_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    track_seen_files: bool,
    archives_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that passes new ZIP files to ``process_batch``, which must be idempotent.

    Each batch has the columns ``path``, ``archive`` (the file name), ``size`` and ``modified_at``,
    with the oldest files first. With ``track_seen_files``, a file is reprocessed only if its size or
    modification time changes. Otherwise every file in the folder is treated as new, so
    ``process_batch`` must move its files out.

    Without ``poll_seconds``, this blocks until all available files are processed and returns the
    stopped query.
    """
    table = f"{files.qualified(output)}/deliveries"

    def record_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, observation = observe_metrics(batch_df, files=F.count("*"))
        write_batch(batch_df, table, batch_id)
        if observation.get["files"]:
            process_batch(
                spark.read.schema(_DELIVERY_SCHEMA).parquet(
                    f"{table}/batch={batch_id}"
                ),
                batch_id,
            )

    spark.dataSource.register(LandingFolderSource)
    options = {
        "folder": files.qualified(landing),
        "limit": archives_per_batch or FILES_PER_BATCH,
    }
    reader = spark.readStream.format(LandingFolderSource.name()).options(**options)
    deliveries_df = (
        reader.option("consumed", table) if track_seen_files else reader
    ).load()
    query = start(deliveries_df, record_and_process_batch, output, poll_seconds or 0)
    if poll_seconds is None:
        # A Python data source cannot provide an end offset for the availableNow trigger.
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def read_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read all deliveries recorded by `start_landing_stream`, each with its ``batch``."""
    return read_batches(spark, f"{output}/deliveries", _DELIVERY_SCHEMA)


def unique_delivery_name(batch_id: Column, archive: Column | str = "archive") -> Column:
    """Prefix the archive name with its batch ID to make it unique across a job's deliveries."""
    return F.format_string("%06d-%s", batch_id, archive)
