"""Helpers for starting streaming queries and creating file stream sources."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from skytally.storage import files
from skytally.storage.scratch import create_scratch_table_path

STREAM = "stream"

# Spark skips files older than maxFileAge (one week by default), and the limit cannot be disabled.
_MAX_FILE_AGE = "3650000d"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start an update-mode query. ``process_batch`` must be idempotent, as batches can replay."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


def make_file_stream_reader(
    spark: SparkSession, schema: StructType | str, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader that reads at most ``max_files`` files per micro-batch.

    Every path is read once, regardless of arrival time or file age. To do this, Spark keeps all
    previously seen paths in driver memory.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def replay_as_stream(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Stream a Parquet table in roughly ``num_batches`` micro-batches, for backfills and test runs.

    ``df`` is the table at ``path``, or a projection of it. Batches consist of whole files, so a
    table with too few files is first copied to scratch space as smaller files with the same rows.
    """
    spark = df.sparkSession
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = create_scratch_table_path(spark, "feed")
        rows_per_file = math.ceil(
            df.count() / num_batches / spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(files.names(path))
    return make_file_stream_reader(
        spark, df.schema, math.ceil(num_files / num_batches)
    ).parquet(path)
