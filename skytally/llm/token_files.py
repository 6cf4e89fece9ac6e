"""Store a corpus as one stream of token ids, ordered by document id, in `plane_format` files.

Texts are shuffled once, range-partitioned by id. Each task tokenizes its partition and streams the
token ids into files of bounded size. The ``manifest`` table is written last and has one row per
file with the global offset of its first token. A folder without a manifest is not a valid corpus.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.byte_bpe import TextEncoder
from skytally.llm.frames import column, to_utf8_bytes
from skytally.llm.plane_format import PlaneReader, PlaneConfig, PlaneWriter
from skytally.llm.tokens import ID_TYPE
from skytally.llm.words import each_value
from skytally.operators.groups import get_shuffle_partitions, spread
from skytally.sources.blobs import expand_rows
from skytally.storage import files

MAX_TOKENS_PER_FILE = 1 << 27
MAX_DOCUMENTS_PER_FILE = 1 << 19

_FILE_STATS_COLUMNS = (
    "task",
    "first_id",
    "last_id",
    "n_documents",
    "n_tokens",
    "n_bytes",
)
_FILE_STATS_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_FILE_STATS_COLUMNS, pa.int64())
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    plane_config: PlaneConfig = PlaneConfig(),
    tokens_per_file: int = MAX_TOKENS_PER_FILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each row's token ids plus ``eos_id`` in ascending id order and return the manifest.

    Null or empty text produces only ``eos_id``, and null document ids sort first. Duplicate rows
    are kept, and rows sharing an id are ordered by a hash of their text. Documents are never split
    across files; a file is closed once it reaches ``tokens_per_file``. Other columns are ignored,
    and empty input produces no token files. Raises FileExistsError if the folder already contains
    a corpus.
    """
    spark, folder = docs.sparkSession, files.qualified(folder)
    if files.names(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    broadcast_encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_bytes())
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        encoded_texts = broadcast_encoder.value.encode(each_value(batch["text"]))
        return zip(batch["id"].to_pylist(), (ids + eos_bytes for ids in encoded_texts))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(map(encode_batch, batches))
        for file_index, first_doc in enumerate(documents):
            stats = _write_file(
                chain([first_doc], documents),
                folder,
                file_index,
                plane_config,
                tokens_per_file,
            )
            yield pa.RecordBatch.from_pylist([stats], _FILE_STATS_SCHEMA)

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    # Use the source partition as the final tiebreaker so heavily duplicated rows can be split up.
    sorted_df = (
        texts_df.withColumns(
            {"hash": F.xxhash64("text"), "source": F.spark_partition_id()}
        )
        .repartitionByRange(get_shuffle_partitions(texts_df), "id", "hash", "source")
        .sortWithinPartitions("id", "hash")
    )
    schema = "file string, " + ", ".join(f"{name} long" for name in _FILE_STATS_COLUMNS)
    stats_df = sorted_df.select("id", "text").mapInArrow(write_partition, schema)
    start = F.sum("n_tokens").over(Window.orderBy("task", "file")) - F.col("n_tokens")
    stats_df.withColumn("start", start).drop("task").write.parquet(
        f"{folder}/manifest", "append"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its ``path``, ``start``, document id range and sizes."""
    path = F.concat_ws("/", F.lit(files.qualified(folder)), "file")
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def read_documents(
    spark: SparkSession, folder: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return each document's id, global ``start`` offset, ``n_tokens`` and ``ids`` (uint32)."""

    def read_file(path: str, file_start: int) -> Iterator[tuple]:
        with files.open_file(path) as source:
            reader, offset = PlaneReader(source), 0
            for doc_id, has_id, length in reader.documents.tolist():
                ids = reader.read(offset, offset + length).tobytes()
                yield doc_id if has_id else None, file_start + offset, length, ids
                offset += length

    files_df = spread(read_manifest(spark, folder).select("path", "start"), per_task=1)
    added_schema = "id long, start long, n_tokens long, ids binary"
    docs_df = expand_rows(
        files_df, read_file, files_df.columns, added_schema, drop=files_df.columns
    )
    return docs_df.withColumnRenamed("id", id_col)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int, window_size: int = 4096
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, e.g. to resume a training run.

    Only the files and blocks overlapping the range are read. Returns pieces with ``start`` and
    ``ids`` columns, split at every multiple of ``window_size`` and at file boundaries.
    """

    def read_pieces(path: str, file_start: int) -> Iterator[tuple]:
        with files.open_file(path) as source:
            reader, offset = PlaneReader(source), max(start, file_start)
            while offset < (
                end := min(
                    offset - offset % window_size + window_size,
                    stop,
                    file_start + reader.n_tokens,
                )
            ):
                yield offset, reader.read(
                    offset - file_start, end - file_start
                ).tobytes()
                offset = end

    overlapping_df = read_manifest(spark, folder).filter(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    files_df = spread(overlapping_df.select("path", "start"), per_task=1)
    return expand_rows(
        files_df,
        read_pieces,
        files_df.columns,
        "start long, ids binary",
        files_df.columns,
    )


def _write_file(
    documents: Iterator[tuple],
    folder: str,
    file_index: int,
    plane_config: PlaneConfig,
    tokens_per_file: int,
) -> dict:
    """Write documents until the file reaches its token or document limit, and return its stats.

    File names are unique per task attempt, so retries cannot collide.
    """
    partition_id = TaskContext.get().partitionId()
    stats = {
        "task": partition_id,
        "file": f"{partition_id:06d}-{file_index:06d}-{uuid.uuid4().hex}.planes",
    }

    def write(sink: BinaryIO) -> None:
        writer = PlaneWriter(sink, plane_config)
        for doc_id, ids in documents:
            writer.add(doc_id, ids)
            stats.setdefault("first_id", doc_id)
            stats["last_id"] = doc_id
            if (
                writer.n_tokens >= tokens_per_file
                or len(writer.documents) >= MAX_DOCUMENTS_PER_FILE
            ):
                break
        writer.finish()
        stats.update(n_documents=len(writer.documents), n_tokens=writer.n_tokens)
        stats["n_bytes"] = sink.tell()

    files.publish(f"{folder}/{stats['file']}", write)
    return stats
