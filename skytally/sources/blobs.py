"""List, save and inspect whole files on the executors, with one DataFrame row per file."""

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.storage import files
from skytally.storage.files import exists, move, open_file, write_bytes_atomic
from skytally.storage.scratch import checkpoint_reliably

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000


class Expansion(NamedTuple):
    """A ``mapInArrow`` function and its output schema."""

    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over each row's ``input_cols``, appending each result as new columns.

    Output is emitted in size-limited batches, so one row may expand to any amount of data.
    """
    return df.mapInArrow(*expansion(df, func, input_cols, added_ddl, drop))


def expansion(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> Expansion:
    """Build the `Expansion` for `expand_rows`, so callers can chain more work in the same task."""
    passthrough_schema = df.drop(*drop).schema
    passthrough_cols = passthrough_schema.names
    added_schema = StructType.fromDDL(added_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)

    def build_batch(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        passthrough = [
            batch[name].take(pa.array(row_indices)) for name in passthrough_cols
        ]
        added = [
            pa.array(column, dtype)
            for column, dtype in zip(columns, added_arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough + added, passthrough_cols + added_arrow_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, size = [], 0
            for index, args in enumerate(zip(*(batch[name] for name in input_cols))):
                for result in func(*(arg.as_py() for arg in args)):
                    results.append((index, *result))
                    size += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, str))
                    )
                    if size >= BATCH_BYTES or len(results) >= BATCH_ROWS:
                        yield build_batch(batch, results)
                        results, size = [], 0
            if results:
                yield build_batch(batch, results)

    return Expansion(
        expand_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def list_files(spark: SparkSession, folders: Iterable[str], suffix: str) -> DataFrame:
    """Return a snapshot of each file's ``path``, ``name``, ``size`` and ``modified_at`` (UTC).

    The folders are listed once, on the executors. Spark's built-in file sources would hold every
    name in driver memory and skip empty files, which must be reported like other corrupt files.
    """

    def list_folder(folder: str) -> Iterator[tuple]:
        for name, *stamp in files.scan_folder(folder):
            if name.endswith(suffix):
                yield f"{folder}/{name}", name, *stamp

    roots = pa.table({"folder": pa.array(map(files.qualified, folders), pa.string())})
    added_ddl = "path string, name string, size long, modified_at timestamp_ntz"
    listing_df = expand_rows(
        spark.createDataFrame(roots), list_folder, ["folder"], added_ddl, ["folder"]
    )
    return checkpoint_reliably(listing_df)


def is_unchanged(path: str, size: int, modified_at: dt.datetime) -> bool:
    """Return whether a file still has the size and modification time that `list_files` recorded."""
    microseconds = (modified_at - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1
    )
    return files.stamp(path) == (size, microseconds)


def filter_unchanged_files(listing_df: DataFrame) -> DataFrame:
    """Filter a `list_files` result to the files that have not been replaced or removed."""
    input_cols = ["path", "size", "modified_at"]
    added_ddl = "unchanged boolean"
    checked_df = expand_rows(
        listing_df, lambda *args: [(is_unchanged(*args),)], input_cols, added_ddl
    )
    return checked_df.where("unchanged").drop("unchanged")


def save_files(df: DataFrame) -> DataFrame:
    """Write each non-null ``content`` to its ``path`` when the result is evaluated.

    Writes are atomic, so tasks can be retried safely. The result omits the ``content`` column.
    """

    def save_file(path: str, content: bytes | None) -> Iterator[tuple]:
        if content is not None:
            write_bytes_atomic(path, content)
        yield (content is not None,)

    return expand_rows(
        df, save_file, ["path", "content"], "saved boolean", drop=["content"]
    )


def move_files(moves: DataFrame) -> None:
    """Eagerly move the file at each ``path`` to its ``target``. Moves are idempotent."""

    def move_file(path: str, target: str) -> list[tuple]:
        move(path, target)
        return [(True,)]

    run_for_side_effects(
        expand_rows(moves, move_file, ["path", "target"], "moved boolean")
    )


def move_folders(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Eagerly move each folder to its target, on the executors. Moves are idempotent."""

    def move_folder(path: str, target: str) -> list[tuple]:
        files.move_folder(path, target)
        return [(True,)]

    if targets:
        moves = spark.createDataFrame(
            pa.table({"path": [*targets], "target": [*targets.values()]})
        )
        run_for_side_effects(
            expand_rows(moves, move_folder, ["path", "target"], "moved boolean")
        )


def run_for_side_effects(df: DataFrame) -> None:
    """Evaluate a DataFrame to trigger its file writes or moves, and discard the output."""
    df.write.format("noop").mode("append").save()


def with_file_exists(df: DataFrame) -> DataFrame:
    """Add ``present``: whether a file exists at the row's ``path``."""
    return expand_rows(df, lambda path: [(exists(path),)], ["path"], "present boolean")


def with_size(df: DataFrame) -> DataFrame:
    """Add the ``size`` of the file at ``path``, which must exist."""

    def get_size(path: str) -> Iterator[tuple]:
        with open_file(path) as source:
            yield (source.size(),)

    return expand_rows(df, get_size, ["path"], "size long")


def with_head(df: DataFrame, size: int) -> DataFrame:
    """Add ``head``, the first ``size`` bytes of the file at ``path``, without reading the rest."""

    def read_head(path: str) -> Iterator[tuple]:
        with open_file(path) as source:
            yield (source.read(size),)

    return expand_rows(df, read_head, ["path"], "head binary")


def with_digest(df: DataFrame) -> DataFrame:
    """Add the ``size`` and ``sha256`` of the file at ``path``, or nulls if the path is null."""

    def compute_digest(path: str | None) -> list[tuple]:
        if path is None:
            return [(None, None)]
        digest = hashlib.sha256()
        with open_file(path) as source:
            while chunk := source.read(CHUNK_BYTES):
                digest.update(chunk)
            return [(source.tell(), digest.hexdigest())]

    return expand_rows(df, compute_digest, ["path"], "size long, sha256 string")
