"""Intermediate results. They live under ``spark.checkpoint.dir`` and so outlive any executor."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame, SparkSession

from skytally.session import observe_metrics
from skytally.storage import files
from skytally.storage.partitions import write_table

# Maps each scratch folder created by this process to the ID of the thread that created it.
_owned_folders: dict[str, int] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting: no other machine needs to see its files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the process or enclosing `scratch_scope` exits."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(folder)
    _owned_folders[folder] = threading.get_ident()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    DataFrames backed by those folders must not be evaluated after the block.
    """
    existing = set(_owned_folders)
    thread_id = threading.get_ident()
    try:
        yield
    finally:
        _delete_folders(
            path
            for path in set(_owned_folders) - existing
            if _owned_folders.get(path) == thread_id
        )


def release(folder: str) -> None:
    """Delete a scratch folder owned by this process early. Any other path is ignored."""
    _delete_folders({folder} & _owned_folders.keys())


def create_scratch_table_path(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder and return a path for a new table inside it."""
    return f"{create_scratch_folder(spark, prefix)}/rows"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table.

    Unlike `checkpoint_reliably`, this gives downstream plans size statistics and column pruning.
    """
    return write_table(rows, create_scratch_table_path(rows.sparkSession, "written"))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return the DataFrame materialized by `written` and named aggregates from the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return written(observed_df), observation.get


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet while several outputs are written from it.

    The staged copy is deleted when the block completes, so DataFrames derived from it must not be
    evaluated afterwards.
    """
    folder = create_scratch_folder(rows.sparkSession, "staged")
    yield write_table(rows, f"{folder}/rows")
    _delete_folders({folder})


def _delete_folders(folders: Iterable[str]) -> None:
    for folder in list(folders):
        del _owned_folders[folder]
        fs, fs_path = files.resolve_path(folder)
        with suppress(OSError):
            fs.delete_dir(fs_path)


atexit.register(_delete_folders, _owned_folders)
