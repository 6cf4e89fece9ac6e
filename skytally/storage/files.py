"""Whole-file I/O for formats that Spark cannot read or write, such as ZIP archives.

Paths follow Spark's conventions: one without a scheme is on the session's default file system.
PyArrow opens them, so it needs its own access to the store (``hdfs://``, ``s3a://``, ``gs://``).
"""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

_remote_roots: dict[str, tuple[fs.FileSystem, str]] = {}
_default_filesystems: dict[str, str] = {}


def qualified(path: str) -> str:
    """Qualify a path as Spark would, so that it resolves to the same location in every task."""
    if re.match(r"\w+:/", path):
        return path
    default_fs = _get_default_filesystem()
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    return default_fs.removesuffix("/") + path


def _get_default_filesystem() -> str:
    """Hadoop's ``fs.defaultFS``. Tasks have no session, so they must be given qualified paths."""
    try:
        spark = None if TaskContext.get() else SparkSession.active()
    except PySparkRuntimeError:
        spark = None
    if spark is None:
        return "file:///"
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_filesystems:
        _default_filesystems[app_id] = (
            spark.newSession().sql("SET fs.defaultFS").first().value
        )
    return spark.conf.get("fs.defaultFS", _default_filesystems[app_id])


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path to its file system and the path within that file system."""
    path = re.sub(r"\Afile:/+", "/", qualified(path))
    uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)?", path, re.DOTALL)
    if not uri_match:
        return fs.LocalFileSystem(), os.path.abspath(path)
    scheme, authority, uri_path = uri_match.groups("")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root not in _remote_roots:
        _remote_roots[root] = fs.FileSystem.from_uri(root)
    filesystem, base = _remote_roots[root]
    return filesystem, base.rstrip("/") + uri_path


def as_uri(path: str) -> str:
    """Convert a local path to a URI, so that Spark and every executor resolve it the same way."""
    return path if re.match(r"\w+:/", path) else f"file://{os.path.abspath(path)}"


def exists(path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden.

    Returns an empty list if the folder does not exist.
    """
    filesystem, fs_path = resolve_path(folder)
    infos = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    visible = [entry for entry in infos if not entry.base_name.startswith((".", "_"))]
    return sorted(visible, key=lambda entry: entry.base_name)


def scan_folder(folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name and `stamp` of each visible file. Local folders are scanned lazily."""
    filesystem, fs_path = resolve_path(folder)
    if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(fs_path):
        with os.scandir(fs_path) as dir_entries:
            for entry in dir_entries:
                if entry.is_file() and not entry.name.startswith((".", "_")):
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
    else:
        for info in entries(folder):
            if info.is_file:
                yield info.base_name, info.size, info.mtime_ns // 1000


def stamp(path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time in epoch microseconds, or None if missing."""
    filesystem, fs_path = resolve_path(path)
    info = filesystem.get_file_info(fs_path)
    return (info.size, info.mtime_ns // 1000) if info.is_file else None


def names(folder: str) -> list[str]:
    """List the names of a folder's `entries`."""
    return [entry.base_name for entry in entries(folder)]


def make_folder(path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    filesystem, fs_path = resolve_path(path)
    filesystem.create_dir(fs_path)


def open_file(path: str) -> BinaryIO:
    """Open a file for reading with random access."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.open_input_file(fs_path)


def publish(path: str, write: Callable[[BinaryIO], object]) -> None:
    """Write a file atomically by calling ``write`` on a hidden temporary file and renaming it.

    Readers never see a partial file, and retried or speculative tasks cannot interleave writes.
    """
    filesystem, fs_path = resolve_path(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            write(sink)
        _rename(filesystem, temp_path, fs_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def _rename(filesystem: fs.FileSystem, source: str, target: str) -> None:
    try:
        filesystem.move(source, target)
    except OSError:
        if not all(info.is_file for info in filesystem.get_file_info([source, target])):
            raise
        # HDFS can't rename onto an existing file, so move that file to a hidden backup first.
        filesystem.move(
            target, f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.replaced"
        )
        filesystem.move(source, target)


def write_bytes_atomic(path: str, content: bytes) -> None:
    """Write in-memory bytes to a file atomically using `publish`."""
    publish(path, lambda sink: sink.write(content))


def move(source: str, target: str) -> None:
    """Move a file within one file system.

    Idempotent: repeating a completed move is a no-op, even if a new file now exists at the source.
    """
    if exists(target):
        return
    filesystem, fs_path = resolve_path(target)
    filesystem.create_dir(posixpath.dirname(fs_path))
    _rename(filesystem, resolve_path(source)[1], fs_path)


def move_folder(source: str, target: str) -> None:
    """Rename a folder. Object stores have no folders, so their files are moved individually."""
    filesystem, fs_path = resolve_path(source)
    if filesystem.type_name in ("local", "hdfs"):
        move(source, target)
        return
    for entry in filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=True)
    ):
        if entry.is_file:
            relative_path = entry.path.removeprefix(fs_path)
            move(source + relative_path, target + relative_path)


def total_size(path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, fs_path = resolve_path(path)
    info = filesystem.get_file_info(fs_path)
    infos = (
        [info]
        if info.is_file
        else filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    )
    return sum(entry.size for entry in infos if entry.is_file)
