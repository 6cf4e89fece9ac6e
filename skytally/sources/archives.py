"""Write, extract and parse ZIP archives of station files in Python tasks.

An archive is readable if it is complete and every entry matches its checksum. Its members are the
top-level ``*.csv`` entries; if a name is duplicated, the last entry is used. Entry names are always
treated as data, never as filesystem paths.
"""

import codecs
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.functions.addresses import stored_name
from skytally.functions.csv_cells import HEADER_BYTES, starts_with_header
from skytally.operators.groups import spread
from skytally.sources.blobs import (
    CHUNK_BYTES,
    Expansion,
    expand_rows,
    expansion,
    is_unchanged,
    run_for_side_effects,
)
from skytally.sources.station_csv import validate_cells
from skytally.sources.text_blocks import parse_blocks
from skytally.storage.files import open_file, publish
from skytally.storage.scratch import written

# Archives up to this size are fetched in one request; larger ones are read from storage in chunks.
IN_MEMORY_BYTES = 32 << 20
# Approximate uncompressed bytes per task when a large archive is split across several tasks.
SLICE_BYTES = 32 << 20
ARCHIVES_PER_TASK = 32

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MEMBER_SCHEMA = "readable boolean, member string, n_copies int, member_size long, sha256 string, usable boolean"

# Takes a member's entry, the number of entries with that name and its data stream; yields rows.
MemberReader = Callable[[zipfile.ZipInfo, int, BinaryIO], Iterable[tuple]]


class CorruptArchiveError(Exception):
    """An archive is corrupt. ``is_late`` is true if some of its rows were already emitted."""

    is_late = False


class StorageError(Exception):
    """A storage read failed. The task is retried, and the archive is not marked as corrupt."""


def catalog_archives(
    archives: DataFrame, digests: bool = False, skip_changed: bool = False
) -> DataFrame:
    """Verify the archive at each ``path`` and list its members.

    Adds ``readable``, ``member``, ``n_copies``, ``member_size``, ``sha256`` (null unless
    ``digests`` is set), ``usable`` (whether the member has the standard header) and ``slice``.
    An archive that is unreadable or has no members produces one row with a null member.
    ``skip_changed`` skips files that have been replaced since they were listed.
    """

    def list_members(path: str, *stamp) -> list[tuple]:
        if stamp and not is_unchanged(path, *stamp):
            return []
        with open_archive(path) as source:
            members = _verified_members(source, digests)
        rows, offset = [], 0
        for entry, *metadata in members or ():
            rows.append((True, entry.filename, *metadata, offset // SLICE_BYTES))
            offset += entry.file_size
        return rows or [(members is not None, *[None] * 6)]

    input_cols = ["path", "size", "modified_at"] if skip_changed else ["path"]
    archives = spread(archives, "path", per_task=ARCHIVES_PER_TASK)
    return expand_rows(
        archives, list_members, input_cols, f"{_MEMBER_SCHEMA}, slice long"
    )


def unpack_members(archives: DataFrame) -> DataFrame:
    """Like `catalog_archives`, but read archives from ``content`` and replace it with member bytes.

    Each entry is decompressed once. A large archive emits members before all checksums are verified.
    If one then fails, its unreadable row has ``revokes`` set, and its other rows must be discarded.
    """

    def read_member(
        entry: zipfile.ZipInfo, copies: int, data: BinaryIO
    ) -> Iterator[tuple]:
        content = data.read()
        metadata = len(content), hashlib.sha256(content).hexdigest()
        has_header = starts_with_header(content[:HEADER_BYTES])
        yield True, entry.filename, copies, *metadata, has_header, False, content

    def unpack(content: bytes | None) -> Iterator[tuple]:
        member = None
        try:
            for member in _buffer_rows(
                scan_entries(io.BytesIO(content or b""), read_member)
            ):
                yield member
        except CorruptArchiveError as error:
            yield False, *[None] * 5, error.is_late, None
        else:
            if member is None:
                yield True, *[None] * 5, False, None

    added_ddl = f"{_MEMBER_SCHEMA}, revokes boolean, content binary"
    return expand_rows(archives, unpack, ["content"], added_ddl, ["content"])


def scan_entries(
    source: BinaryIO, read_member: MemberReader, first: int = 0, stop: int | None = None
) -> Iterator[tuple]:
    """Verify a range of entries, passing members to ``read_member``. Raises `CorruptArchiveError`."""
    with as_damage(), zipfile.ZipFile(source) as archive:
        name_counts = Counter(archive.namelist())
        for entry in archive.infolist()[first:stop]:
            with archive.open(entry) as data:
                if (
                    is_station_file(entry.filename)
                    and archive.getinfo(entry.filename) is entry
                ):
                    yield from read_member(entry, name_counts[entry.filename], data)
                while data.read(CHUNK_BYTES):
                    pass


def scan_archive_file(
    path: str, read_member: MemberReader, first: int, stop: int | None
) -> Iterator[tuple]:
    """Run `scan_entries` on a file, buffering one slice. Each row must end in bytes or None."""
    with open_archive(path) as source:
        yield from _buffer_rows(scan_entries(source, read_member, first, stop))


def _buffer_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    buffer, buffered_bytes, has_flushed = [], 0, False
    try:
        for row in rows:
            buffer.append(row)
            buffered_bytes += len(row[-1] or b"")
            if buffered_bytes > SLICE_BYTES:
                yield from buffer
                buffer, buffered_bytes, has_flushed = [], 0, True
    except CorruptArchiveError as error:
        error.is_late = has_flushed
        raise
    yield from buffer


def entry_slices(path: str) -> list[tuple[int, int | None, bool]]:
    """Split entries into slice-sized ranges, flagging those where one entry exceeds that size."""
    try:
        with open_archive(path) as source, as_damage(), zipfile.ZipFile(
            source
        ) as archive:
            sizes = [entry.file_size for entry in archive.infolist()]
    except CorruptArchiveError:
        return [(0, None, False)]
    slices, first, total = [], 0, 0
    for index, size in enumerate(sizes):
        if index and total + size > SLICE_BYTES:
            slices.append((first, index, total > SLICE_BYTES))
            first, total = index, 0
        total += size
    return [*slices, (first, len(sizes), total > SLICE_BYTES)]


def is_station_file(name: str) -> bool:
    """Return whether an entry name denotes a station file, i.e. a top-level CSV."""
    return name.endswith(".csv") and "/" not in name


def line_blocks(head: bytes, data: BinaryIO) -> Iterator[bytes]:
    """Yield ``head`` and the remaining ``data`` in blocks of whole lines, stripping the BOM."""
    parts = [head.removeprefix(codecs.BOM_UTF8)]
    while chunk := data.read(CHUNK_BYTES):
        if line_end := max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1:
            yield b"".join([*parts, chunk[:line_end]])
            parts = []
        parts.append(chunk[line_end:])
    if any(parts):
        yield b"".join(parts)


@contextmanager
def as_damage() -> Iterator[None]:
    """Re-raise the various errors from reading a corrupt ZIP as `CorruptArchiveError`."""
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(str(error)) from error


def validate_members(
    catalog: DataFrame, columns: Sequence[str], *keys: str, keep_date_text: bool = False
) -> DataFrame:
    """Run `validate_cells` on a catalog's `member_cells`, for jobs that need the catalog first."""
    cells_df = member_cells(catalog, columns, *keys)
    return validate_cells(cells_df, columns, keep_date_text=keep_date_text)


def member_cells(catalog: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Return the keys, ``member`` and parsed cells for every line of a catalog's usable members.

    Text is decompressed and parsed in blocks, so members may be of any size. Blocks are shuffled
    only for members larger than one slice, so that they are parsed in parallel. The catalog is
    read more than once, so checkpoint it first.
    """
    usable_df = catalog.where("usable")
    is_large = F.col("member_size") > SLICE_BYTES
    cells_df = parse_blocks(*_text_blocks(usable_df.where(~is_large), keys), columns)
    if usable_df.where(is_large).isEmpty():
        return cells_df
    slices_df, decompress = _text_blocks(usable_df.where(is_large), keys)
    blocks_df = spread(slices_df.mapInArrow(*decompress))
    return cells_df.union(
        parse_blocks(blocks_df, Expansion(iter, decompress.schema), columns)
    )


def _text_blocks(
    members: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Expansion]:
    def read_blocks(path: str, names: list[str]) -> Iterator[tuple]:
        with open_archive(path) as source, zipfile.ZipFile(source) as archive:
            for name in names:
                with archive.open(name) as data:
                    yield from (
                        (name, block)
                        for block in line_blocks(data.read(HEADER_BYTES), data)
                    )

    slices_df = (
        spread(members, "path", "slice", per_task=ARCHIVES_PER_TASK)
        .groupBy(*keys, "path", "slice")
        .agg(F.collect_list("member").alias("names"))
    )
    input_cols = ["path", "names"]
    added_ddl = "member string, block binary"
    return slices_df, expansion(
        slices_df, read_blocks, input_cols, added_ddl, drop=[*input_cols, "slice"]
    )


def catalog_rejects(catalog: DataFrame, *keys: str) -> DataFrame:
    """Return the keys, ``member`` and ``reason`` for unreadable archives and bad-header members."""
    reason = F.expr("IF(readable, 'bad_header', 'unreadable') AS reason")
    return catalog.where("NOT readable OR NOT usable").select(*keys, "member", reason)


def member_name(name: Column) -> Column:
    """Return a top-level entry name, applying `stored_name` only if the name contains a slash."""
    return F.when(name.contains("/"), stored_name(name)).otherwise(name)


def write_archives(members: DataFrame) -> None:
    """Write each ``member`` with its ``content`` into the ZIP at its ``path``.

    Members are streamed one at a time. Writes are atomic, and the same members always produce the
    same bytes. Null content adds no entry, but its archive is still written. Entry sizes are stored
    in the local headers, ahead of the data, so entries can be recovered from a truncated copy.
    """
    run_for_side_effects(
        _pack_members(members.select("path", "member", "content"), read_back=False)
    )


def write_and_verify_archives(members: DataFrame) -> DataFrame:
    """Like `write_archives`, but each task also verifies its archives by reading them back.

    Returns the input rows without ``content`` and with the ``member_size`` that was read back.
    """
    return written(_pack_members(members, read_back=True))


def _pack_members(members: DataFrame, read_back: bool) -> DataFrame:
    schema = StructType(members.drop("content").schema.fields[:]).add(
        "member_size", "long"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for path, group in groupby(rows, key=lambda row: row["path"]):
            packed, sizes = [], {}
            publish(path, partial(_write_zip, group, packed))
            if read_back:
                with open_archive(path) as source:
                    sizes = dict(
                        scan_entries(
                            source,
                            lambda entry, *_: [(entry.filename, entry.file_size)],
                        )
                    )
            output_rows = [
                row | {"member_size": sizes.get(row["member"])} for row in packed
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_df = members.repartition("path").sortWithinPartitions("path", "member")
    return sorted_df.mapInArrow(pack_partition, schema)


def _write_zip(rows: Iterable[dict], packed: list[dict], sink: BinaryIO) -> None:
    buffer = _EntryBuffer(sink)
    with zipfile.ZipFile(buffer, "w") as archive:
        for row in rows:
            if (content := row.pop("content")) is not None:
                entry = zipfile.ZipInfo(row["member"])
                entry.external_attr = 0o644 << 16
                archive.writestr(entry, content, zipfile.ZIP_DEFLATED, compresslevel=3)
                buffer.send()
            packed.append(row)
    buffer.send()


class _EntryBuffer(io.BytesIO):
    """Buffers one entry so that its size can be written to its header before it is flushed."""

    def __init__(self, sink: BinaryIO):
        super().__init__()
        self._sink, self._sent = sink, 0

    def tell(self) -> int:
        return self._sent + super().tell()

    def seek(self, position: int) -> int:
        return self._sent + super().seek(position - self._sent)

    def send(self) -> None:
        self._sent += self._sink.write(self.getvalue())
        self.truncate(super().seek(0))


def open_archive(path: str) -> BinaryIO:
    """Open an archive so that storage read failures cannot be mistaken for corruption."""
    source = open_file(path)
    if source.size() > IN_MEMORY_BYTES:
        return io.BufferedReader(_GuardedReader(source), CHUNK_BYTES)
    with source:
        return io.BytesIO(source.read())


class _GuardedReader(io.RawIOBase):
    """Bounds-checks offsets from corrupt archives and raises `StorageError` for storage failures."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset points before the start of the archive")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._source.read_at(read_size, self._position)
                if read_size > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._source.close()
        super().close()


def _verified_members(source: BinaryIO, digests: bool) -> list[tuple] | None:
    """Return (entry, copies, size, digest, usable) per member, or None for a corrupt archive."""

    def read_metadata(
        entry: zipfile.ZipInfo, copies: int, data: BinaryIO
    ) -> Iterator[tuple]:
        head = data.read(HEADER_BYTES)
        digest = hashlib.sha256(head)
        while digests and (chunk := data.read(CHUNK_BYTES)):
            digest.update(chunk)
        sha256 = digest.hexdigest() if digests else None
        yield entry, copies, entry.file_size, sha256, starts_with_header(head)

    try:
        return list(scan_entries(source, read_metadata))
    except CorruptArchiveError:
        return None
