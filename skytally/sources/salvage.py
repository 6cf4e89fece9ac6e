"""Recover station files from quarantined inputs: corrupt archives and headerless files.

A ZIP's central directory is at the end of the file and is lost first. Every entry also has a local
header, so a corrupt archive is scanned sequentially from its first byte. The scan stops before an
entry that is truncated or has no size in its local header, as nothing after it can be trusted.
"""

import re
import struct
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.csv_cells import HEADER_BYTES, starts_with_header
from skytally.functions.times import parse_time
from skytally.layout import COLUMNS
from skytally.operators.groups import spread
from skytally.sources.archives import (
    ARCHIVES_PER_TASK,
    CorruptArchiveError,
    as_damage,
    scan_entries,
    is_station_file,
    line_blocks,
    open_archive,
)
from skytally.sources.blobs import CHUNK_BYTES, expand_rows, expansion
from skytally.sources.station_csv import parse_lines
from skytally.sources.text_blocks import parse_blocks

RECOVERED_OUTCOMES = ("intact", "headerless")

# Local file header: signature, flags, compression method, CRC-32, two sizes and two lengths.
_LOCAL_HEADER_FORMAT = "<4s2xHH4xIIIHH"
_LOCAL_HEADER_SIGNATURE = b"PK\3\4"
_SIZE_FOLLOWS, _UTF8_NAME = 0x8, 0x800
_SIZE_IS_WIDE, _WIDE_SIZES_TAG = 0xFFFFFFFF, 1


def find_recovery_candidates(quarantined: DataFrame) -> DataFrame:
    """List the unusable files or archive members at each ``path``, with a recovery ``outcome``.

    An unreadable ``.zip`` yields all its members; a readable one yields only those without the
    standard header. ``member`` is null for a standalone file. The outcome is corrupt, intact (has
    the standard header), headerless (the first line is a full row with a valid timestamp) or
    unrecognised. An unreadable archive also yields a row with a null member and outcome unreadable.
    """
    added_schema = "member string, offset long, outcome string, line string"
    repartitioned = spread(quarantined, "path", per_task=ARCHIVES_PER_TASK)
    inspected = expand_rows(repartitioned, _inspect_file, ["path"], added_schema)
    is_valid_row = (
        F.expr(f"kind = 'data' AND n_cells = {len(COLUMNS)}")
        & parse_time("DATE").isNotNull()
    )
    line_outcome = F.when(is_valid_row, "headerless").otherwise("unrecognised")
    classified = parse_lines(inspected, []).withColumn(
        "outcome", F.coalesce("outcome", line_outcome)
    )
    return classified.select(*quarantined.columns, "member", "offset", "outcome")


def parse_recovered_files(candidates: DataFrame, *keys: str) -> DataFrame:
    """Parse each line of candidates in `RECOVERED_OUTCOMES` into keys, ``member`` and all cells."""

    def read_blocks(
        path: str, member: str | None, offset: int | None
    ) -> Iterator[tuple]:
        with _open_candidate(path, member, offset) as stream:
            yield from (
                (block,) for block in line_blocks(stream.read(HEADER_BYTES), stream)
            )

    input_cols = ["path", "member", "offset"]
    recoverable = candidates.filter(F.col("outcome").isin(*RECOVERED_OUTCOMES)).select(
        *keys, *input_cols
    )
    recoverable = spread(recoverable, "path", "member", per_task=ARCHIVES_PER_TASK)
    blocks = expansion(
        recoverable, read_blocks, input_cols, "block binary", drop=["path", "offset"]
    )
    return parse_blocks(recoverable, blocks, COLUMNS)


def _inspect_file(path: str) -> Iterator[tuple]:
    def inspect_entry(
        entry: zipfile.ZipInfo, copies: int, stream: BinaryIO
    ) -> Iterator[tuple]:
        if (sniff_result := _sniff_header(stream))[0] != "intact":
            yield entry.filename, None, *sniff_result

    with open_archive(path) as source:
        if not path.endswith(".zip"):
            yield None, None, *_sniff_header(source)
            return
        try:
            yield from list(scan_entries(source, inspect_entry))
        except CorruptArchiveError:
            yield None, None, "unreadable", None
            for name, offset in dict(_scan_local_entries(source)).items():
                yield name, offset, *_verify_and_sniff_entry(source, offset)


def _sniff_header(stream: BinaryIO) -> tuple[str | None, str | None]:
    """Return ``("intact", None)`` for a standard header, otherwise ``(None, first_line)``."""
    head = stream.read(HEADER_BYTES)
    if starts_with_header(head):
        return "intact", None
    block = next(line_blocks(head, stream), b"")
    return None, re.match(rb"[^\r\n]*", block)[0].decode(errors="replace")


def _verify_and_sniff_entry(
    source: BinaryIO, offset: int
) -> tuple[str | None, str | None]:
    entry = _read_local_header(source, offset)
    try:
        with as_damage(), zipfile.ZipExtFile(source, "r", entry) as stream:
            sniff_result = _sniff_header(stream)
            while stream.read(CHUNK_BYTES):
                pass
            return sniff_result
    except CorruptArchiveError:
        return "corrupt", None


def _scan_local_entries(source: BinaryIO) -> Iterator[tuple[str, int]]:
    """Scan contiguous entries from the start, yielding each station file's name and offset."""
    size, offset = source.seek(0, 2), 0
    while (
        entry := _read_local_header(source, offset)
    ) and source.tell() + entry.compress_size <= size:
        next_offset = source.tell() + entry.compress_size
        if is_station_file(entry.filename):
            yield entry.filename, offset
        offset = next_offset


def _read_local_header(source: BinaryIO, offset: int) -> zipfile.ZipInfo | None:
    """Read a local file header, leaving ``source`` positioned at the entry's data.

    Returns None if the header is invalid, truncated or does not declare the entry's size.
    """
    source.seek(offset)
    fixed_header = source.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    if len(fixed_header) < struct.calcsize(_LOCAL_HEADER_FORMAT):
        return None
    signature, flags, method, checksum, *sizes, name_length, extra_length = (
        struct.unpack(_LOCAL_HEADER_FORMAT, fixed_header)
    )
    name = source.read(name_length)
    extra = source.read(extra_length)
    if _SIZE_IS_WIDE in sizes:
        sizes = _parse_zip64_sizes(extra)
    is_complete = (len(name), len(extra)) == (name_length, extra_length)
    if (
        signature != _LOCAL_HEADER_SIGNATURE
        or flags & _SIZE_FOLLOWS
        or not (is_complete and sizes)
    ):
        return None
    entry = zipfile.ZipInfo(
        name.decode("utf-8" if flags & _UTF8_NAME else "cp437", "replace")
    )
    entry.compress_type, entry.CRC, (entry.compress_size, entry.file_size) = (
        method,
        checksum,
        sizes,
    )
    return entry


def _parse_zip64_sizes(extra: bytes) -> tuple[int, int] | None:
    """Return the compressed and uncompressed sizes, which ZIP64 stores in the opposite order."""
    while len(extra) >= 20:
        tag, length, uncompressed_size, compressed_size = struct.unpack_from(
            "<HHQQ", extra
        )
        if tag == _WIDE_SIZES_TAG and length >= 16:
            return compressed_size, uncompressed_size
        extra = extra[4 + length :]
    return None


@contextmanager
def _open_candidate(
    path: str, member: str | None, offset: int | None
) -> Iterator[BinaryIO]:
    with open_archive(path) as source:
        if member is None:
            yield source
        elif offset is None:
            with zipfile.ZipFile(source) as archive, archive.open(member) as stream:
                yield stream
        else:
            yield zipfile.ZipExtFile(source, "r", _read_local_header(source, offset))
