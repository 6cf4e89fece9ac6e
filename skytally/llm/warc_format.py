"""Serialize WARC 1.1 (ISO 28500) records and recover them from corrupt files."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import takewhile
from typing import BinaryIO, NamedTuple

from skytally.llm.gzip_member import CHUNK_BYTES, TRUNCATED_MESSAGE, GzipMember

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION.pattern)
_HEADER_FIELD = re.compile(r"([A-Za-z0-9_.-]+):(.*)\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
# Header fields that the standard requires exactly once in every record.
_REQUIRED_HEADERS = {"warc-record-id", "content-length", "warc-date", "warc-type"}
_DIGEST = re.compile(r"(md5|sha-?(?:1|256|512)):(.*)", re.IGNORECASE | re.ASCII)


class Entry(NamedTuple):
    """A file's byte range ``[start, end)``: a record, or a gap with the reason in ``damage``."""

    start: int
    end: int
    damage: str | None = None
    headers: dict[str, str] | None = None
    block: bytes | None = None


class _ReadResult(NamedTuple):
    """The entries read up to ``end``. ``damage`` describes any known corruption after them."""

    end: int
    entries: Iterable[Entry]
    damage: str | None = None


class _CorruptRecordError(Exception):
    """A record failed validation. Storage errors are not corruption and fail the task instead."""


def build_record(
    headers: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **integrity_headers}.items()
    )
    record = b"".join(
        [f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _RECORD_TERMINATOR]
    )
    return gzip.compress(record, compresslevel=1, mtime=0) if compress else record


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP block, or the whole block for other content types."""
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return block.partition(_RECORD_TERMINATOR)[2] if is_http else block


def recover_records(
    source: BinaryIO, max_bytes: int = MAX_RECORD_BYTES, members: bool = True
) -> Iterator[Entry]:
    """Yield every valid record in a seekable plain or gzipped file, and the gaps between them.

    After a validation failure, scanning resumes at the next gzip member or version line. False
    matches extend the current gap, which keeps its original reason. Entries inside a gzip member
    report the member's byte range.

    A member can contain any number of records, e.g. when a whole file was compressed at once. If
    it is corrupt, the records before the corruption are recovered and the gap starts where they
    end. That gap is reported even when it is empty because a valid record follows immediately.
    """
    size = source.seek(0, io.SEEK_END)
    position, gap = 0, None
    while position < size:
        try:
            source.seek(position)
            is_gzip_member = members and source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            read = _read_member if is_gzip_member else _read_record
            result = read(source, position, size, max_bytes)
        except _CorruptRecordError as error:
            gap = gap or Entry(position, size, str(error))
            position = _find_next_record_start(source, position + 1, size)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from result.entries
        position = result.end
        gap = Entry(position, size, result.damage) if result.damage else None
    if gap:
        yield gap


def _find_next_record_start(source: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, CHUNK_BYTES):
        source.seek(start)
        if match := _RECORD_START.search(source.read(CHUNK_BYTES + _VERSION_BYTES)):
            return start + match.start()
    return size


def _read_member(
    source: BinaryIO, start: int, size: int, max_bytes: int
) -> _ReadResult:
    member = GzipMember(source, start)
    content, end = member.buffered(), member.end
    entries = recover_records(content, max_bytes, members=False)
    if member.damage:
        if not (valid_length := _valid_prefix_length(content, member, max_bytes)):
            raise _CorruptRecordError(member.damage)
        entries, end = takewhile(
            lambda entry: entry.end <= valid_length, entries
        ), member.end_of(valid_length)
    return _ReadResult(
        end, (entry._replace(start=start, end=end) for entry in entries), member.damage
    )


def _valid_prefix_length(content: BinaryIO, member: GzipMember, max_bytes: int) -> int:
    """Return the byte length of the leading valid records in a corrupt gzip member.

    A record counts only if another version line follows it. Truncation leaves earlier bytes intact,
    but other corruption could be anywhere, so in that case each record also needs a block digest.
    """
    valid_length = 0
    with suppress(_CorruptRecordError):
        while True:
            end, [record], _ = _read_record(
                content, valid_length, member.size, max_bytes
            )
            content.seek(end)
            has_next = _VERSION.fullmatch(content.read(_VERSION_BYTES))
            if not (
                has_next
                and (
                    member.damage == TRUNCATED_MESSAGE or _block_digest(record.headers)
                )
            ):
                break
            valid_length = end
    return valid_length


def _read_record(
    source: BinaryIO, start: int, size: int, max_bytes: int
) -> _ReadResult:
    source.seek(start)
    if not _VERSION.fullmatch(source.read(_VERSION_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(source, max_bytes)
    if not _REQUIRED_HEADERS <= headers.keys():
        raise _CorruptRecordError("missing field")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("wrong length")
    block_start = source.tell()
    length = int(headers["content-length"])
    end = block_start + length + len(_RECORD_TERMINATOR)
    if end > size:
        raise _CorruptRecordError("cut record")
    source.seek(block_start + length)
    if source.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise _CorruptRecordError("wrong length")
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    source.seek(block_start)
    block = source.read(length)
    if not _digest_matches(headers, block):
        raise _CorruptRecordError("wrong block digest")
    return _ReadResult(end, [Entry(start, end, None, headers, block)])


def _read_headers(source: BinaryIO, max_bytes: int) -> dict[str, str]:
    """Parse the header fields into a dict keyed by lowercase name.

    A truncated header that runs into the next record is treated as corrupt.
    """
    headers = {}
    name = None
    remaining_bytes = max_bytes
    while (raw_line := source.readline(remaining_bytes + 2)) != b"\r\n":
        if (remaining_bytes := remaining_bytes - len(raw_line)) < 0:
            raise _CorruptRecordError("oversized header")
        line = raw_line.decode(errors="replace")
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif field := _HEADER_FIELD.fullmatch(line):
            name = field[1].lower()
            value = field[2].strip(" \t")
            if name in headers and name in _REQUIRED_HEADERS:
                raise _CorruptRecordError("repeated field")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        else:
            raise _CorruptRecordError("malformed header")
    return headers


def _block_digest(headers: Mapping[str, str]) -> re.Match | None:
    return _DIGEST.fullmatch(headers.get("warc-block-digest", ""))


def _digest_matches(headers: Mapping[str, str], block: bytes) -> bool:
    """Verify a hex or base32 block digest. Missing digests and unknown algorithms are accepted."""
    if not (declared_digest := _block_digest(headers)):
        return True
    algorithm = declared_digest[1].lower().replace("-", "")
    expected = declared_digest[2].lower()
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
