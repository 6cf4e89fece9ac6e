"""Write web pages as WARC files, and read WARC files with recovery from corruption."""

import io
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import warc_format
from skytally.llm.frames import column, row_key, salted_join, settled, to_utf8_bytes
from skytally.llm.words import each_value
from skytally.operators.groups import spread, with_group_totals
from skytally.sources.blobs import expand_rows
from skytally.storage import files

PAGE_ID_FIELD = "Page-ID"
READ_BUFFER_BYTES = 1 << 20

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder and return each archive's ``path`` and ``size``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id (nulls
    last) becomes a response record and the others become revisits of it. Null HTML is treated as
    empty, a null URL becomes ``about:blank``, and a null id omits the page id header. Exact
    duplicate rows produce identical records. Other columns are ignored, and empty input produces
    no archives. Archives are written atomically, and a retried task overwrites its own output.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = files.qualified(folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    payloads_df = pages_df.select(
        column(id_col).cast("long").alias("id"),
        F.coalesce(column(url_col).cast("string"), F.lit("about:blank")).alias("url"),
        to_utf8_bytes(html_col).alias("payload"),
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    payloads_df = payloads_df.withColumn(
        "key", row_key(*map(F.col, ("id", "url", "digest")))
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "key")
    with_first_df = with_group_totals(
        payloads_df, ["digest"], ["key"], first=(F.min(sort_key), F.min)
    )
    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        F.col("key") != F.col("first.key")
    )
    records_df = with_first_df.select(
        *payloads_df.columns, F.when(is_revisit, F.col("first.key")).alias("original")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page for batch in batches for page in zip(*map(each_value, batch.columns))
        )
        records = (
            warc_format.build_record(*_build_page_record(*page, date), compress)
            for page in pages
        )
        if first_record := next(records, None):
            path = (
                f"{folder}/part-{TaskContext.get().partitionId():06d}.warc"
                + ".gz" * compress
            )
            files.publish(
                path, lambda sink: sink.writelines(chain([first_record], records))
            )
            yield pa.record_batch({"path": [path], "size": [files.total_size(path)]})

    return settled(records_df.mapInArrow(write_archive, "path string, size long"))


def read_warc(
    archives_df: DataFrame, max_record_bytes: int = warc_format.MAX_RECORD_BYTES
) -> DataFrame:
    """Read the records and gaps (corrupt byte ranges) from each distinct, non-null ``path``.

    Each row has ``path``, the byte range ``start`` to ``end``, and either ``headers`` (keyed by
    lowercase name) and ``payload``, or the quarantine reason in ``damage``. Empty files produce no
    rows. Files and gzip members are streamed, so they can be any size. A record must fit in one
    row, so a header or block larger than ``max_record_bytes`` is also reported as a gap.
    """

    def read_entries(path: str) -> Iterator[tuple]:
        with io.BufferedReader(files.open_file(path), READ_BUFFER_BYTES) as source:
            for start, end, error, headers, block in warc_format.recover_records(
                source, max_record_bytes
            ):
                payload = None if error else warc_format.extract_payload(headers, block)
                yield start, end, error, headers, payload

    paths_df = spread(archives_df.select("path").dropna(), "path").distinct()
    added_schema = "start long, end long, damage string, headers map<string, string>, payload binary"
    return expand_rows(paths_df, read_entries, ["path"], added_schema)


def recover_warc(archives_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Load the archives into a new Parquet table in one pass and return its records and gaps."""
    entries_df = read_warc(archives_df).withColumn(
        "kind", F.expr("IF(damage IS NULL, 'record', 'gap')")
    )
    entries_df.write.partitionBy("kind").parquet(output)
    stored_df = archives_df.sparkSession.read.schema(entries_df.schema).parquet(output)
    records_df = stored_df.filter("kind = 'record'").select(
        "path", "start", "end", "headers", "payload"
    )
    return records_df, stored_df.filter("kind = 'gap'").select(
        "path", "start", "end", "damage"
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to.

    The struct is null for other record types and for revisits whose response is missing. An
    existing ``original`` column is replaced; all others are preserved. The input is scanned
    several times, so pass a materialized table.
    """
    headers = F.col("headers")
    responses_df = records_df.filter(headers["warc-type"] == "response").select(
        headers["warc-record-id"].alias("target"),
        F.struct(*map(column, columns)).alias("original"),
    )
    keyed_df = records_df.drop("original").select(
        F.struct("*").alias("record"),
        F.when(headers["warc-type"] == "revisit", headers["warc-refers-to"]).alias(
            "target"
        ),
        headers["warc-record-id"].alias("own"),
    )
    resolved_df = salted_join(
        keyed_df, responses_df.dropDuplicates(["target"]), "target", "own"
    )
    return resolved_df.select("record.*", "original")


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    key: bytes,
    original_key: bytes | None,
    date: str,
) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a page."""
    headers = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_FIELD] = str(page_id)
    if original_key:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_key),
        }
    return headers, _HTTP_HEAD % len(payload) + (b"" if original_key else payload)


def _record_id(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key, version=4).urn}>"
