"""Fetch URLs in bulk, from the web or from a table of recorded responses."""

import datetime as dt
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.groups import (
    SizedDataFrame,
    materialize_with_size,
    number_large_groups,
)
from skytally.session import observe_metrics
from skytally.sources.blobs import save_files
from skytally.sources.web import WebServer
from skytally.storage.partitions import list_partitions, read_back, write_batch
from skytally.storage.scratch import create_scratch_table_path

REQUESTS_PER_WAVE = 8_192

# Takes requests with a ``url`` and adds ``status`` and ``content`` to those whose URL it knows.
# The status is null on timeout. A server may set its batch size with ``wave_size(requests)``.
Server = Callable[[DataFrame], DataFrame]
ResponseTransform = Callable[[DataFrame], DataFrame]


def is_fetched() -> Column:
    """Return whether a response has status 200 and non-null content. Never null."""
    return F.expr("status <=> 200 AND content IS NOT NULL")


@dataclass(frozen=True)
class _ReplayServer:
    recorded: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return self.recorded.join(requests, "url")

    def wave_size(self, requests: DataFrame) -> float:
        """Disable batching: each batch would rescan the table, and the join is already parallel."""
        return math.inf


def make_replay_server(responses: DataFrame) -> Server:
    """Create a server that replays a table with one recorded response per URL."""
    return _ReplayServer(responses.select("url", "status", "content"))


def request_all(
    requests: DataFrame,
    server: Server,
    keep: ResponseTransform = lambda responses: responses,
    retries: int = 1,
    are_distinct: bool = False,
) -> DataFrame:
    """Eagerly send each distinct request for a ``url``, retrying failures.

    Adds the final response: ``outcome`` (ok, failed, or absent if the server doesn't know the
    URL), ``status`` and ``content``, which is null unless ok. Other columns must be non-null and
    are passed through with the request to avoid joining content later. Responses are materialized
    in scratch storage, so downstream actions send no further requests. The ``keep`` transform can
    store the content elsewhere instead, from the task that received it.

    Request and success counts are collected during the writes.
    """
    keys = requests.columns
    pending = requests if are_distinct else requests.distinct()
    fetched = []
    for _ in range(retries + 1):
        attempted = materialize_with_size(pending)
        responses, success_count = _send_requests(attempted, server, keep)
        fetched.append(responses.filter("outcome = 'ok'"))
        if success_count == attempted.n_rows:
            return reduce(DataFrame.union, fetched)
        pending = attempted.rows.join(fetched[-1].select(keys), keys, "left_anti")
    last_attempt = attempted.rows.join(responses.drop("content"), keys, "left")
    outcome = F.expr("IF(outcome IS NULL, 'absent', 'failed')")
    failures = last_attempt.filter("outcome IS DISTINCT FROM 'ok'").withColumn(
        "outcome", outcome
    )
    return reduce(DataFrame.union, fetched).unionByName(
        failures, allowMissingColumns=True
    )


def download_all(requests: DataFrame, server: Server, retries: int = 1) -> DataFrame:
    """Run `request_all`, saving each file to its request's ``path`` instead of returning it.

    Web downloads are streamed directly to their path, so files may be of any size.
    """
    if isinstance(server, WebServer):
        return request_all(
            requests, server.into_files(), lambda df: df.drop("content"), retries
        )
    return request_all(
        requests, server, lambda df: save_files(df).drop("saved"), retries
    )


def _send_requests(
    requests: SizedDataFrame, server: Server, keep: ResponseTransform
) -> tuple[DataFrame, int]:
    """Send requests in batches and return the materialized responses and the success count."""
    result_cols = {
        "outcome": F.when(is_fetched(), "ok").otherwise("failed"),
        "content": F.when(is_fetched(), F.col("content")),
    }
    table = create_scratch_table_path(requests.rows.sparkSession, "answers")
    success_count = 0
    for batch_id, batch in enumerate(_batch_requests(requests, server)):
        responses = keep(server(batch).withColumns(result_cols))
        observed, metrics = observe_metrics(
            responses, ok=F.count_if(F.col("outcome") == "ok")
        )
        write_batch(observed, table, batch_id)
        success_count += metrics.get["ok"]
    return read_back(responses, table), success_count


def _batch_requests(requests: SizedDataFrame, server: Server) -> Iterator[DataFrame]:
    """Split requests into batches to limit the work repeated when a task fails.

    Only a few tasks query a server, and batching keeps them short. Requests are assigned
    round-robin to balance each host across batches, and written to one partition per batch so
    that each batch reads only its own requests.
    """
    spark = requests.rows.sparkSession
    batch_size = REQUESTS_PER_WAVE
    if requests.n_rows > batch_size and hasattr(server, "wave_size"):
        batch_size = server.wave_size(requests.rows)
    if requests.n_rows <= batch_size:
        yield requests.as_lookup()
        return
    table = create_scratch_table_path(spark, "requests")
    wrapped = requests.rows.selectExpr("url", "struct(*) AS request")
    numbered = number_large_groups(wrapped, [], ["url"])
    batched = numbered.selectExpr(
        "request", f"pos % {math.ceil(requests.n_rows / batch_size)} AS wave"
    )
    batched.repartition("wave").write.parquet(table, partitionBy="wave")
    for folder in list_partitions(table).values():
        yield spark.read.parquet(folder).select("request.*")


def fetch_listing_pages(folders: DataFrame, server: Server) -> DataFrame:
    """Fetch the index page at each folder's ``url`` as a listing page for its ``year``."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    return request_all(folders, server).selectExpr(
        "xxhash64(url, year) AS page_id",
        "year",
        "url",
        f"TIMESTAMP_NTZ '{now}' AS fetched_at",
        "status",
        "make_valid_utf8(string(content)) AS html",
    )
