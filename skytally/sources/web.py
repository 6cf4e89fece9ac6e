"""Fetch URLs on the executors, with a per-host connection limit.

Each host's URLs are hashed into a fixed number of connection slots (the ``lane`` column). A slot
belongs to one task, which sends one request at a time. The slot count therefore caps concurrent
connections to a host regardless of cluster size, and more hosts add tasks instead of sharing them.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.addresses import extract_host
from skytally.operators.groups import number_large_groups
from skytally.sources.blobs import expansion
from skytally.sources.web_client import Client
from skytally.storage import files

# With more connection slots than this, a task processes several slots sequentially.
MAX_TASKS = 10_000
REQUESTS_PER_WORKER = 2_048


@dataclass(frozen=True)
class WebServer:
    """A `Server` that opens at most ``connections`` per host, unless overridden in ``by_host``."""

    connections: int = 16
    by_host: Mapping[str, int] = field(default_factory=dict)
    client: Client = field(default_factory=Client)
    saves_files: bool = False

    def __post_init__(self):
        if min([self.connections, *self.by_host.values()]) < 1:
            raise ValueError("every host needs at least one connection")

    def __call__(self, requests: DataFrame) -> DataFrame:
        with_slot = requests.withColumn("lane", self._lane())
        slots = number_large_groups(with_slot.select("lane").distinct(), [], ["lane"])
        n_tasks = min(max(slots.count(), 1), MAX_TASKS)
        partitioned = (
            with_slot.join(
                slots.selectExpr("lane", f"int(pos % {n_tasks}) AS task"), "lane"
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("lane", "url")
            .select(*requests.columns)
        )
        client = replace(self.client)

        def fetch(url: str, path: str | None = None) -> list[tuple]:
            # A retried task skips files that its failed attempt already saved.
            return [
                (200, b"") if path and files.exists(path) else client.get(url, path)
            ]

        input_cols = ["url", "path"] if self.saves_files else ["url"]
        fetch_stage = expansion(
            partitioned, fetch, input_cols, "status int, content binary"
        )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(client):
                yield from fetch_stage.run(batches)

        return partitioned.mapInArrow(run, fetch_stage.schema)

    def into_files(self) -> "WebServer":
        """Return a copy that streams each file to its request's ``path``, leaving content empty."""
        return replace(self, saves_files=True)

    def wave_size(self, requests: DataFrame) -> float:
        """Return the batch size, which scales with the number of connection slots.

        Saved files survive task failures, so downloads to files need no batching.
        """
        if self.saves_files:
            return math.inf
        return REQUESTS_PER_WORKER * requests.select(self._lane()).distinct().count()

    def _lane(self) -> Column:
        host = extract_host("url")
        limit = F.lit(self.connections)
        if self.by_host:
            hosts = F.lit([name.lower() for name in self.by_host])
            host_limits = F.map_from_arrays(hosts, F.lit([*self.by_host.values()]))
            limit = F.coalesce(F.try_element_at(host_limits, host), limit)
        # Put the slot before the host so that the first tasks to start target different hosts.
        return F.struct(
            F.pmod(F.xxhash64("url"), limit).alias("slot"), host.alias("host")
        )
