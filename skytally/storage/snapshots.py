"""Copy-on-write upserts into plain Parquet.

Overwriting a partition in place loses data if the job fails mid-write, and a running total has no
other copy to recover from. A merge therefore writes the affected partitions to a new folder, then
commits a small snapshot file that maps each partition to its current location.

Tables are range-partitioned on a numeric key, and a partition is split when it exceeds the table's
size threshold. The cost of a merge thus scales with the batch size rather than the table size.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.storage import files
from skytally.storage.partitions import list_partitions
from skytally.storage.scratch import staged

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

PART_BYTES = 64 << 20


class SnapshotTable:
    """A versioned, single-writer table whose readers always see a consistent snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_versions: int = 10,
        part_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keep_versions = keep_versions
        snapshot_files = files.names(f"{path}/_snapshots")
        self._version = (
            int(snapshot_files[-1].removesuffix(".json")) if snapshot_files else 0
        )
        self.part_bytes = part_bytes or self._snapshot(self._version)["part_bytes"]
        self._last_use: dict[str, int] = {}

    def version(self) -> int:
        """Return the latest version, which is the number of committed merges."""
        while files.exists(self._snapshot_path(self._version + 1)):
            self._version += 1
        return self._version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version of the table, or an earlier version that is still retained."""
        snapshot = self._snapshot(self.version() if version is None else version)
        return self._scan(snapshot, range(len(snapshot["homes"])))

    def read_near(
        self, df: DataFrame, range_key: Column, end_key: Column | None = None
    ) -> DataFrame:
        """Read only the partitions that cover the ``range_key`` values in ``df``.

        With ``end_key``, read those overlapping each row's ``[range_key, end_key]`` interval.
        """
        snapshot = self._snapshot(self.version())
        if end_key is None or not snapshot["bounds"]:
            return self._scan(
                snapshot, _get_partition_fractions(df, range_key, snapshot["bounds"])
            )
        starts_df = _with_partition_id(
            df, range_key, snapshot["bounds"]
        ).withColumnRenamed("part", "first")
        ranges_df = (
            _with_partition_id(starts_df, end_key, snapshot["bounds"])
            .select("first", "part")
            .distinct()
        )
        return self._scan(
            snapshot,
            {
                part
                for first, last in ranges_df.collect()
                for part in range(first, last + 1)
            },
        )

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a source's batch has already been merged into the table."""
        return self._snapshot(self.version())["applied"].get(source, -1) >= batch_id

    def merge(
        self,
        changes_df: DataFrame,
        range_key: Column,
        merge_fn: MergeFunction,
        source: str | None = None,
        batch_id: int = 0,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``range_key`` is a non-null numeric expression, such as a time or a `hash_fraction`, and
        must be the same in every merge. Rows with equal keys always share a partition. If
        ``source`` is given, each of its batches is applied at most once; its batch IDs must
        increase.
        """
        if source is not None and self.has_applied(source, batch_id):
            return
        version = self.version() + 1
        snapshot = self._snapshot(version - 1)
        folder = f"{version:08d}-{uuid.uuid4().hex}"
        # The changes are read several times, but a micro-batch must be computed only once.
        with staged(changes_df) as changes_df:
            snapshot["schema"] = snapshot["schema"] or changes_df.schema.jsonValue()
            affected_parts = _get_partition_fractions(
                changes_df, range_key, snapshot["bounds"]
            )
            bounds = sorted(
                {
                    *snapshot["bounds"],
                    *self._cuts(snapshot, affected_parts, changes_df, range_key),
                }
            )
            merged_df = merge_fn(self._scan(snapshot, affected_parts), changes_df)
            writer = (
                _with_partition_id(merged_df, range_key, bounds)
                .hint("rebalance", "part")
                .write
            )
            writer.partitionBy("part").parquet(f"{self.path}/{folder}")

        previous_parts = enumerate(zip([None, *snapshot["bounds"]], snapshot["homes"]))
        unchanged = {
            start: location
            for part, (start, location) in previous_parts
            if part not in affected_parts
        }
        locations = [unchanged.get(start) for start in (None, *bounds)]
        for part in list_partitions(f"{self.path}/{folder}"):
            locations[int(part)] = f"{folder}/part={part}"
        snapshot.update(
            schema=merged_df.schema.jsonValue(),
            bounds=bounds,
            homes=locations,
            part_bytes=self.part_bytes,
        )
        if source is not None:
            snapshot["applied"][source] = batch_id
        if files.exists(self._snapshot_path(version)):
            raise RuntimeError(f"another writer changed {self.path} during the merge")
        files.write_bytes_atomic(
            self._snapshot_path(version), json.dumps(snapshot).encode()
        )
        self._last_use[folder] = version
        self._clear_own_folders(version)

    def unused_folders(self) -> list[str]:
        """List orphaned folders that no retained version references. They are safe to delete.

        A writer cleans up only its own folders, so those from earlier processes accumulate, for
        example when a job is started daily.
        """
        oldest_version = max(1, self.version() - self.keep_versions + 1)
        referenced_folders = self._folders(oldest_version)
        older_folders = [
            name for name in files.names(self.path) if int(name[:8]) < oldest_version
        ]
        return [
            f"{self.path}/{name}"
            for name in older_folders
            if name not in referenced_folders
        ]

    def _cuts(
        self,
        snapshot: dict,
        fractions: dict[int, float],
        changes_df: DataFrame,
        range_key: Column,
    ) -> list[float]:
        """Return bounds that split partitions likely to exceed ``part_bytes`` into half-full ones."""
        incoming_bytes = sum(map(files.total_size, changes_df.inputFiles()))
        estimated_bytes = {
            part: fraction * incoming_bytes
            + sum(map(files.total_size, self._paths(snapshot, [part])))
            for part, fraction in fractions.items()
        }
        oversized = [
            part for part, size in estimated_bytes.items() if size > self.part_bytes
        ]
        if not oversized:
            return []
        incoming_df = _with_partition_id(
            changes_df, range_key, snapshot["bounds"]
        ).filter(F.col("part").isin(oversized))
        keys_df = (
            self._scan(snapshot, oversized)
            .select(range_key)
            .union(incoming_df.select(range_key))
            .toDF("at")
        )
        num_parts = math.ceil(
            2 * sum(estimated_bytes[part] for part in oversized) / self.part_bytes
        )
        return keys_df.approxQuantile(
            "at", [i / num_parts for i in range(1, num_parts)], 0.1 / num_parts
        )

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/_snapshots/{version:012d}.json"

    def _snapshot(self, version: int) -> dict:
        if version == 0:
            return dict(
                schema=None, bounds=[], homes=[None], applied={}, part_bytes=PART_BYTES
            )
        with files.open_file(self._snapshot_path(version)) as snapshot_file:
            snapshot = json.loads(snapshot_file.read())
        if "bounds" not in snapshot:
            raise ValueError(
                f"{self.path} has the fixed partitions of skytally 0.1; rebuild it"
            )
        return snapshot

    def _paths(self, snapshot: dict, parts: Iterable[int]) -> list[str]:
        return [
            f"{self.path}/{location}"
            for part in parts
            if (location := snapshot["homes"][part])
        ]

    def _folders(self, version: int) -> set[str]:
        return {
            location.partition("/")[0]
            for location in self._snapshot(version)["homes"]
            if location
        }

    def _scan(self, snapshot: dict, parts: Iterable[int]) -> DataFrame:
        if snapshot["schema"] is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        schema = StructType.fromJson(snapshot["schema"]).toNullable()
        if paths := self._paths(snapshot, parts):
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema).limit(0)

    def _clear_own_folders(self, version: int) -> None:
        """Delete this writer's expired folders so that a long-running stream can't fill the disk."""
        referenced_folders = self._folders(version)
        for folder, last_used_version in list(self._last_use.items()):
            if folder in referenced_folders:
                self._last_use[folder] = version
            elif version - last_used_version >= self.keep_versions:
                fs, fs_path = files.resolve_path(f"{self.path}/{folder}")
                fs.delete_dir(fs_path)
                del self._last_use[folder]


def hash_fraction(*keys: str) -> Column:
    """Hash the key columns to a range key in [0, 1).

    Adding this to a coarse key, such as a year, allows a large year to be split across partitions.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(2**32)) / 2**32


def upsert_rows(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``existing_df`` using a null-safe match on ``keys``."""
    changed_keys_df = changes_df.select(F.struct(*keys).alias("changed_key"))
    unchanged_df = existing_df.join(
        changed_keys_df, F.struct(*keys) == F.col("changed_key"), "left_anti"
    )
    return unchanged_df.unionByName(changes_df)


def _with_partition_id(
    df: DataFrame, range_key: Column, bounds: list[float]
) -> DataFrame:
    if not bounds:
        return df.withColumn("part", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_place", outputCol="part"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_place", range_key.cast("double"))
    ).drop("_place")
    return bucketed_df.withColumn("part", F.col("part").cast("int"))


def _get_partition_fractions(
    df: DataFrame, range_key: Column, bounds: list[float]
) -> dict[int, float]:
    """Return the fraction of rows in each partition that ``df`` maps to, keyed by partition ID."""
    if not bounds:
        return {0: 1.0}
    counts = dict(
        _with_partition_id(df, range_key, bounds).groupBy("part").count().collect()
    )
    total = sum(counts.values())
    return {part: count / total for part, count in counts.items()}
