"""Atomically replace the rows for a set of keys across several Parquet tables.

There can be millions of archives or runs, so each ``part=`` partition holds many keys, and an index
maps keys to partitions. A replacement is copy-on-write: it writes the new rows, along with the
unchanged rows of every affected partition, to new partitions. It then commits a small manifest that
lists the partitions of all tables. Nothing is overwritten, so a failure at any point leaves a
consistent version.

Finally, unreferenced partitions are moved to ``_replaced/``. After that, each table's folder can
also be read as plain Parquet.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from skytally.operators.groups import materialize_with_size
from skytally.session import run_concurrently
from skytally.sources.blobs import move_folders
from skytally.storage import files
from skytally.storage.partitions import add_partitions, list_partitions

KEYS_PER_BUCKET = 256
NUM_HASH_BUCKETS = 1024

_INDEX = "_index"
_PART_FOLDER_PATTERN = re.compile(r"part=\d+_[0-9a-f]{12}_.+")


class TableSet:
    """A single-writer set of tables under one root that share a non-null ``key`` column.

    Each table is stored in a subfolder with its name. A table named "" is stored in the root itself.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = files.qualified(root)
        self.key = key
        manifest_files = files.names(f"{self.root}/_versions")
        self.version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        self._tables: dict[str, dict] = {}
        self._draft = ""
        if manifest_files:
            with files.open_file(self._version_path(self.version)) as manifest_file:
                self._tables = json.loads(manifest_file.read())

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read a table at this instance's `version`, including its uncommitted replacements."""
        if table not in self:
            raise FileNotFoundError(
                f"nothing has been published at {self._folder(table)}"
            )
        return self._scan(table, self._parts(table)).drop("part")

    def read_new(self, table: str) -> DataFrame:
        """Read only the rows passed to the most recent `replace` call."""
        new_parts = [
            part for part in self._parts(table) if part.startswith(f"{self._draft}_new")
        ]
        return self._scan(table, new_parts).drop("part")

    def replace(
        self,
        target_keys_df: DataFrame,
        tables: Mapping[str, DataFrame],
        parts: int | None = None,
    ) -> None:
        """Stage each table's replacement rows, possibly none, for the keys in ``target_keys_df``.

        Other readers see no changes until `publish`. By default the rows are not shuffled, and are
        bucketed by range for integer keys or by hash otherwise. If the rows are not already
        clustered that way, pass ``parts`` to rebalance them into that many hash partitions.
        """
        for table in tables.keys() - self._tables.keys():
            if not all(
                map(_PART_FOLDER_PATTERN.fullmatch, files.names(self._folder(table)))
            ):
                raise FileExistsError(f"{self._folder(table)} holds other data")
        write_id = self._draft = f"{self.version + 1}_{uuid.uuid4().hex[:12]}"
        keys_df, affected_parts = target_keys_df.select(self.key).distinct(), set()
        if _INDEX in self:
            lookup_df = materialize_with_size(keys_df).as_lookup()
            matched_df = self._scan(_INDEX, self._parts(_INDEX)).join(
                lookup_df, self.key, "left_semi"
            )
            affected_parts = {
                row.part for row in matched_df.select("part").distinct().collect()
            }

        def stage_table(table: str) -> dict:
            new_part_col = F.concat(
                F.lit(f"{write_id}_new"), self._shelf(keys_df, parts)
            )
            df = (keys_df if table == _INDEX else tables[table]).withColumn(
                "part", new_part_col
            )
            if table in self:
                retained_df = self._scan(
                    table, affected_parts.intersection(self._parts(table))
                )
                retained_part_col = F.concat(
                    F.lit(f"{write_id}_kept"), F.hex(F.xxhash64("part"))
                )
                retained_df = retained_df.join(
                    lookup_df, self.key, "left_anti"
                ).withColumn("part", retained_part_col)
                df = df.unionByName(retained_df, allowMissingColumns=True)
            folder = self._folder(table)
            rebalanced_df = df.hint("rebalance", "part")
            add_partitions(rebalanced_df if (parts or 1) > 1 else df, folder, "part")
            new_parts = [
                part for part in list_partitions(folder) if part.startswith(write_id)
            ]
            old_parts = [
                part
                for part in self._parts(table)
                if table == _INDEX or part not in affected_parts
            ]
            non_empty_parts = [
                part for part in old_parts + new_parts if not part.endswith("_empty")
            ]
            if not non_empty_parts:
                # Plain Parquet readers need at least one file to infer the schema.
                df.drop("part").limit(0).write.parquet(
                    f"{folder}/part={write_id}_empty"
                )
            return {
                "schema": df.schema.jsonValue(),
                "parts": non_empty_parts or [f"{write_id}_empty"],
            }

        table_names = [*tables, _INDEX]
        self._tables.update(
            zip(table_names, run_concurrently(self.spark, stage_table, table_names))
        )
        active_parts = {
            part
            for table in self._tables.keys() - {_INDEX}
            for part in self._parts(table)
        }
        self._tables[_INDEX]["parts"] = sorted(
            active_parts.intersection(self._parts(_INDEX))
        )

    def publish(self) -> None:
        """Atomically commit the staged replacements for all tables, then run `tidy`."""
        manifest_path = self._version_path(self.version + 1)
        if files.exists(manifest_path):
            raise RuntimeError(
                f"another writer changed {self.root} during the replacement"
            )
        files.write_bytes_atomic(manifest_path, json.dumps(self._tables).encode())
        self.version += 1
        self.tidy()

    def tidy(self) -> None:
        """Move replaced partitions, and those left by failed runs, to ``_replaced/``.

        Reads through the manifest do not depend on this cleanup.
        """
        moves = {}
        for table in self._tables:
            folder = self._folder(table)
            referenced = {f"part={part}" for part in self._parts(table)}
            for name in (
                set(filter(_PART_FOLDER_PATTERN.fullmatch, files.names(folder)))
                - referenced
            ):
                moves[f"{folder}/{name}"] = posixpath.join(
                    self.root, "_replaced", table, name
                )
        move_folders(self.spark, moves)

    def _shelf(self, keys_df: DataFrame, parts: int | None) -> Column:
        if parts is None and isinstance(
            keys_df.schema[self.key].dataType, IntegralType
        ):
            return F.expr(f"string({self.key} div {KEYS_PER_BUCKET})")
        return F.pmod(F.xxhash64(self.key), parts or NUM_HASH_BUCKETS).cast("string")

    def _parts(self, table: str) -> list[str]:
        return self._tables[table]["parts"] if table in self else []

    def _scan(self, table: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        folder = self._folder(table)
        if paths := [f"{folder}/part={part}" for part in parts]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", folder)
                .parquet(*paths)
            )
        return self.spark.createDataFrame([], schema.toNullable()).limit(0)

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}".removesuffix("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"
