"""Read and write tables partitioned by year, field, day or batch. Reruns overwrite partitions."""

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skytally.session import run_concurrently
from skytally.storage import files

# Readers decode thousands of rows at once, so tables of binary file contents need small row groups.
_BLOB_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def _make_writer(rows: DataFrame) -> DataFrameWriter:
    has_binary_column = any(dtype == "binary" for _, dtype in rows.dtypes)
    return rows.write.options(**(_BLOB_OPTIONS if has_binary_column else {}))


def list_partitions(table: str) -> dict[str, str]:
    """Map each of a table's partition values, as a string, to its directory."""
    return {
        unquote(name.partition("=")[2]): f"{table}/{name}"
        for name in files.names(table)
    }


def replace_partitions(
    rows: DataFrame,
    table: str,
    column: str,
    covered: Iterable[object] = (),
    file_format: str = "parquet",
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving the others unchanged.

    ``covered`` lists the partition values in scope for this run. If one of them no longer has any
    rows, its partition is overwritten with an empty result so that no stale data remains.
    """
    existing = list_partitions(table)
    paths = (
        [existing[value] for value in map(str, covered) if value in existing]
        if existing
        else []
    )
    files_before_write = {path: files.names(path) for path in paths}
    files.make_folder(table)
    _make_writer(rows).save(
        table, file_format, "overwrite", column, partitionOverwriteMode="dynamic"
    )
    for path, previous_files in files_before_write.items():
        if previous_files and files.names(path) == previous_files:
            _make_writer(rows.drop(column).limit(0)).save(
                path, file_format, "overwrite"
            )


def add_partitions(rows: DataFrame, table: str, column: str) -> None:
    """Append rows to a Parquet table partitioned by ``column``."""
    _make_writer(rows).parquet(table, "append", partitionBy=column)


def read_back(rows: DataFrame, table: str) -> DataFrame:
    """Read a possibly empty Parquet table using the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(table)
        .selectExpr(*rows.columns)
    )


def write_table(rows: DataFrame, table: str) -> DataFrame:
    """Write a Parquet table that doesn't exist yet, and read it back."""
    _make_writer(rows).parquet(table)
    return read_back(rows, table)


def write_partitioned(rows: DataFrame, table: str, column: str) -> DataFrame:
    """Overwrite a table partitioned by ``column``, rebalancing file sizes, and read it back."""
    replace_partitions(
        rows.hint("rebalance", column), table, column, list_partitions(table)
    )
    return read_back(rows, table)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write one batch partition and read it back. A replayed batch overwrites its prior attempt."""
    batch_path = f"{table}/batch={batch_id}"
    _make_writer(rows).parquet(batch_path, "overwrite")
    return read_back(rows, batch_path)


def write_batches(tables: Mapping[str, DataFrame], output: str, batch_id: int) -> None:
    """Run `write_batch` concurrently for several tables under ``output``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: write_batch(tables[name], f"{output}/{name}", batch_id),
        [*tables],
    )


def read_batches(spark: SparkSession, table: str, schema_ddl: str) -> DataFrame:
    """Read the columns in ``schema_ddl`` and ``batch`` from a possibly empty `write_batch` table."""
    files.make_folder(table)
    return spark.read.schema(f"{schema_ddl}, batch long").parquet(table)
