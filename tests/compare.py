"""Compare results as unordered multisets of rows, with floating-point tolerance."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from skytally.sources.tables import SCHEMAS
from skytally.storage.snapshots import SnapshotTable


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_rewritten_rows(table: SnapshotTable) -> int:
    """Count the rows in the directory written by the table's latest merge."""
    return (
        table.read()
        .filter(f"_metadata.file_path LIKE '%/{table.version():08d}-%'")
        .count()
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    """Sort by the exact values first, so that rounding errors cannot change the order."""
    exact_values = [
        repr(value) if not isinstance(value, (float, list)) else "" for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
