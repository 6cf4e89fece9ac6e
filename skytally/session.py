"""SparkSession helpers. The library runs in any session; `build_session` is a convenience."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")
R = TypeVar("R")

SETTINGS = {
    # Recording the Python call site of every column expression takes longer than planning a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimise skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of 100 entries is too small to reuse generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "skytally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that holds the named aggregates after a write.

    Write without a further shuffle: retried tasks are counted exactly once only in the final stage.
    """
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run a Spark action concurrently for each of a few items, to use otherwise idle cores.

    The threads inherit the caller's job group and tags. Blocks until all of them have finished.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
