"""Find runs of equal values (gaps and islands) in time series that are too long for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.times import (
    SECONDS_PER_DAY,
    get_period_index,
    timestamp_to_seconds,
)

BLOCK_SECONDS = 7 * SECONDS_PER_DAY


def value_runs(
    points: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse each series, unique by ``obs_time``, into maximal runs of the same ``value``.

    A gap longer than ``max_gap_seconds`` also ends a run. Returns the keys, ``value``,
    ``first_time``, ``last_time``, ``n_points``, and the points ``before`` and ``after`` the run as
    structs of ``time`` and ``value``. Only runs matching the ``keep`` predicate are returned.

    Runs are first computed within weekly partitions. Only a week's first and last run can cross
    its boundaries, so each series sends at most two rows per week to the task that merges them.
    Points are sorted once, before the neighbour columns are added, so no task holds the wide rows.
    """
    window = Window.partitionBy(*keys, "lane").orderBy("first_time")
    week = get_period_index("obs_time", BLOCK_SECONDS).alias("lane")
    single_point_runs = points.select(
        *keys, week, "value", F.col("obs_time").alias("first_time")
    )
    single_point_runs = single_point_runs.withColumns(
        {
            "before": _neighbour(F.lag, "first_time", window),
            "after": _neighbour(F.lead, "first_time", window),
        }
    ).withColumns({"last_time": F.col("first_time"), "n_points": F.lit(1)})
    weekly_runs = _merge_adjacent_runs(single_point_runs, keys, window, max_gap_seconds)

    keep = F.lit(True) if keep is None else keep
    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    # Interior runs are already complete, so each gets its own window partition and is unchanged.
    runs = weekly_runs.filter(is_boundary | keep).withColumn(
        "lane", F.when(~is_boundary, F.col("first_time"))
    )
    neighbours = {
        "before": F.coalesce("before", _neighbour(F.lag, "last_time", window)),
        "after": F.coalesce("after", _neighbour(F.lead, "first_time", window)),
    }
    return _merge_adjacent_runs(
        runs.withColumns(neighbours), keys, window, max_gap_seconds
    ).filter(keep)


def _neighbour(
    offset_fn: Callable[[str], Column], time_col: str, window: WindowSpec
) -> Column:
    """Return the ``time`` and ``value`` of the `lag` or `lead` row, or null if there is none."""
    timestamp = offset_fn(time_col).over(window)
    value = offset_fn("value").over(window)
    return F.when(
        timestamp.isNotNull(), F.struct(timestamp.alias("time"), value.alias("value"))
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    window: WindowSpec,
    max_gap_seconds: int | None,
) -> DataFrame:
    """Merge adjacent runs with the same value within each window partition.

    Window functions derive each merged run from its first and last segment. A groupBy would sort
    all the segments again, since Spark cannot use hash aggregation for structs.
    """
    is_continuation = F.col("before").isNotNull() & F.col("before.value").eqNullSafe(
        F.col("value")
    )
    if max_gap_seconds is not None:
        is_continuation &= (
            timestamp_to_seconds("first_time") - timestamp_to_seconds("before.time")
            <= max_gap_seconds
        )
    is_run_start = ~is_continuation | (F.row_number().over(window) == 1)
    running_count = F.sum("n_points").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumns({"opens": is_run_start, "so_far": running_count})
        .withColumn("closes", F.lead("opens", default=True).over(window))
        .filter("opens OR closes")
        .withColumn("end", F.struct("last_time", "so_far", "after"))
        .withColumn("following", F.lead("end").over(window))
        .filter("opens")
        .withColumn(
            "end", F.when(F.col("closes"), F.col("end")).otherwise(F.col("following"))
        )
        .select(
            *keys,
            "value",
            "first_time",
            "end.last_time",
            (F.col("end.so_far") - F.col("so_far") + F.col("n_points")).alias(
                "n_points"
            ),
            "before",
            "end.after",
        )
    )
