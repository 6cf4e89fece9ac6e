"""Hourly temperature series and trailing window aggregates.

Windows are partitioned by time block as well as location to spread high-volume locations across
tasks. Rows near a boundary are replicated to the adjacent block to keep the results exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.cells import snap_to_zero
from skytally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    get_period_index,
    timestamp_to_seconds,
    seconds_to_timestamp,
)
from skytally.layout import LOCATION_COLUMNS

BLOCK_HOURS = 30 * 24


def by_hour(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate timestamped rows by ``keys`` and clock hour (``hour_no`` and ``hour_start``)."""
    hourly = df.groupBy(
        *keys, get_period_index("obs_time", SECONDS_PER_HOUR).alias("hour_no")
    ).agg(*aggregates)
    return hourly.withColumn(
        "hour_start", seconds_to_timestamp(F.col("hour_no") * SECONDS_PER_HOUR)
    )


def hourly_series(df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute each location's hourly mean temperature, linearly interpolating short gaps."""
    hourly = by_hour(
        df,
        LOCATION_COLUMNS,
        F.avg("temperature").alias("mean"),
        F.count("temperature").alias("n"),
    ).filter("n > 0")
    hour, step = F.col("hour_no"), F.col("step")
    source_block = F.floor(hour / BLOCK_HOURS)
    blocks = F.sequence(F.floor((hour - max_gap_hours) / BLOCK_HOURS), source_block)
    window = Window.partitionBy(*LOCATION_COLUMNS, "block").orderBy("hour_no")
    gap_hours = F.lead(hour).over(window) - hour
    segments = (
        hourly.withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "span": F.when(gap_hours <= max_gap_hours, gap_hours).otherwise(1),
                "rise": F.coalesce(
                    F.lead("mean").over(window) - F.col("mean"), F.lit(0.0)
                ),
            }
        )
        .filter(F.col("block") == source_block)
    )
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *LOCATION_COLUMNS,
        seconds_to_timestamp((hour + step) * SECONDS_PER_HOUR).alias("hour_start"),
        snap_to_zero(F.col("mean") + F.col("rise") * step / F.col("span")).alias(
            "temperature"
        ),
        F.when(step == 0, F.col("n")).otherwise(0).alias("n"),
    )


def trailing_means(df: DataFrame, window_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Compute temperature count, mean, min and max over the window ending at each report time.

    A sliding frame would recompute the whole window for every row. Instead, time is split into
    blocks of the window's length. Each window is then a suffix of one block plus a prefix of the
    next, and both are running aggregates.
    """
    partial_aggregates = (
        df.groupBy(*LOCATION_COLUMNS, "obs_time")
        .agg(
            F.count("temperature").alias("n"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
        .filter("n > 0")
        .withColumn("second", timestamp_to_seconds("obs_time"))
        .withColumn("lent", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            F.floor(F.col("second") / window_seconds) + F.col("lent").cast("int"),
        )
        .withColumn("second", F.col("second") % window_seconds)
    )
    block_window = Window.partitionBy(*LOCATION_COLUMNS, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ascending_window = block_window.orderBy("second")
    # A replicated row at the same offset is exactly one window old, so it sorts outside the frame.
    descending_window = block_window.orderBy(F.desc("second"), "lent")

    def build_running_aggregates(
        prefix: str, condition: Column, window: WindowSpec
    ) -> dict[str, Column]:
        agg_fns = {"n": F.sum, "total": F.sum, "low": F.min, "high": F.max}
        return {
            f"{prefix}_{name}": agg_fn(F.when(condition, F.col(name))).over(window)
            for name, agg_fn in agg_fns.items()
        }

    is_replica = F.col("lent")
    return (
        partial_aggregates.withColumns(
            build_running_aggregates("old", is_replica, descending_window)
        )
        .filter(~is_replica)
        .withColumns(build_running_aggregates("new", ~is_replica, ascending_window))
        .withColumn("n", F.expr("new_n + coalesce(old_n, 0)"))
        .selectExpr(
            *LOCATION_COLUMNS,
            "obs_time",
            "n",
            "(new_total + coalesce(old_total, 0)) / n AS mean",
            "least(new_low, old_low) AS low",
            "greatest(new_high, old_high) AS high",
        )
    )
