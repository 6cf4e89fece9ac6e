"""Detect and correct breakpoints: persistent temperature shifts relative to nearby stations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import TOLERANCE, clamp
from skytally.layout import LOCATION_COLUMNS
from skytally.models.levels import fit_levels, encode_region_id
from skytally.operators.groups import broadcast_if_small, with_group_totals
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.means import aggregate_by_month
from skytally.operators.series import by_hour
from skytally.storage.scratch import checkpoint_reliably, written

# With two or more neighbours, a breakpoint causes a spurious shift of up to half its size in each.
ECHO_SHARE = 0.6


def homogenize(
    rows: DataFrame,
    min_months: int = 4,
    min_shift: float = 1.0,
    min_score: float = 4.5,
    max_difference: float = 15.0,
    tile_degrees: Sequence[float] = (2.5, 10.0),
) -> DataFrame:
    """Adjust each station's monthly temperatures to the level of its latest segment.

    Returns one row per station and month with ``temperature``, ``n_neighbours``, the
    ``difference`` from those neighbours, ``shift`` (set in the first month after a breakpoint),
    ``adjusted``, ``tested`` and the ``tile_degrees`` of the regions used. A breakpoint requires
    ``min_months`` compared months on each side, a shift of at least ``min_shift`` degrees and a
    t-statistic of at least ``min_score``. Hourly differences are clamped to +/- ``max_difference``
    so that spikes are not mistaken for shifts.

    Stations with too few compared months are retried with the next larger tile size. If no size
    gives enough months, ``tested`` is false and ``adjusted`` is null.

    Stations report intermittently, so they are compared hour by hour, under the same weather. A
    breakpoint also causes spurious shifts in the neighbours' differences, so detection runs twice:
    the second pass excludes the stations with each region's largest shifts from the neighbour
    mean. An isolated pair of stations is left unadjusted.
    """

    @F.pandas_udf("array<double>")
    def offsets_udf(differences: pd.Series) -> pd.Series:
        return differences.map(
            lambda x: _segment_offsets(x, min_months, min_shift, min_score)
        )

    def detect_shifts(members: DataFrame) -> DataFrame:
        month_struct = F.struct("month", "temperature", "n_neighbours", "difference")
        differences = _neighbour_differences(hourly, members, max_difference)
        is_tested = F.count("difference") >= max(2 * min_months, 3)
        return (
            monthly.join(differences, ["station", "month"], "left")
            .fillna(0, "n_neighbours")
            .groupBy("station")
            .agg(
                F.sort_array(F.collect_list(month_struct)).alias("months"),
                is_tested.alias("tested"),
            )
            .withColumn("offsets", offsets_udf("months.difference"))
            .select(
                "station",
                "offsets",
                "tested",
                F.posexplode("months").alias("pos", "entry"),
            )
            .selectExpr(
                "station",
                "entry.*",
                "nullif(offsets[pos] - get(offsets, pos - 1), 0) AS shift",
                "IF(tested, entry.temperature - offsets[pos], NULL) AS adjusted",
                "tested",
            )
        )

    def detect_shifts_two_pass(members: DataFrame) -> DataFrame:
        shifts = detect_shifts(members.withColumn("trusted", F.lit(True)))
        max_shifts = shifts.groupBy("station").agg(
            F.expr("coalesce(max(abs(shift)), 0) AS size")
        )
        member_shifts = checkpoint_reliably(members.join(max_shifts, "station"))
        with_region_max = with_group_totals(
            member_shifts, ["region"], ["station"], worst=(F.max("size"), F.max)
        )
        is_trusted = F.col("size") <= ECHO_SHARE * F.col("worst")
        return detect_shifts(
            with_region_max.select(*members.columns, is_trusted.alias("trusted"))
        )

    hourly_aggs = F.sum("temperature").alias("total"), F.count("temperature").alias("n")
    hourly = written(
        by_hour(rows, ["station", *LOCATION_COLUMNS], *hourly_aggs).where("n > 0")
    )
    mean = F.expr("sum(total) / sum(n) AS temperature")
    monthly = checkpoint_reliably(
        aggregate_by_month(hourly, ["station"], mean, time="hour_start")
    )
    result = None
    for degrees in tile_degrees:
        members = _region_members(hourly, monthly, degrees)
        if result is not None:
            untested = result.where("NOT tested").select("station").distinct()
            retry_regions = (
                members.where("own").join(untested, "station").select("region")
            )
            members = members.join(retry_regions, "region", "left_semi")
        homogenized = detect_shifts_two_pass(checkpoint_reliably(members)).withColumn(
            "tile_degrees", F.lit(degrees)
        )
        if result is not None:
            homogenized = result.where("tested").unionByName(
                homogenized.join(untested, "station")
            )
        result = checkpoint_reliably(homogenized)
        if result.where("NOT tested").isEmpty():
            break
    return result


def _region_members(
    hourly: DataFrame, monthly: DataFrame, tile_degrees: float
) -> DataFrame:
    """Assign each station to four regions, with its ``level`` in each and an ``own`` flag.

    Regions are overlapping blocks of 2x2 tiles. A station is placed at the location with the most
    readings and serves as a neighbour in all four surrounding regions. It is tested only in the
    region where it is most central, which is flagged as ``own``.
    """
    location_counts = filter_mappable(
        hourly.groupBy("station", *LOCATION_COLUMNS).agg(F.sum("n").alias("n"))
    )
    primary_locations = location_counts.groupBy("station").agg(
        F.max(F.struct("n", "x", "y")).alias("home")
    )
    x = F.col("home.x") / tile_degrees
    y = F.col("home.y") / tile_degrees
    n_grid_columns = F.lit(round(360 / tile_degrees))
    *regions, central_region = (
        encode_region_id(F.floor(y - south), F.pmod(F.floor(x - west), n_grid_columns))
        for west, south in ((0, 0), (0, 1), (1, 0), (1, 1), (0.5, 0.5))
    )
    members = primary_locations.withColumn(
        "region", F.explode(F.array(*regions))
    ).select("station", "region", (F.col("region") == central_region).alias("own"))
    regional_monthly = checkpoint_reliably(
        monthly.join(members.hint("merge"), "station")
    )
    levels = fit_levels(regional_monthly, ["station", "own"])
    return levels.selectExpr("station", "region", "own", "adjusted AS level")


def _neighbour_differences(
    hourly: DataFrame, members: DataFrame, max_difference: float
) -> DataFrame:
    """Return the monthly mean difference between a station's anomaly and its trusted neighbours'.

    An anomaly is the hourly mean minus the station's level. The neighbour mean is a leave-one-out
    mean computed from the region total, so it covers all neighbours without a pairwise self-join.
    """
    hour_window = Window.partitionBy("region", "hour_start")
    weight = F.expr("IF(trusted, 1, 0)")
    anomaly = F.expr("total / n - level")
    n_neighbours = F.sum(weight).over(hour_window) - weight
    neighbour_mean = F.try_divide(
        F.sum(weight * anomaly).over(hour_window) - weight * anomaly, n_neighbours
    )
    hourly_differences = hourly.join(
        broadcast_if_small(members), "station"
    ).withColumns({"n_others": n_neighbours, "difference": anomaly - neighbour_mean})
    return aggregate_by_month(
        hourly_differences.where("own AND n_others > 0"),
        ["station"],
        F.max("n_others").alias("n_neighbours"),
        F.avg(clamp("difference", -max_difference, max_difference)).alias("difference"),
        time="hour_start",
    )


def _segment_offsets(
    differences: np.ndarray, min_months: int, min_shift: float, min_score: float
) -> np.ndarray:
    """Return each month's segment mean minus the latest segment's. Missing differences are NaN."""
    valid_indices = np.flatnonzero(~np.isnan(differences))
    breakpoints = _find_breakpoints(
        differences[valid_indices], min_months, min_shift, min_score
    )
    if not breakpoints:
        return np.zeros(len(differences))
    means = np.array(
        [
            segment.mean()
            for segment in np.split(differences[valid_indices], breakpoints)
        ]
    )
    segment_ids = np.searchsorted(
        valid_indices[breakpoints], np.arange(len(differences)), side="right"
    )
    return means[segment_ids] - means[-1]


def _find_breakpoints(
    values: np.ndarray, min_months: int, min_shift: float, min_score: float
) -> list[int]:
    """Find breakpoints by binary segmentation, recursively maximising the explained variance."""
    size = len(values)
    if size < max(2 * min_months, 3):
        return []
    centred = values - values.mean()
    candidates = np.arange(min_months, size - min_months + 1)
    effective_sizes = candidates * (size - candidates) / size
    shifts = -np.cumsum(centred)[candidates - 1] / effective_sizes
    explained = shifts**2 * effective_sizes
    best = int(np.argmax(explained))
    residual_variance = max(
        (centred @ centred - explained[best]) / (size - 2), TOLERANCE
    )
    if (
        abs(shifts[best]) < min_shift
        or explained[best] / residual_variance < min_score**2
    ):
        return []
    split_index = int(candidates[best])
    left_breakpoints, right_breakpoints = (
        _find_breakpoints(segment, min_months, min_shift, min_score)
        for segment in np.split(values, [split_index])
    )
    return [
        *left_breakpoints,
        split_index,
        *(split_index + index for index in right_breakpoints),
    ]
