"""Decompose monthly means into a level per series and a month effect per region."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.layout import LOCATION_COLUMNS
from skytally.models.moments import merge_moments, partial_moments
from skytally.operators.groups import broadcast_if_small
from skytally.operators.heatmaps import filter_mappable
from skytally.storage.scratch import checkpoint_reliably


def encode_region_id(row: Column, column: Column) -> Column:
    """Encode a grid cell's row and column as a single long."""
    return row * 2**32 + column


def fit_levels(
    monthly: DataFrame, series_keys: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Return ``n_months`` and the ``plain`` and gap-``adjusted`` means per ``region`` and series.

    Each iteration (sweep) sets every level to the series' mean of temperature minus effect, then
    every effect to the month's mean of temperature minus level. Substituting the first step into
    the second makes an iteration a linear map of the effects alone. Its coefficients are summed
    over all series in one pass, so iterating needs no shuffles and no single task has to hold all
    of a dense region's series. ``monthly`` is read twice, so checkpoint it first.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")

    def solve_effects(
        key: tuple, partials: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        months, coupling, departures = merge_moments(partials)
        series_counts = coupling.sum(axis=1)
        effects = np.zeros(len(months))
        for _ in range(iterations):
            prev_effects = effects
            effects = (departures + coupling @ effects) / series_counts
        # The final levels are based on the effects from before the last iteration.
        yield pd.DataFrame(
            {"region": key[0], "month": months, "effect": prev_effects - effects.mean()}
        )

    series = (
        monthly.groupBy("region", *series_keys)
        .agg(
            F.collect_list(F.struct("month", "temperature")).alias("means"),
            F.avg("temperature").alias("plain"),
        )
        .selectExpr(
            "region",
            "means.month AS months",
            "array_repeat(1 / sqrt(size(means)), size(means)) AS factors",
            "transform(means, mean -> mean.temperature - plain) AS terms",
        )
    )
    effects = (
        partial_moments(series)
        .groupBy("region")
        .applyInPandas(solve_effects, "region long, month string, effect double")
    )
    return (
        monthly.join(broadcast_if_small(effects), ["region", "month"])
        .groupBy("region", *series_keys)
        .agg(
            F.count("*").alias("n_months"),
            F.avg("temperature").alias("plain"),
            F.expr("avg(temperature - effect)").alias("adjusted"),
        )
    )


def gap_adjusted_means(
    monthly: DataFrame, cell_degrees: int = 10, iterations: int = 20
) -> DataFrame:
    """Estimate each location's mean temperature as if it had reported in all its cell's months."""
    region = encode_region_id(
        F.floor(F.col("y") / cell_degrees), F.floor(F.col("x") / cell_degrees)
    )
    gridded = filter_mappable(monthly).select(
        region.alias("region"), *LOCATION_COLUMNS, "month", "temperature"
    )
    return fit_levels(checkpoint_reliably(gridded), LOCATION_COLUMNS, iterations).drop(
        "region"
    )
