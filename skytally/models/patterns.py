"""The leading patterns of temperature anomalies (empirical orthogonal functions)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import TOLERANCE
from skytally.layout import LOCATION_COLUMNS
from skytally.models.moments import merge_moments, partial_moments
from skytally.operators.climate import monthly_anomalies
from skytally.operators.grids import area_cell
from skytally.operators.heatmaps import filter_mappable
from skytally.storage.scratch import checkpoint_reliably


def anomaly_patterns(
    monthly: DataFrame,
    n_patterns: int = 3,
    cell_degrees: int = 5,
    min_sum_squares: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Return the patterns' maps and their monthly indexes, numbered from 1 by explained variance.

    Anomalies are averaged into grid cells and weighted by area, so dense networks don't dominate.
    A cell's missing months are treated as zero anomaly. The indexes are the leading eigenvectors
    of the month-by-month covariance, scaled to unit variance and signed so that positive means
    warmer overall. A map gives each location's regression slope in degrees per unit of the index.
    The sum of the squared index over a location's months is floored at ``min_sum_squares`` to
    avoid unstable slopes for locations that only reported while the index was near zero.
    """

    def decompose_covariance(
        partials: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        months, covariance, anomaly_totals = merge_moments(partials)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for pattern in range(1, min(n_patterns, len(months)) + 1):
            if eigenvalues[-pattern] > TOLERANCE * max(eigenvalues.sum(), 1.0):
                index = eigenvectors[:, -pattern] * np.sqrt(len(months))
                yield pd.DataFrame(
                    {
                        "pattern": pattern,
                        "explained": eigenvalues[-pattern] / eigenvalues.sum(),
                        "month": months,
                        "value": index if index @ anomaly_totals >= 0 else -index,
                    }
                )

    anomalies = checkpoint_reliably(
        filter_mappable(monthly_anomalies(monthly).dropna(subset="anomaly"))
    )
    cell_columns = area_cell(cell_degrees)
    series = (
        anomalies.withColumns(cell_columns)
        .groupBy(*cell_columns, "month")
        .agg(F.avg("anomaly").alias("anomaly"))
        .groupBy(*cell_columns)
        .agg(F.collect_list(F.struct("month", "anomaly")).alias("means"))
        .selectExpr(
            "0L AS region",
            "means.month AS months",
            "transform(means, mean -> mean.anomaly * sqrt(cell_area)) AS factors",
            "transform(means, mean -> mean.anomaly * cell_area) AS terms",
        )
    )
    indexes = checkpoint_reliably(
        partial_moments(series)
        .groupBy("region")
        .applyInPandas(
            decompose_covariance,
            "pattern int, explained double, month string, value double",
        )
    )
    sum_squares = F.greatest(F.expr("sum(value * value)"), F.lit(min_sum_squares))
    slope = F.try_divide(F.expr("sum(anomaly * value)"), sum_squares)
    maps = (
        # Safe to broadcast: the indexes have at most one row per pattern and month.
        anomalies.join(F.broadcast(indexes), "month")
        .groupBy("pattern", "explained", *LOCATION_COLUMNS, "x", "y")
        .agg(slope.alias("value"))
    )
    return maps, indexes
