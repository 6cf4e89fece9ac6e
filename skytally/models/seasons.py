"""Fit each location's annual temperature cycle and cluster locations into climate zones."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import clamp, snap_to_zero
from skytally.functions.times import SEASONS, calendar_month, season, extract_year
from skytally.layout import LOCATION_COLUMNS
from skytally.storage.scratch import checkpoint_reliably

_FIT_COLUMNS = ("level", "trend", "amplitude", "rmse")


def seasonal_trend_fit(
    monthly: DataFrame,
    base_year: int = 2021,
    min_months: int = 18,
    min_calendar_months: int = 6,
) -> DataFrame:
    """Fit level + trend * t + an annual harmonic to each location's monthly means by least squares.

    ``t`` is in years since January of ``base_year``. Locations with too few months, or too few
    distinct calendar months, are excluded because trend and seasonality cannot be separated.
    """

    @F.arrow_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_udf(years: pa.Array, temperatures: pa.Array) -> pa.Array:
        lengths = years.value_lengths().to_numpy()
        fit_results = _fit_cycles(
            lengths, years.flatten().to_numpy(), temperatures.flatten().to_numpy()
        )
        return pa.StructArray.from_arrays(fit_results, _FIT_COLUMNS)

    years = extract_year("month") - base_year + (calendar_month("month") - 1) / 12
    return (
        monthly.groupBy(*LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("n_months"),
            F.size(F.collect_set(calendar_month("month"))).alias("n_calendar_months"),
            F.sort_array(
                F.collect_list(F.struct(years.alias("t"), "temperature"))
            ).alias("means"),
        )
        .filter(
            f"n_months >= {min_months} AND n_calendar_months >= {min_calendar_months}"
        )
        .withColumn("fit", fit_udf("means.t", "means.temperature"))
        .select(
            *LOCATION_COLUMNS,
            "n_months",
            *[snap_to_zero(f"fit.{name}").alias(name) for name in _FIT_COLUMNS],
        )
    )


def _fit_cycles(
    lengths: np.ndarray, years: np.ndarray, temperatures: np.ndarray
) -> list[np.ndarray]:
    """Solve the normal equations for all of the concatenated series in one batched call."""
    starts = np.cumsum(lengths) - lengths
    series_ids = np.repeat(np.arange(len(lengths)), lengths)

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    # Centre time on each series' mean to keep the equations well conditioned.
    mean_year = sum_by_series(years) / lengths
    angle = 2 * np.pi * years
    terms = (
        np.ones_like(years),
        years - mean_year[series_ids],
        np.cos(angle),
        np.sin(angle),
    )
    design = np.column_stack(terms)
    gram = sum_by_series(design[:, :, None] * design[:, None, :])
    coefs = np.linalg.solve(
        gram, sum_by_series(design * temperatures[:, None])[..., None]
    )[..., 0]
    rmse = np.sqrt(
        sum_by_series((temperatures - (design * coefs[series_ids]).sum(axis=1)) ** 2)
        / lengths
    )
    level, trend, cosine, sine = coefs.T
    return [level - trend * mean_year, trend, np.hypot(cosine, sine), rmse]


def seasonal_profiles(monthly: DataFrame) -> DataFrame:
    """Average the monthly means by season, keeping only locations with all four seasons."""
    means = [
        F.expr(f"avg(IF(season = '{name}', temperature, NULL)) AS {name.lower()}")
        for name in SEASONS
    ]
    return (
        monthly.withColumn("season", season(calendar_month("month")))
        .groupBy(*LOCATION_COLUMNS)
        .agg(*means)
        .dropna(subset=[name.lower() for name in SEASONS])
    )


def climate_zones(
    monthly: DataFrame,
    n_zones: int = 5,
    tolerance: float = 0.05,
    seed: int = 0,
    max_degrees: float = 1e100,
) -> DataFrame:
    """Return `seasonal_profiles` with a k-means ``zone``, numbered from coldest to warmest.

    MLlib stops at an iteration limit and may leave a cluster empty, so its centroids are refined
    until no zone is avoidably empty and each centroid is within ``tolerance`` of its cluster mean.
    For distance calculations only, means are clamped to +/- ``max_degrees`` so that squaring
    extreme values doesn't overflow.
    """
    means = [F.nanvl(name.lower(), F.lit(0.0)) for name in SEASONS]
    clamped_means = [clamp(mean, -max_degrees, max_degrees) for mean in means]
    features = F.array(*clamped_means)
    profiles = checkpoint_reliably(
        seasonal_profiles(monthly).withColumn("features", features)
    )
    # MLlib fails if it finds fewer than k distinct initial centroids. Sampling them from the
    # deduplicated profiles prevents that.
    distinct_profiles = profiles.groupBy("features").count()
    n_zones = min(n_zones, distinct_profiles.count())
    if n_zones < 2:
        return profiles.withColumn("zone", F.lit(0)).drop("features")
    kmeans = KMeans(k=n_zones, initMode="random", seed=seed, maxIter=100, tol=tolerance)
    vectors = distinct_profiles.withColumn("features", array_to_vector("features"))
    centroids = kmeans.setWeightCol("count").fit(vectors).clusterCenters()
    cluster_mean = F.array(*[F.avg(value) for value in clamped_means])
    while True:
        centroids = sorted(centroids, key=sum)
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids)).select(
            "*", "nearest.*"
        )
        summaries = (
            assigned.groupBy("zone")
            .agg(
                cluster_mean.alias("mean"),
                F.max(F.struct("distance", "features")).alias("stray"),
            )
            .collect()
        )
        converged = all(
            np.allclose(
                summary.mean, centroids[summary.zone], rtol=1e-9, atol=tolerance / 2
            )
            for summary in summaries
        )
        farthest_point = max(summary.stray for summary in summaries)
        centroids = [summary.mean for summary in summaries]
        if len(centroids) < n_zones and farthest_point.distance > 1e-18:
            centroids.append(farthest_point.features)
        elif converged:
            return assigned.drop("features", "nearest", "distance")


def _nearest_centroid(centroids: list) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``zone``."""
    candidates = []
    for zone, centroid in enumerate(centroids):
        squares = [
            f"pow(features[{i}] - double('{value}'), 2)"
            for i, value in enumerate(centroid)
        ]
        candidates.append(f"struct({' + '.join(squares)} AS distance, {zone} AS zone)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
