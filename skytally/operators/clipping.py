"""Monthly means with iterative outlier removal (sigma clipping)."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import TOLERANCE
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.groups import broadcast_if_small, with_group_totals
from skytally.operators.means import aggregate_by_month
from skytally.storage.scratch import checkpoint_reliably


def clipped_means(
    rows: DataFrame, n_sigma: float = 3.0, max_values: int = 100_000
) -> DataFrame:
    """Compute the sigma-clipped mean of `temperature_rows` per location and month.

    The result also includes ``n``, ``n_kept`` and ``rounds``.

    Readings are aggregated into a histogram of distinct temperatures. Even a high-volume month
    usually has only a few hundred, so it is clipped in memory. Months with more than
    ``max_values`` distinct temperatures are clipped in distributed passes, with the same result.
    """
    counts = aggregate_by_month(
        rows, [*LOCATION_COLUMNS, "temperature"], F.count("*").alias("weight")
    ).select(F.struct(*LOCATION_COLUMNS, "month").alias("key"), "temperature", "weight")
    histograms = checkpoint_reliably(counts)
    sizes = histograms.groupBy("key").agg(
        F.sum("weight").alias("n"), F.count("*").alias("size")
    )
    oversized_groups = broadcast_if_small(sizes.where(F.col("size") > max_values))
    results = [
        _clip_in_memory(histograms.join(oversized_groups, "key", "left_anti"), n_sigma),
        *_clip_iteratively(histograms.join(oversized_groups, "key"), n_sigma),
    ]
    return reduce(DataFrame.unionByName, results).select(
        "key.*", "n", "n_kept", "rounds", "temperature"
    )


def _clip_in_memory(histograms: DataFrame, n_sigma: float) -> DataFrame:
    @F.pandas_udf("n_kept long, rounds int, temperature double")
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        group_ids = np.repeat(np.arange(len(values)), values.map(len))
        flat_values = np.concatenate(values.tolist())
        flat_weights = np.concatenate(weights.tolist())
        rounds = np.zeros(len(values), dtype=np.int32)
        while True:
            n_kept = np.bincount(group_ids, flat_weights)
            mean = np.bincount(group_ids, flat_weights * flat_values) / n_kept
            distance = np.where(
                flat_weights > 0, np.abs(flat_values - mean[group_ids]), 0.0
            )
            stddev = np.sqrt(
                np.bincount(group_ids, flat_weights * distance**2) / n_kept
            )
            is_outlier = distance > n_sigma * stddev[group_ids] + TOLERANCE
            if not is_outlier.any():
                return pd.DataFrame(
                    {
                        "n_kept": n_kept.astype(np.int64),
                        "rounds": rounds,
                        "temperature": mean,
                    }
                )
            rounds[np.unique(group_ids[is_outlier])] += 1
            flat_weights = np.where(is_outlier, 0, flat_weights)

    bins = F.sort_array(F.collect_list(F.struct("temperature", "weight")))
    return (
        histograms.groupBy("key")
        .agg(F.sum("weight").alias("n"), bins.alias("bars"))
        .select(
            "key",
            "n",
            sigma_clip_udf("bars.temperature", "bars.weight").alias("clipped"),
        )
        .select("key", "n", "clipped.*")
    )


def _clip_iteratively(histograms: DataFrame, n_sigma: float) -> list[DataFrame]:
    """Sigma-clip in distributed passes, returning one DataFrame of converged months per pass.

    Months that still have outliers are clipped and carried over to the next pass.
    """
    active = histograms.select("key", "n", "temperature", "weight")
    distance = F.abs(F.col("temperature") - F.col("mean"))
    threshold = n_sigma * F.sqrt(F.col("squares") / F.col("n_kept")) + TOLERANCE
    results = []
    while not active.isEmpty():
        with_mean = with_group_totals(
            active,
            ["key"],
            ["temperature"],
            n_kept=(F.sum("weight"), F.sum),
            total=(F.sum(F.col("weight") * F.col("temperature")), F.sum),
        ).withColumn("mean", F.col("total") / F.col("n_kept"))
        with_stats = checkpoint_reliably(
            with_group_totals(
                with_mean,
                ["key"],
                ["temperature"],
                squares=(F.sum(F.col("weight") * distance**2), F.sum),
                farthest=(F.max(distance), F.max),
            )
        )
        has_converged = F.col("farthest") <= threshold
        results.append(
            with_stats.where(has_converged)
            .groupBy("key", "n", "n_kept")
            .agg(
                F.lit(len(results)).alias("rounds"), F.max("mean").alias("temperature")
            )
        )
        active = with_stats.where(~has_converged & (distance <= threshold)).select(
            active.columns
        )
    return results
