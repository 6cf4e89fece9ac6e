"""Network-wide estimates from sketches and samples. Each needs one scan and a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import evaluate_once
from skytally.functions.times import (
    SECONDS_PER_HOUR,
    to_day,
    format_month,
    get_period_index,
)
from skytally.layout import HOURLY_FIELDS, LOCATION_COLUMNS
from skytally.operators.groups import get_shuffle_partitions
from skytally.operators.means import aggregate_by_month
from skytally.operators.readings import cell_counts

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def field_quantiles(
    df: DataFrame,
    fields: Sequence[str] = HOURLY_FIELDS,
    percentiles: Sequence[int] = (2, 25, 50, 75, 98),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly quantiles of numeric raw values, with a rank error below ``1 / accuracy``.

    Cells are first counted by raw string, which is several times faster than passing each one to
    ``percentile_approx``. To handle high-cardinality fields, values are hashed into buckets,
    and each bucket is compressed to at most ``accuracy`` weighted values before merging.
    """
    group_keys = ["field", "month"]

    def with_ranks(value_counts: DataFrame, *keys: str) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy("value").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return value_counts.withColumns(
            {
                "rank": F.sum("n").over(running_window),
                "total": F.sum("n").over(group_window),
            }
        )

    counts = (
        cell_counts(
            df.withColumn("month", F.trunc(to_day("obs_time"), "month")),
            ["month"],
            fields,
        )
        .withColumn("value", evaluate_once(F.col("value")))
        .dropna(subset="value")
        .withColumn(
            "slice", F.pmod(F.xxhash64("value"), F.lit(get_shuffle_partitions(df)))
        )
    )
    compressed = (
        with_ranks(counts, *group_keys, "slice")
        .groupBy(*group_keys, "slice", F.expr(f"(rank - n) * {accuracy} div total"))
        .agg(F.max("value").alias("value"), F.sum("n").alias("n"))
    )
    return (
        with_ranks(compressed, *group_keys)
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter("rank * 100 >= total * percent")
        .groupBy(*group_keys, "percent", F.col("total").alias("n"))
        .agg(F.min("value").alias("value"))
        .withColumn("month", format_month("month"))
    )


def network_coverage(df: DataFrame) -> DataFrame:
    """Estimate distinct stations, locations and station-hours per month, per year and overall.

    Yearly and overall counts come from unions of the monthly HyperLogLog sketches.
    """
    key_hashes = {
        "n_stations": F.xxhash64("station"),
        # xxhash64 skips nulls, so add a flag to distinguish a null lat from a null lon.
        "n_locations": F.xxhash64(*LOCATION_COLUMNS, F.isnull("lat")),
        "n_station_hours": F.xxhash64(
            "station", get_period_index("obs_time", SECONDS_PER_HOUR)
        ),
    }
    monthly = aggregate_by_month(
        df.withColumns(key_hashes),
        [],
        F.count("*").alias("n_rows"),
        *[F.hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in key_hashes],
    )
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )


def sampled_means(
    df: DataFrame, row_id: Column, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each month's mean temperature from a Bernoulli sample of the readings.

    ``row_id`` must be unique, even across duplicate rows. Sampling by its hash is deterministic
    regardless of executor count or task retries.
    """
    num_buckets = 1 << 30
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(num_buckets))
        < fraction * num_buckets
    )
    return aggregate_by_month(
        df.withColumn("sampled", F.when(is_sampled, F.col("temperature"))),
        [],
        F.count("temperature").alias("n"),
        F.count("sampled").alias("n_sampled"),
        F.avg("sampled").alias("estimate"),
    ).filter("n > 0")
