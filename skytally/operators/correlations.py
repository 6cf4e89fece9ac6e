"""Pairwise correlations between the hourly fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import number, evaluate_once, snap_to_zero
from skytally.layout import HOURLY_FIELDS, LOCATION_COLUMNS


def field_correlations(
    df: DataFrame, fields: Sequence[str] = HOURLY_FIELDS
) -> DataFrame:
    """Compute ``n``, both means and the Pearson ``correlation`` per location and raw field pair.

    Each pair uses the rows where both fields are numeric; the correlation is null if either is
    constant over those rows. Pairs are aggregated map-side, so only the moments are shuffled.
    """
    pairs = (
        df.select(
            *LOCATION_COLUMNS,
            evaluate_once(F.array(*map(number, fields))).alias("values")
        )
        .selectExpr("*", "posexplode(values) AS (first, a)")
        .filter("a IS NOT NULL")
        .selectExpr("*", "posexplode(values) AS (second, b)")
        .filter("second > first AND b IS NOT NULL")
    )
    has_variance = F.expr("min(a) < max(a) AND min(b) < max(b)")
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    metrics = {
        "n": F.count("*"),
        "mean_a": snap_to_zero(F.avg("a")),
        "mean_b": snap_to_zero(F.avg("b")),
        "correlation": F.when(has_variance, snap_to_zero(correlation)),
    }
    field_names = F.lit(list(fields))
    pair_stats = pairs.groupBy(*LOCATION_COLUMNS, "first", "second").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    field_a = F.get(field_names, "first")
    field_b = F.get(field_names, "second")
    return pair_stats.select(
        *LOCATION_COLUMNS, field_a.alias("field_a"), field_b.alias("field_b"), *metrics
    )
