"""Proximity searches between locations. Each search is exact and uses an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import TOLERANCE, snap_to_zero
from skytally.functions.sphere import (
    EARTH_RADIUS_KM,
    chord_distance,
    arc_to_chord,
    get_grid_cell,
    get_neighboring_cells,
    great_circle_distance,
    to_cartesian,
)
from skytally.layout import LOCATION_COLUMNS
from skytally.operators.groups import (
    broadcast_if_small,
    find_hot_keys,
    get_shuffle_partitions,
    spread,
)
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.means import aggregate_by_day, aggregate_by_month
from skytally.storage.scratch import checkpoint_reliably

METRE = 0.001
ITEMS_PER_SALT = 128


def with_position(df: DataFrame) -> DataFrame:
    """Filter to mappable locations and add their Cartesian coordinates as ``point``."""
    # Normalize longitude at the poles and antimeridian so equivalent coordinates match exactly.
    longitude = F.expr("CASE WHEN abs(y) = 90 THEN 0 WHEN x = -180 THEN 180 ELSE x END")
    return filter_mappable(df).select(
        *df.columns, to_cartesian(longitude).alias("point")
    )


def pairs_within(
    df: DataFrame, id_columns: Sequence[str], distance_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs, as structs ``a`` and ``b``, whose points are within ``distance_km``.

    The ``on`` columns are additional join keys, and ``a`` sorts before ``b`` by ``id_columns``.
    Cost is proportional to the number of pairs: dense cells are salted by row count to distribute
    them across tasks. The input is scanned several times, so checkpoint it first.
    """
    search_radius = arc_to_chord(distance_km) + METRE
    cell_size = 2 * search_radius
    row_struct = F.struct(*df.columns)
    cell_keys = ["cube", *on]
    targets = df.select(
        get_grid_cell("point", cell_size).alias("cube"), *on, row_struct.alias("b")
    )
    probes = df.select(
        F.explode(get_neighboring_cells("point", search_radius, cell_size)).alias(
            "cube"
        ),
        *on,
        row_struct.alias("a"),
    )
    num_salts = F.ceil(F.count("*") / ITEMS_PER_SALT).alias("salts")
    salt_counts = broadcast_if_small(targets.groupBy(*cell_keys).agg(num_salts))
    id_a, id_b = (F.struct(*[f"{side}.{key}" for key in id_columns]) for side in "ab")
    targets = targets.join(salt_counts, cell_keys).select(
        *cell_keys, F.pmod(F.xxhash64(id_b), F.col("salts")).alias("salt"), "b"
    )
    probes = probes.join(salt_counts, cell_keys).select(
        *cell_keys,
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        "a",
    )
    join_keys = [*cell_keys, "salt"]
    return (
        spread(probes, *join_keys)
        .join(targets.hint("merge"), join_keys)
        .filter(
            (id_a < id_b) & (great_circle_distance("a.point", "b.point") <= distance_km)
        )
        .select("a", "b")
    )


def neighbour_agreement(df: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """Compute the bias and correlation of daily mean temperatures between nearby locations.

    Daily means are packed into one row per location and month before the join. Pairs are partially
    aggregated in the join stage, so the exploded daily rows are never shuffled.
    """
    daily = aggregate_by_day(
        df, LOCATION_COLUMNS, F.avg("temperature").alias("mean")
    ).dropna(subset="mean")
    means_by_day = F.map_from_entries(F.collect_list(F.struct("day", "mean"))).alias(
        "means"
    )
    monthly = checkpoint_reliably(
        with_position(
            aggregate_by_month(daily, LOCATION_COLUMNS, means_by_day, time="day")
        )
    )
    pair_keys = [
        F.col(f"{side}.{key}").alias(f"{key}_{side}")
        for side in "ab"
        for key in LOCATION_COLUMNS
    ]
    has_variance = [
        F.max(name) - F.min(name) > TOLERANCE for name in ("mean_a", "mean_b")
    ]
    correlation = F.expr(
        "covar_pop(mean_a, mean_b) / stddev_pop(mean_a) / stddev_pop(mean_b)"
    )
    return (
        pairs_within(monthly, LOCATION_COLUMNS, distance_km, on=["month"])
        .select("*", F.explode("a.means").alias("day", "mean_a"))
        .withColumn("mean_b", F.try_element_at("b.means", "day"))
        .filter("mean_b IS NOT NULL")
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("n_days"),
            snap_to_zero(F.expr("avg(mean_a - mean_b)")).alias("bias"),
            F.when(has_variance[0] & has_variance[1], snap_to_zero(correlation)).alias(
                "correlation"
            ),
        )
    )


def nearest_locations(df: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each mappable location.

    Neighbours are ranked by distance in whole metres, then by lat and lon. Each point gets a search
    radius guaranteed to contain enough neighbours and probes a grid with cells of about that size.
    A single join thus uses fine cells in dense areas and coarse cells in sparse ones, with a small
    multiple of ``k`` candidates per point.
    """
    locations = checkpoint_reliably(
        with_position(df.select(*LOCATION_COLUMNS).distinct())
    )
    # All lat/lon representations of a point share one search, so allow for a self-match. Only the
    # first k + 1 representations of a point can be among any location's nearest neighbours.
    num_matches = k + 1
    representation_rank = F.row_number().over(
        Window.partitionBy("point").orderBy(*LOCATION_COLUMNS)
    )
    eligible = locations.withColumn("spelling", representation_rank).filter(
        F.col("spelling") <= num_matches
    )
    targets = checkpoint_reliably(
        _with_search_radius(eligible, num_matches).withColumn(
            "level", F.ceil(F.log2("reach")).cast("int") + 1
        )
    )

    levels = [row.level for row in targets.select("level").distinct().collect()]
    cell_size = F.pow(2.0, "level")
    probes = targets.filter("spelling = 1").select(
        "point",
        "reach",
        "level",
        F.explode(get_neighboring_cells("point", F.col("reach"), cell_size)).alias(
            "cube"
        ),
    )
    indexed_targets = targets.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        *LOCATION_COLUMNS,
        F.col("point").alias("other"),
        "level",
        get_grid_cell("point", cell_size).alias("cube"),
    )
    rank_window = Window.partitionBy("point").orderBy(
        F.round(F.col("distance_km") * 1000), *LOCATION_COLUMNS
    )
    matches = (
        _join_cubes(probes, indexed_targets)
        .filter(chord_distance("point", "other") <= F.col("reach"))
        .withColumn("distance_km", great_circle_distance("point", "other"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= num_matches)
        .groupBy("point")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", *LOCATION_COLUMNS, "distance_km"))
            ).alias("near")
        )
    )
    neighbours = F.filter(
        "near", lambda x: (x["lat"] != F.col("lat")) | (x["lon"] != F.col("lon"))
    )
    return (
        locations.join(matches.hint("merge"), "point")
        .select(
            *LOCATION_COLUMNS,
            F.posexplode(F.slice(neighbours, 1, k)).alias("pos", "other"),
        )
        .selectExpr(
            *LOCATION_COLUMNS,
            "pos + 1 AS place",
            "other.lat AS other_lat",
            "other.lon AS other_lon",
            "other.distance_km",
        )
    )


def _join_cubes(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join probes to targets on grid level and cell, salting hot keys.

    An isolated point probes a coarse cell, which may contain a dense cluster and skew the join.
    """
    cell_keys = ["level", "cube"]
    is_hot_key = find_hot_keys(targets, cell_keys)
    if is_hot_key is None:
        return probes.join(targets.hint("merge"), cell_keys)
    num_salts = F.when(is_hot_key, get_shuffle_partitions(targets)).otherwise(1)
    probes = probes.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    targets = targets.withColumn("salt", F.pmod(F.hash(*LOCATION_COLUMNS), num_salts))
    return probes.join(targets.hint("merge"), [*cell_keys, "salt"])


def _with_search_radius(targets: DataFrame, num_matches: int) -> DataFrame:
    """Add ``reach``, a search radius (chord distance) containing ``num_matches`` targets.

    Any set of that many targets gives an upper bound, and the point's neighbours on a Z-order
    curve give a tight one. A one-metre margin covers ties in the rounded distance.
    """
    z_window = (
        Window.partitionBy("piece").orderBy("z").rowsBetween(-num_matches, num_matches)
    )
    distances = F.sort_array(
        F.transform("beside", lambda other: chord_distance("point", other))
    )
    search_radius = (
        F.coalesce(F.get(distances, num_matches - 1), F.lit(2 * EARTH_RADIUS_KM))
        + 1.01 * METRE
    )
    return (
        targets.withColumn("z", _z_order(F.col("point")))
        .repartitionByRange("z")
        .withColumn("piece", F.spark_partition_id())
        .withColumn("beside", F.collect_list("point").over(z_window))
        .select(*targets.columns, search_radius.alias("reach"))
    )


def _z_order(point: Column) -> Column:
    quantized = [F.floor((point[axis] + 2**13) * 2**7) for axis in range(3)]
    # Parsing binary digits as octal inserts two zeros between adjacent bits, ready to interleave.
    dilated = [F.conv(F.bin(coord), 8, 10).cast("long") for coord in quantized]
    return dilated[0] * 4 + dilated[1] * 2 + dilated[2]
