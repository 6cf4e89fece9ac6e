"""Skew-resistant alternatives to window functions, which send each group to a single task.

One location, folder or map may hold a third of all rows. These operators split a group across
partitions and merge one partial aggregate per partition.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.storage.scratch import (
    checkpoint_reliably,
    written,
    materialize_with_metrics,
)

# A partial aggregate expression, and the aggregate function that merges the partial results.
TwoPhaseAggregate = tuple[Column, Callable[[str], Column]]

BROADCAST_BYTES = 32 << 20
BUCKETS_PER_TASK = 16
MIN_HOT_ROWS = 100

# monotonically_increasing_id stores the row index in its low bits and the partition id in the rest.
_ROW_BITS = 33


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame with its row count and approximate in-memory size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def is_small(self) -> bool:
        """Return whether the DataFrame can be broadcast."""
        return self.n_bytes <= BROADCAST_BYTES and _is_broadcast_enabled(self.rows)

    def as_lookup(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, otherwise a sort-merge join hint."""
        return F.broadcast(self.rows) if self.is_small() else self.rows.hint("merge")


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Materialize the DataFrame, collecting its row count and size in the same pass."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    materialized, metrics = materialize_with_metrics(
        rows, n_rows=F.count("*"), n_bytes=size_bytes
    )
    return SizedDataFrame(materialized, metrics["n_rows"], metrics["n_bytes"] or 0)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the lookup's measured size is small, otherwise a sort-merge join.

    Spark's own size estimate can be arbitrarily wrong once rows have been unpacked from files.
    """
    lookup = checkpoint_reliably(lookup)
    if _is_broadcast_enabled(lookup):
        size_bytes = lookup.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        if size_bytes <= max_bytes:
            return F.broadcast(lookup)
    return lookup.hint("merge")


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: TwoPhaseAggregate,
) -> DataFrame:
    """Add group-level aggregates, such as ``lo=(F.min("value"), F.min)``, to each row.

    ``salt_columns`` are hashed to salt the join; their values must be exact and vary in a group.
    """
    if not keys:
        global_totals = {
            name: rows.agg(partial).scalar()
            for name, (partial, _) in aggregates.items()
        }
        return rows.withColumns(global_totals)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(get_shuffle_partitions(rows)))
    )
    key_aliases = {f"_key{index}": key for index, key in enumerate([*keys, "_salt"])}
    partials = salted.groupBy(
        *[F.col(key).alias(alias) for alias, key in key_aliases.items()]
    ).agg(*[partial.alias(name) for name, (partial, _) in aggregates.items()])
    group_window = Window.partitionBy(*list(key_aliases)[:-1])
    combined = {
        name: combine(name).over(group_window)
        for name, (_, combine) in aggregates.items()
    }
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for alias, key in key_aliases.items()
    ]
    joined = salted.join(partials.withColumns(combined).hint("merge"), join_condition)
    return joined.drop("_salt", *key_aliases)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than an average shuffle partition.

    Detection uses a histogram of key hashes, so bucket collisions cause a few false positives.
    The threshold is at least `MIN_HOT_ROWS`. Returns None if there are no hot keys.
    """
    num_partitions = get_shuffle_partitions(rows)
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *keys), F.lit(BUCKETS_PER_TASK * num_partitions)
    )
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) / num_partitions, MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the zero-based row number in each group, and ``group_size``. Nulls sort first.

    Only hot groups are split across partitions. The rest use one window and are shuffled once.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return number_small_groups(rows, keys, order)
    small_groups = number_small_groups(rows.filter(~is_hot), keys, order)
    return small_groups.unionByName(
        number_large_groups(rows.filter(is_hot), keys, order)
    )


def number_small_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number rows like `number_rows`, for groups known to fit in a single task."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pos = F.row_number().over(ordered_window).cast("long") - 1
    return rows.withColumns({"pos": pos, "group_size": F.count("*").over(group_window)})


def number_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number rows like `number_rows`, for a small number of large groups.

    Range partitioning splits the groups into ordered chunks. A row's position is its index within
    its chunk plus the sizes of the group's preceding chunks.
    """
    # Break ties by source partition so that even a large run of equal rows is split up.
    sorted_df = (
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_source")
        .sortWithinPartitions(*keys, *order)
        .select(*rows.columns, F.monotonically_increasing_id().alias("_id"))
    )
    # Range bounds are resampled on every evaluation, so checkpoint to keep the ids stable.
    sorted_df = checkpoint_reliably(sorted_df)
    if not keys:
        return _number_single_group(sorted_df)
    chunk_key = F.struct(F.struct(*keys).alias("group"), F.shiftright("_id", _ROW_BITS))
    chunked = sorted_df.withColumn("_piece", chunk_key)
    chunk_stats = chunked.groupBy("_piece").agg(
        F.count("*").alias("n"), F.min("_id").alias("first")
    )
    group_window = Window.partitionBy("_piece.group")
    preceding_rows = F.sum("n").over(group_window.orderBy("first")) - F.col("n")
    offsets = chunk_stats.select(
        "_piece",
        (preceding_rows - F.col("first")).alias("_offset"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    return chunked.join(broadcast_if_small(offsets), "_piece").select(
        *rows.columns, (F.col("_id") + F.col("_offset")).alias("pos"), "group_size"
    )


def _number_single_group(sorted_df: DataFrame) -> DataFrame:
    """Number a single group's rows. With one chunk per partition, the offsets fit in a literal."""
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    *offsets, total = accumulate(ordered_sizes, initial=0)
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    pos = F.expr(f"array({offsets_sql})")[partition_id] + F.col("_id") % 2**_ROW_BITS
    return sorted_df.withColumns(
        {"pos": pos, "group_size": F.lit(total).cast("long")}
    ).drop("_id")


def number_in_read_order(
    rows: DataFrame, keys: Sequence[str], block_col: str
) -> DataFrame:
    """Add ``pos``, the row number in each group by ``block_col`` and then by read order.

    The rows of a block, such as a file split, must be contiguous within one partition. Input rows
    are not sorted; only the block sizes are shuffled to compute the offsets.
    """
    materialized = written(rows.withColumn("_id", F.monotonically_increasing_id()))
    block_stats = materialized.groupBy(*keys, block_col).agg(
        F.count("*").alias("n"), F.min("_id").alias("first")
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy(*keys).orderBy(block_col)
    ) - F.col("n")
    offsets = materialize_with_size(
        block_stats.select(
            block_col, (preceding_rows - F.col("first")).alias("_offset")
        )
    )
    pos = (F.col("_id") + F.col("_offset")).alias("pos")
    return materialized.join(offsets.as_lookup(), block_col).select(*rows.columns, pos)


def draw_with_replacement(
    candidates: DataFrame,
    keys: Sequence[str],
    item_col: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` items uniformly with replacement from each group of distinct items.

    Each draw selects the item with the minimum hash of seed, group, draw and item. This is a plain
    aggregation, so it needs no row numbering and is independent of input order and partitioning.
    Returns the keys, ``draw``, ``n_candidates`` and the item.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    draw_hash = F.xxhash64(F.lit(seed), *keys, "draw", item_col)
    return (
        candidates.withColumn(
            "draw", F.explode(F.sequence(F.lit(0), F.lit(sample_size - 1)))
        )
        .groupBy(*keys, "draw")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min(F.struct(draw_hash, item_col))[item_col].alias(item_col),
        )
    )


def spread(
    rows: DataFrame, *partition_columns: str, per_task: int | None = None
) -> DataFrame:
    """Repartition rows that are expensive to process, such as whole files, across the cluster.

    Spark sizes partitions by bytes, which would leave such rows on a few cores. ``per_task`` limits
    the stage to one wave of tasks unless the rows fill more; they should then be cheap to count.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = get_shuffle_partitions(rows)
    if per_task is not None and num_partitions > num_cores:
        num_partitions = min(num_partitions, rows.count() // per_task)
    return rows.repartition(max(num_partitions, num_cores), *partition_columns)
