"""DataFrame helpers shared by the corpus operators."""

import threading

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.components import connected_components
from skytally.operators.groups import (
    find_hot_keys,
    materialize_with_size,
    get_shuffle_partitions,
    with_group_totals,
)
from skytally.storage.scratch import create_scratch_table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The config is session-wide, so threads must not set and restore it concurrently.
_materialize_lock = threading.Lock()


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def row_key(*cols: Column) -> Column:
    """Hash the columns into a null-safe, 16-byte join key."""
    hash_inputs = [part for col in cols for part in (col.isNull(), col)]
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)), 16, "0") for seed in (0, 1)
    ]
    return F.unhex(F.concat(*hex_hashes))


def settled(df: DataFrame, table_path: str | None = None) -> DataFrame:
    """Materialize the DataFrame to a shared Parquet table and clean up its upstream shuffle files.

    Spark would otherwise keep those files on disk until its next garbage collection.
    """
    spark = df.sparkSession
    table_path = table_path or create_scratch_table_path(spark, "settled")
    with _materialize_lock:
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(table_path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(table_path)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join on a key that may be heavily skewed. ``df`` is scanned several times.

    Rows with hot keys are salted by ``salt_by``, and their lookup rows are replicated to the salts
    in use.
    """
    is_hot_key = find_hot_keys(df, [join_key])
    num_salts = (
        F.lit(1)
        if is_hot_key is None
        else F.when(is_hot_key, get_shuffle_partitions(df)).otherwise(1)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def with_component_representative(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``first``: the smallest ``id``, with its ``key``, in each ``node``'s connected component.

    ``edges_df`` connects nodes ``a`` and ``b``. Null ids sort last, and the key breaks ties.
    """
    labelled_df = salted_join(df, connected_components(edges_df), "node", "id")
    labelled_df = settled(
        labelled_df.withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "key")
    return with_group_totals(
        labelled_df, ["component"], ["id", "key"], first=(F.min(sort_key), F.min)
    )


def select_kept_rows(
    df: DataFrame, row_id: Column, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return one row, with all its columns, for each ``key`` marked ``kept`` in ``decisions_df``.

    ``decisions_df`` must have an entry, with its ``id``, for every row. If the duplicated or
    dropped ids are few enough to broadcast, rows with other ids pass through without a shuffle.
    """
    decisions_df = settled(
        decisions_df.select(F.expr("xxhash64(bigint(id)) AS tag"), "key", "kept")
    )
    id_hash = F.xxhash64(row_id.cast("long")).alias("tag")
    keyed_df = df.select(F.struct("*").alias("row"), id_hash, key.alias("key"))
    id_status_df = decisions_df.groupBy("tag").agg(
        F.expr("count(*) > 1 OR NOT every(kept) AS in_doubt")
    )
    affected_ids = materialize_with_size(id_status_df.filter("in_doubt").select("tag"))
    if not affected_ids.is_small():
        return _deduplicate_by_key(keyed_df, decisions_df)
    affected_dfs = (
        input_df.join(affected_ids.as_lookup(), "tag", "left_semi")
        for input_df in (keyed_df, decisions_df)
    )
    unaffected_df = keyed_df.join(affected_ids.as_lookup(), "tag", "left_anti")
    return unaffected_df.select("row.*").union(_deduplicate_by_key(*affected_dfs))


def _deduplicate_by_key(keyed_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    # Rows with the same key may differ in other columns. Order by hash for a deterministic choice.
    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated_df = keyed_df.withColumn(
        "place", F.row_number().over(key_window)
    ).filter("place = 1")
    return deduplicated_df.join(decisions_df.filter("kept"), "key", "left_semi").select(
        "row.*"
    )
