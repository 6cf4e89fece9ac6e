"""Exact deduplication in three stages, so that no task receives every copy of a text.

1. Each task groups identical texts within each batch it reads.
2. These local groups are shuffled by digest and salt, and one salt winner is selected per text.
3. The row to keep is selected from a digest's salt winners, at most one per salt and text.

Every stage compares full texts. The digest is only used for partitioning, so a hash collision
never merges different texts. Salts are allocated in proportion to a digest's share of all
duplicates: a text that accounts for a third of them is spread over a third of the tasks at any
parallelism, while a single pair of duplicates needs only one salt.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import (
    column,
    select_kept_rows,
    row_key,
    settled,
    to_utf8_bytes,
)
from skytally.llm.memory import frugal
from skytally.operators.groups import materialize_with_size, get_shuffle_partitions


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int | None = None,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, with null treated as empty. The row with the largest id is
    kept, and null ids rank lowest. If that id is duplicated, exactly one of its rows is ``kept``.
    Other columns are ignored, and empty input gives empty output. ``salts`` is the number of salts
    to divide among the digests. It only affects performance and defaults to the number of shuffle
    partitions.
    """
    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    groups_df = settled(
        _deduplicate_salted_groups(
            texts_df, salts or get_shuffle_partitions(texts_df), digest
        )
    )

    text_window = Window.partitionBy("digest", "text")
    winners_df = groups_df.filter("best = salt_winner").select(
        "salt_winner",
        F.max("salt_winner").over(text_window).alias("winner"),
        F.sum("salt_size").over(text_window).alias("group_size"),
    )
    members_df = groups_df.join(winners_df, "salt_winner").select(
        "*", F.posexplode("ids")
    )
    return members_df.select(
        F.col("col").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        F.expr("best = winner AND pos = 0").alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the row that `exact_duplicates` keeps for each text, with all its columns."""
    texts_df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    decision_key = row_key(F.col("doc_id"), F.col("text_sha256")).alias("key")
    decisions_df = exact_duplicates(texts_df).select(
        F.col("doc_id").alias("id"), decision_key, "kept"
    )
    key = row_key(column(id_col).cast("long"), F.sha2(to_utf8_bytes(text_col), 256))
    return select_kept_rows(docs, column(id_col), key, decisions_df)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct text in each batch. Grouping per batch bounds the id lists."""
    for batch in batches:
        texts = batch["text"].dictionary_encode()
        encoded = pa.table({"code": texts.indices, "id": batch["id"]})
        groups = encoded.group_by("code", use_threads=False).aggregate([("id", "list")])
        for chunk in groups.to_batches(max_chunksize=1024):
            distinct_texts = texts.dictionary.take(chunk["code"])
            yield pa.record_batch({"text": distinct_texts, "ids": chunk["id_list"]})


def _allocate_salts(digests_df: DataFrame, salts: int) -> DataFrame:
    """Return each duplicated ``digest`` with its proportional share of ``salts``, rounded up."""
    duplicate_counts_df = settled(
        digests_df.groupBy("digest").count().filter("count > 1")
    )
    total_duplicates = duplicate_counts_df.agg(F.sum("count")).first()[0] or 1
    return duplicate_counts_df.select(
        "digest", F.ceil(F.col("count") * salts / total_duplicates).alias("salts")
    )


def _deduplicate_salted_groups(
    df: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each local group with its ``best`` row and its salted group's winner and size.

    A text with a unique digest needs no comparison. It is never shuffled if the duplicated digests
    are few enough to broadcast, and is shuffled once otherwise. Only salt winners keep their text.
    """
    local_groups_df = df.mapInArrow(
        frugal(_deduplicate_batches), "text binary, ids array<long>"
    ).select(
        "text",
        F.sort_array("ids", asc=False).alias("ids"),
        digest(F.col("text")).alias("digest"),
        F.spark_partition_id().alias("task"),
        F.unhex(F.sha2("text", 256)).alias("sha256"),
    )
    salt_counts_df = _allocate_salts(
        df.select(digest(F.col("text")).alias("digest")), salts
    )
    # Safe to broadcast: the shares sum to ``salts``, so fewer digests than that get multiple salts.
    local_groups_df = local_groups_df.join(
        F.broadcast(salt_counts_df.filter("salts > 1")), "digest", "left"
    )
    local_groups_df = local_groups_df.withColumn(
        "salt", F.expr("task % coalesce(salts, 1)")
    )
    exploded_salts = F.expr("explode(sequence(0L, salts - 1))")
    duplicate_keys_df = salt_counts_df.select(
        "digest", exploded_salts.alias("salt"), F.lit(True).alias("contested")
    )
    best_row = F.struct(
        F.col("ids")[0].alias("id"), F.monotonically_increasing_id().alias("group")
    )
    salted_df = local_groups_df.join(
        materialize_with_size(duplicate_keys_df).as_lookup(), ["digest", "salt"], "left"
    ).withColumns({"text": F.when(F.col("contested"), F.col("text")), "best": best_row})
    salted_text_window = Window.partitionBy("digest", "salt", "text")
    merged_df = salted_df.select(
        *["digest", "text", "ids", "sha256", "best"],
        F.max("best").over(salted_text_window).alias("salt_winner"),
        F.sum(F.size("ids")).over(salted_text_window).alias("salt_size"),
    )
    return merged_df.withColumn("text", F.expr("IF(best = salt_winner, text, NULL)"))
