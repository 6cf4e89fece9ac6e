"""Mix sources to target weights using hash thresholds, without sorting the documents.

Each document gets a deterministic hash as its sample key (the ``ticket`` column). A source
contributes a number of full epochs, plus one extra copy of each document whose key is below the
source's threshold. Thresholds come from word count histograms by source and leading key bits; only
the bucket in which a budget runs out is refined using the next bits. Keys don't depend on the
budget, so smaller mixes are subsets of larger ones. Duplicate rows share a key. If the budget runs
out among them, as many as fit are sampled.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import column, settled, to_utf8_bytes
from skytally.operators.groups import (
    broadcast_if_small,
    materialize_with_size,
    number_large_groups,
)

SAMPLE_KEY_BITS = 60
BUCKET_BITS = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. None matches documents without a source."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = F.broadcast(
            sources_df.sparkSession.createDataFrame(rows, "name string, weight double")
        )
        joined_df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined_df.drop("name").fillna(float(default), "weight")

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
        weight_index = (F.col("pos") % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        ranked_df = number_large_groups(flagged_df, [], ["unnamed", "source"])
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def build_mix_report(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Report how many times each row is sampled under each budget.

    Returns the id, ``budget``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    A budget is a fraction of the total word count, divided among the sources by weight. Each target
    is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources. Documents are never split, so a source misses its target by at most half the size of
    the document at the threshold.

    Null is treated as a separate source, and a null text has size 0. Duplicate rows count as
    separate documents, so some may get one more copy than others. Other columns are ignored, and
    empty input gives empty output.
    """
    stats_df = settled(
        _compute_doc_stats(docs, seed, id_col, text_col, source_col).drop("row")
    )
    thresholds_df = _compute_thresholds(stats_df, weight_fn, budgets, max_epochs)
    return _with_copy_counts(stats_df, thresholds_df, max_epochs).select(
        F.col("id").alias(id_col),
        *["budget", "size", "source_size", "target", "copies"],
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row, with all its columns, ``copies`` times as reported by `build_mix_report`."""
    stats_df = _compute_doc_stats(docs, seed, id_col, text_col, source_col)
    thresholds_df = _compute_thresholds(
        settled(stats_df.drop("row")), weight_fn, [budget], max_epochs
    )
    sampled_df = _with_copy_counts(stats_df, thresholds_df, max_epochs).filter(
        "copies > 0"
    )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_doc_stats(
    docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    word_count = F.regexp_count(
        column(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")
    )
    sample_key = F.xxhash64(F.lit(seed), column(id_col), to_utf8_bytes(text_col))
    return docs.select(
        F.struct("*").alias("row"),
        column(id_col).cast("long").alias("id"),
        # Wrap the source in a struct to make joins on it null-safe.
        F.struct(column(source_col).cast("string").alias("source")).alias("group"),
        F.coalesce(word_count, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(sample_key, 64 - SAMPLE_KEY_BITS).alias("ticket"),
    )


def _with_copy_counts(
    stats_df: DataFrame, thresholds_df: DataFrame, max_epochs: int
) -> DataFrame:
    extra_copy_condition = "ticket < threshold OR (ticket = threshold AND pos < quota)"
    copies = F.least(
        F.expr(f"epochs + IF({extra_copy_condition}, 1, 0)"), F.lit(max_epochs)
    )
    materialized_thresholds = materialize_with_size(thresholds_df)
    numbered_df = _number_ties(stats_df, materialized_thresholds.rows)
    return numbered_df.join(materialized_thresholds.as_lookup(), "group").withColumn(
        "copies", copies
    )


def _number_ties(stats_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``pos``: a tie-breaker for rows sharing a threshold's sample key, and 0 for other rows."""
    join_keys = ["group", "ticket"]
    default_pos = F.lit(0).cast("long")
    tied_keys_df = thresholds_df.filter("holders > 1").selectExpr(
        "group", "threshold AS ticket"
    )
    if tied_keys_df.isEmpty():
        return stats_df.withColumn("pos", default_pos)
    tied_keys_df = broadcast_if_small(tied_keys_df)
    # Tied rows may differ in other columns. Order by hash to make the numbering deterministic.
    row_hash = F.xxhash64(F.struct(*stats_df.columns).cast("string"))
    tied_df = stats_df.join(tied_keys_df, join_keys, "left_semi").withColumn(
        "content", row_hash
    )
    numbered_df = number_large_groups(tied_df, join_keys, ["content"]).select(
        *stats_df.columns, "pos"
    )
    return (
        stats_df.join(tied_keys_df, join_keys, "left_anti")
        .withColumn("pos", default_pos)
        .unionByName(numbered_df)
    )


def _compute_thresholds(
    stats_df: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: int,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` per source and budget."""
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of 0 or more, and at least one epoch")
    sizes_df = settled(
        stats_df.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    sources_df = settled(
        weight_fn(sizes_df.withColumn("source", F.col("group.source")))
    )
    budget_targets = [
        F.struct(
            F.lit(budget).alias("budget"),
            _compute_target_size(sources_df, budget, max_epochs).alias("target"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    targets_df = sources_df.select(
        "group", "source_size", F.inline(F.array(*budget_targets))
    ).withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders_df = targets_df.selectExpr(
        "group", "budget", "target - epochs * source_size AS wanted"
    )
    return targets_df.join(
        _find_sampling_cutoffs(stats_df, remainders_df), ["group", "budget"], "left"
    )


def _compute_target_size(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> Column:
    """Compute each source's target word count by water-filling.

    Words per unit of weight increase until the sources below their caps absorb the remaining budget.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return F.least(weight * words_per_weight, cap)
        words_per_weight = next_words_per_weight


def _find_sampling_cutoffs(stats_df: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Find the sample key ``threshold`` that brings each source closest to ``wanted`` words.

    All rows below it are sampled, plus ``quota`` of the ``holders`` rows whose key equals it.
    """
    pending_df = remainders_df.withColumn("prefix", F.lit(0))
    cutoff_dfs = []
    for shift in range(SAMPLE_KEY_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("ticket", shift)
        histogram_df = stats_df.groupBy("group", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"),
            F.count("*").alias("holders"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        prefix_window = Window.partitionBy("group", "prefix").orderBy("bucket")
        boundary_df = settled(
            histogram_df.withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
            .withColumn("before", F.sum("words").over(prefix_window) - F.col("words"))
            .join(pending_df, ["group", "prefix"])
            .withColumn("wanted", F.col("wanted") - F.col("before"))
            .filter("wanted >= 0 AND wanted < words")
        )
        cutoff_exprs = [
            "low AS threshold",
            "holders",
            "floor(holders * wanted / words + 0.5) AS quota",
        ]
        cutoff_dfs.append(
            boundary_df.filter("low = high").selectExpr(
                "group", "budget", *cutoff_exprs
            )
        )
        pending_df = boundary_df.filter("low < high")
        if pending_df.isEmpty():
            break
        pending_df = pending_df.selectExpr(
            "group", "budget", "wanted", "bucket AS prefix"
        )
        buckets_df = broadcast_if_small(pending_df.select("group", "prefix"))
        stats_df = stats_df.withColumn("prefix", bucket).join(
            buckets_df, ["group", "prefix"], "left_semi"
        )
    return reduce(DataFrame.unionByName, cutoff_dfs)
