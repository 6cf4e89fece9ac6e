"""Pack token chunks into training sequences with little padding.

Spark counts the chunks per length class, `packing_plan` converts that histogram into slots, and
the n-th chunk of a class is assigned to that class's n-th slot. The driver handles only the
histogram and the slot table, whose sizes depend only on the number of classes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import column, settled
from skytally.llm.packing_plan import Strategy, plan_packing
from skytally.llm.tokens import ID_TYPE
from skytally.operators.groups import number_large_groups


def pack_pieces(
    pieces: DataFrame, window: int, depth: int = 3, classes: int = 512
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece of ``length`` 1 to ``window``.

    Sequence IDs are consecutive from 0. Lengths are rounded up into at most ``classes`` buckets.
    Least squares combines up to ``depth`` pieces per sequence, and the remainder is packed
    greedily. Duplicate pieces each get their own slot. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others pass through. Empty input returns an empty DataFrame.
    """
    capacity = min(classes, window)
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    bigint_cols = [column(name) for name, dtype in pieces.dtypes if dtype == "bigint"]
    bucketed_df = settled(
        pieces.select(
            F.struct("*").alias("piece"),
            F.ceil(length * capacity / window).alias("class"),
            F.xxhash64(length, *bigint_cols).alias("lot"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length_class, count in bucketed_df.groupBy("class").count().collect():
        if length_class is None or not 1 <= length_class <= capacity:
            raise ValueError(f"a piece must have 1 to {window} tokens")
        histogram[length_class] = count

    slots_df = bucketed_df.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, depth))
    )
    assigned_df = (
        number_large_groups(bucketed_df, ["class"], ["lot"])
        .join(F.broadcast(slots_df), "class")
        .filter("pos >= first_pos AND pos < first_pos + repeats * uses")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (pos - first_pos) % repeats")
        )
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "pos")
    offset = F.sum("piece.length").over(window_spec) - F.col("piece.length")
    return assigned_df.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, piece ``offsets``, ``n_tokens`` and ``ids``.

    Token IDs are padded to ``window`` unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = F.expr(f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)").cast(
        "int"
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select("sequence_id", offsets, "n_tokens", ids.alias("ids"))


def _build_slot_table(strategies: list[Strategy]) -> pa.Table:
    """Map rank ranges within each length class to the sequence ID range of each strategy."""
    slots = []
    next_pos_by_class = {}
    first_sequence = 0
    for pattern, repeats in strategies:
        for length_class in sorted(set(pattern)):
            uses = pattern.count(length_class)
            first_pos = next_pos_by_class.get(length_class, 0)
            slots.append((length_class, first_pos, first_sequence, repeats, uses))
            next_pos_by_class[length_class] = first_pos + repeats * uses
        first_sequence += repeats
    column_names = ["class", "first_pos", "first_sequence", "repeats", "uses"]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )
