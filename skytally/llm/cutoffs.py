"""Find the exact top-k cutoff of a table without a full sort.

A quantile sketch estimates a score range (bracket) around the target rank. An exact count of the
rows above and inside the bracket checks that it contains that rank; if not, it is widened. Large
brackets are narrowed by repeating the process, and only the remaining rows are sorted.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.groups import number_large_groups

BRACKET_GROWTH_FACTOR = 8


class BracketConfig(NamedTuple):
    """Tuning parameters for the cutoff search.

    ``accuracy`` is the quantile sketch accuracy, ``margin`` is the initial fraction of rows on each
    side of the target rank, and ``sorted_rows`` is the bracket size that is small enough to sort.
    """

    accuracy: int = 10_000
    margin: float = 0.0002
    sorted_rows: int = 1_000_000


class Cutoff(NamedTuple):
    """The last selected row, and the number of selected rows with the same score and id."""

    score: int
    id: int | None
    copies: int

    def is_beaten(self, score: Column, row_id: Column) -> Column:
        """Return whether a row ranks above the cutoff: higher score, then lower id, nulls first."""
        return _sort_key(score, row_id) < _sort_key(F.lit(self.score), F.lit(self.id))

    def is_met(self, score: Column, row_id: Column) -> Column:
        """Return whether a row has the same score and id as the cutoff."""
        return row_id.eqNullSafe(self.id) & (score == self.score)


def find_cutoff(
    rows: DataFrame, rank: int, total: int, config: BracketConfig = BracketConfig()
) -> Cutoff:
    """Return the cutoff at ``rank``, ordering by descending ``score`` and then ``id``.

    ``rank`` ranges from 1 to ``total``, the row count. Scores must be non-null integers. The input
    is scanned several times, so pass a materialized DataFrame. ``config`` affects only performance.
    """
    while True:
        rows, num_above, num_inside = _find_bracket(rows, rank, total, config)
        # Narrowing cannot separate tied scores. The sort distributes them across tasks.
        should_stop = num_inside <= config.sorted_rows or 2 * num_inside > total
        rank, total = rank - num_above, num_inside
        if should_stop:
            break
    ranked_df = ranked(rows.select("score", "id"))
    cutoff_row = ranked_df.filter(F.col("rank") == rank).first()
    cutoff = Cutoff(cutoff_row.score, cutoff_row.id, 0)
    ties_df = ranked_df.filter(cutoff.is_met(F.col("score"), F.col("id")))
    return cutoff._replace(copies=ties_df.filter(F.col("rank") <= rank).count())


def ranked(rows: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``score``, breaking ties by ``id`` with nulls first."""
    numbered_df = number_large_groups(
        rows.withColumn("_lack", -F.col("score")), [], ["_lack", "id"]
    )
    return numbered_df.select(*rows.columns, (F.col("pos") + 1).alias("rank"))


def _sort_key(score: Column, row_id: Column) -> Column:
    return F.struct(
        (-score).cast("long").alias("lack"), row_id.cast("long").alias("id")
    )


def _find_bracket(
    rows: DataFrame, rank: int, total: int, config: BracketConfig
) -> tuple[DataFrame, int, int]:
    """Return the rows in a bracket containing ``rank``, and the row counts above and inside it."""
    center = 1 - (rank - 0.5) / total
    min_margin = max(config.margin, 1 / total)
    # Compute all bracket widths from one sketch. The widest covers the full score range.
    margins = [
        min_margin * BRACKET_GROWTH_FACTOR**step
        for step in range(math.ceil(-math.log(min_margin, BRACKET_GROWTH_FACTOR)))
    ]
    quantiles = [
        min(max(center + sign * margin, 0.0), 1.0)
        for margin in [*margins, 1]
        for sign in (-1, 1)
    ]
    bounds = rows.agg(F.percentile_approx("score", quantiles, config.accuracy)).first()[
        0
    ]
    for low, high in dict.fromkeys(zip(bounds[::2], bounds[1::2])):
        in_bracket = F.col("score").between(low, high)
        num_above, num_inside = rows.agg(
            F.count_if(F.col("score") > high), F.count_if(in_bracket)
        ).first()
        if num_above < rank <= num_above + num_inside:
            return rows.filter(in_bracket), num_above, num_inside
    return rows, 0, total
