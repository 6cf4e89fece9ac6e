"""Score text toxicity with a subword classifier trained on a bounded sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import column, row_key, settled, to_utf8_bytes
from skytally.llm.memory import frugal
from skytally.llm.subword_training import TrainingConfig, train
from skytally.llm.subwords import Classifier, SubwordConfig
from skytally.llm.words import each_value

THRESHOLD = 0.5


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    subwords: SubwordConfig = SubwordConfig(),
    schedule: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Classifier:
    """Train on untruncated labelled texts, sampled by hash up to ``max_rows`` and ``max_bytes``.

    Both limits apply to the sample as a whole. The classes are sampled evenly until one is
    exhausted, then reweighted to their true proportions. Texts are deduplicated and labelled toxic
    by majority vote. Null ids and labels other than 0 and 1 are ignored. With no toxic examples
    (e.g. empty input), every text scores near 0. Null text is treated as empty, and other columns
    are ignored.
    """
    texts_df = docs.select(
        column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    texts_df = texts_df.withColumns(
        {"key": row_key(F.col("text")), "size": F.length("text")}
    )
    votes_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("vote")
    )
    votes_df = (
        votes_df.filter("vote IN (0, 1)").groupBy("id").agg(F.avg("vote").alias("vote"))
    )
    labelled_df = settled(
        texts_df.join(votes_df, "id")
        .groupBy("key", "size")
        .agg(F.expr("int(avg(vote) > 0.5) AS label"))
    )
    counts_by_label = dict(labelled_df.groupBy("label").count().collect())
    class_counts = [counts_by_label.get(label, 0) for label in (0, 1)]

    sort_key = (
        F.shiftrightunsigned(F.xxhash64("key"), 1).cast("double")
        * F.lit(class_counts)[F.col("label")]
    )
    eligible_df = labelled_df.filter(F.col("size") <= max_bytes)
    sample_keys = eligible_df.orderBy(sort_key, "key").limit(max_rows).toArrow()
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["size"].to_numpy()) <= max_bytes
    ).select(["key", "label"])
    sample_keys_df = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        texts_df.join(sample_keys_df, "key")
        .select("key", "text", "label")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("key")
    targets = sample["label"].to_numpy().astype(int)
    sample_weights = np.array(class_counts)[targets] / np.bincount(targets)[targets]
    return train(
        sample["text"].to_pylist(), targets, sample_weights, subwords, schedule
    )


def score(model: Classifier, text_col: str = "text") -> Column:
    """Return each text's toxicity probability, based on its most toxic words regardless of length.

    Null and empty texts get the toxic class prior from training. Identical texts get equal scores.
    """
    scorer = model.scorer()

    @F.arrow_udf("double")
    @frugal
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scorer.probabilities(each_value(texts), len(texts)))

    return toxicity(to_utf8_bytes(text_col))


def drop_toxic(
    docs: DataFrame,
    model: Classifier,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring below ``threshold``, preserving duplicates and all columns."""
    return docs.filter(score(model, text_col) < threshold)
