"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are represented as hashed word n-gram counts. Each bucket gets the log ratio of its
smoothed target and source frequencies, and a document's weight is the mean log ratio of its
features, read from a single lookup array. Adding Gumbel noise and taking the top-k scores samples
without replacement in proportion to exp(weight). All these values are fixed-point integers scaled
by 1,000, so results do not depend on summation order.
"""

import math
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.cutoffs import BracketConfig, Cutoff, find_cutoff, ranked
from skytally.llm.frames import column, settled, to_utf8_bytes
from skytally.llm.words import each_value, split_words
from skytally.operators.groups import number_large_groups

SCALE = 1000

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing of space-joined n-grams of 1 to ``longest`` words, bucketed by CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def of(
        self, texts: Iterable[bytes]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the n-gram length, text indices and hash buckets in bounded batches."""
        overlap_words = pa.array([], pa.binary())
        overlap_text_idx = np.empty(0, int)
        for batch in split_words(
            text.translate(_NORMALIZATION_TABLE) for text in texts
        ):
            vocabulary = batch.distinct.view(pa.binary())
            is_word = pc.binary_length(vocabulary).to_numpy()[batch.codes] > 0
            codes = batch.codes[is_word]
            text_idx = batch.texts[is_word]
            yield 1, text_idx, self._hashed(vocabulary)[codes]
            if self.longest > 1:
                words = pa.concat_arrays([overlap_words, vocabulary.take(codes)])
                text_idx = np.concatenate([overlap_text_idx, text_idx])
                yield from self._runs(words, text_idx, len(overlap_words))
                overlap_words = words[1 - self.longest :]
                overlap_text_idx = text_idx[1 - self.longest :]

    def _runs(
        self, words: pa.Array, text_idx: np.ndarray, n_overlap: int
    ) -> Iterator[tuple]:
        """Yield the hashed n-grams (n >= 2) that end after the first ``n_overlap`` words."""
        for n in range(2, self.longest + 1):
            ends = np.arange(max(n_overlap, n - 1), len(words))
            ends = ends[text_idx[ends] == text_idx[ends - n + 1]]
            parts = [words.take(ends - lag) for lag in reversed(range(n))]
            ngrams = pc.binary_join_element_wise(*parts, b" ").dictionary_encode()
            yield n, text_idx[ends], self._hashed(ngrams.dictionary)[
                ngrams.indices.to_numpy()
            ]

    def _hashed(self, ngrams: pa.Array) -> np.ndarray:
        return (
            np.fromiter(map(zlib.crc32, ngrams.to_numpy(False)), np.int64)
            % self.buckets
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings: percentage of eligible documents, minimum word count and noise seed."""

    percent: float = 10
    min_words: int = 20
    seed: int = 0
    bracketing: BracketConfig = BracketConfig()


def build_resample_report(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The sample size is rounded down. Ties are broken by ascending id, nulls first. Duplicate rows
    are all counted and get the same score but separate ranks. A null text has no features and
    weight 0, a null id gets the same noise as an empty one, and texts are never truncated. An empty
    target is treated as uniform. Other columns are ignored, and empty input returns no rows.
    """
    log_ratios = compute_bucket_log_ratios(docs, target, features, text_col)
    scores = settled(
        docs.select(_score_document(log_ratios, features, sampling, id_col, text_col))
    )
    sample_size, cutoff = _find_sample_cutoff(scores, sampling)
    meets_cutoff = (
        F.lit(False)
        if cutoff is None
        else _is_above_cutoff(cutoff, sampling) | _is_at_cutoff(cutoff, sampling)
    )
    candidates = ranked(scores.filter(meets_cutoff))
    candidates = candidates.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    report = candidates.unionByName(
        scores.filter(~meets_cutoff), allowMissingColumns=True
    )
    return report.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `build_resample_report` ranks, with all their original columns.

    Rows are filtered by the cutoff within their partitions. Only duplicates of the cutoff row are
    shuffled.
    """
    log_ratios = compute_bucket_log_ratios(docs, target, features, text_col)
    score_expr = _score_document(log_ratios, features, sampling, id_col, text_col)
    _, cutoff = _find_sample_cutoff(settled(docs.select(score_expr)), sampling)
    if cutoff is None:
        return docs.limit(0)
    row_struct = F.struct("*").alias("row")
    above_cutoff = docs.select(row_struct, score_expr).filter(
        _is_above_cutoff(cutoff, sampling)
    )
    ties = docs.filter(column(id_col).eqNullSafe(cutoff.id)).select(
        row_struct, score_expr
    )
    ties = ties.filter(_is_at_cutoff(cutoff, sampling)).selectExpr(
        "row", "xxhash64(string(row)) AS hash"
    )
    sampled_ties = number_large_groups(ties, [], ["hash"]).filter(
        F.col("pos") < cutoff.copies
    )
    return above_cutoff.select("row.*").union(sampled_ties.select("row.*"))


def compute_bucket_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    text_col: str = "text",
) -> np.ndarray:
    """Return each bucket's log ratio of target to source frequency, with add-one smoothing.

    Values are multiplied by `SCALE` and floored.
    """
    source_counts, target_counts = (
        count_bucket_features(df, features, text_col) + 1.0 for df in (docs, target)
    )
    return np.floor(
        SCALE
        * np.log(
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
    ).astype(int)


def count_bucket_features(
    docs: DataFrame, features: FeatureConfig, text_col: str = "text"
) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task emits one histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, _, buckets in features.of(each_value(batch["text"])):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(to_utf8_bytes(text_col).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _score_document(
    log_ratios: np.ndarray,
    features: FeatureConfig,
    sampling: SamplingConfig,
    id_col: str,
    text_col: str,
) -> Column:
    """Return a generator column that emits one row per document.

    The row contains ``id``, ``n_words``, ``n_features``, ``weight`` and ``score``.
    """
    field_names = ["id", "n_words", "n_features", "weight", "score"]

    @F.arrow_udf(", ".join(f"{name} long" for name in field_names))
    def score_batch(ids: pa.Array, texts: pa.Array, noise: pa.Array) -> pa.Array:
        n_words, n_features, log_ratio_sum = np.zeros((3, len(texts)), np.int64)
        for n, text_idx, buckets in features.of(each_value(texts)):
            ngram_counts = np.bincount(text_idx, minlength=len(texts))
            n_words += ngram_counts * (n == 1)
            n_features += ngram_counts
            log_ratio_sum += np.bincount(
                text_idx, log_ratios[buckets], len(texts)
            ).astype(np.int64)
        weight = log_ratio_sum // np.maximum(n_features, 1)
        metrics = map(
            pa.array, (n_words, n_features, weight, weight + noise.to_numpy())
        )
        return pa.StructArray.from_arrays([ids, *metrics], field_names)

    doc_id = column(id_col).cast("long")
    return F.inline(
        F.array(
            score_batch(
                doc_id, to_utf8_bytes(text_col), _gumbel_noise(doc_id, sampling.seed)
            )
        )
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def _find_sample_cutoff(
    scores: DataFrame, sampling: SamplingConfig
) -> tuple[int, Cutoff | None]:
    if not 0 <= sampling.percent <= 100:
        raise ValueError("the percentage to draw must lie between 0 and 100")
    eligible = scores.filter(F.col("n_words") >= sampling.min_words)
    total = eligible.count()
    sample_size = math.floor(Fraction(str(sampling.percent)) * total / 100)
    return sample_size, (
        find_cutoff(eligible, sample_size, total, sampling.bracketing)
        if sample_size
        else None
    )


def _is_above_cutoff(cutoff: Cutoff, sampling: SamplingConfig) -> Column:
    return (F.col("n_words") >= sampling.min_words) & cutoff.is_beaten(
        F.col("score"), F.col("id")
    )


def _is_at_cutoff(cutoff: Cutoff, sampling: SamplingConfig) -> Column:
    return (F.col("n_words") >= sampling.min_words) & cutoff.is_met(
        F.col("score"), F.col("id")
    )
