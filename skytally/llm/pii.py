"""PII detection using weak supervision (Ratner et al., 2016), with no labeled examples.

1. Regex, gazetteer and context labelers vote on every candidate span.
2. Expectation-maximization over the corpus's vote counts estimates each labeler's reliability.
3. The resulting soft labels train a logistic span classifier. It uses character, shape and context
   features but no votes, so it can score spans on which the labelers abstain or disagree.

For names, spelling and context features are trained as independent predictors. A name identified
by context in one text is therefore detected in all others, as is an unknown name that appears in
the same contexts as known ones.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import column, settled, to_utf8_bytes
from skytally.llm.pii_labelers import (
    FEATURE_BUCKETS,
    PII_KINDS,
    LABELERS,
    candidates,
    features,
)
from skytally.sources.blobs import expand_rows

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 10.0

# Fixed classifier intercept: the log odds for a span with no known features.
PRIOR_LOGIT = -1.4

_NAME_KIND_INDEX = PII_KINDS.index("name")
_CANDIDATE_SCHEMA = (
    "kind: int, start: long, end: long, base: boolean, votes: array<byte>,"
    " own: array<int>, around: array<int>"
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of candidates that are PII and the accuracy of each labeler, per PII kind."""

    prevalence: np.ndarray
    reliability: np.ndarray

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is PII, given its row of votes."""
        evidence = (votes * _logit(self.reliability)[kinds]).sum(axis=1)
        return _sigmoid(_logit(self.prevalence)[kinds] + evidence)


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID and PII ``spans`` (kind, start, end, base, score).

    Spans are sorted by kind and start. Offsets are in code points, with an exclusive end. Base
    spans are always returned; others must meet ``threshold`` and not overlap a base span. Labeler
    reliability is estimated from all candidates. The classifier is trained on up to
    ``max_examples`` candidates with at least one vote, sampled evenly across kinds.

    Null text has no spans, and duplicate rows each get a result. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    texts_df = docs.select(
        column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    schema = f"candidates array<struct<{_CANDIDATE_SCHEMA}>>"
    candidates_df = settled(
        expand_rows(texts_df, _generate_candidates, ["text"], schema, drop=["text"])
    )
    labeled_df = candidates_df.select("id", F.inline("candidates")).filter(
        "exists(votes, it -> it != 0)"
    )

    vote_patterns = labeled_df.groupBy("kind", "votes").count().toArrow()
    kinds = vote_patterns["kind"].to_numpy()
    counts = vote_patterns["count"].to_numpy()
    model = fit_label_model(kinds, _vote_matrix(vote_patterns["votes"]), counts)
    kind_count = F.lit(np.bincount(kinds, counts, len(PII_KINDS)).tolist())[
        F.col("kind")
    ]
    sample_key = F.shiftrightunsigned(F.xxhash64(*labeled_df.columns), 1) * kind_count
    examples = labeled_df.orderBy(sample_key).limit(max_examples).drop("id").toArrow()
    soft_labels = model.posterior(
        examples["kind"].to_numpy(), _vote_matrix(examples["votes"])
    )
    weights = _train_classifier(examples, soft_labels)

    scored_spans = F.transform(
        "candidates", lambda candidate: _score_candidate(candidate, weights)
    )
    spans = F.filter(
        scored_spans, lambda span: span["base"] | (span["score"] >= threshold)
    )
    return candidates_df.select(F.col("id").alias(id_col), spans.alias("spans"))


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Fit the label model to distinct vote patterns and their counts.

    Assumes that labeler errors are independent and that no labeler is worse than chance.
    """
    kind_weights = np.eye(len(PII_KINDS))[kinds].T * counts
    prior = np.full((len(PII_KINDS), votes.shape[1]), PRIOR_RELIABILITY)
    model = LabelModel(np.full(len(PII_KINDS), 0.5), prior)
    for _ in range(iterations):
        p_pii = model.posterior(kinds, votes)
        p_correct = (votes > 0) * p_pii[:, None] + (votes < 0) * (1 - p_pii[:, None])
        reliability = (kind_weights @ p_correct + PRIOR_VOTES * prior) / (
            kind_weights @ abs(votes) + PRIOR_VOTES
        )
        prevalence = (kind_weights @ p_pii + PRIOR_VOTES / 2) / (
            kind_weights.sum(axis=1) + PRIOR_VOTES
        )
        # Fix the class prior for names. Each name labeler votes in only one direction, so a corpus
        # with many headings would otherwise push the prior low enough to override every cue.
        prevalence[_NAME_KIND_INDEX] = 0.5
        model = LabelModel(prevalence, reliability.clip(0.5, 1 - 1e-9))
    return model


def _generate_candidates(text: bytes) -> Iterator[tuple]:
    records = []
    for span in candidates(text.decode(errors="replace")):
        votes = [labeler(span) for labeler in LABELERS]
        span_key = PII_KINDS.index(span.kind), span.start, span.end
        records.append((*span_key, span.base, votes, *features(span)))
    yield (sorted(records),)


def _train_classifier(
    examples: pa.Table, soft_labels: np.ndarray, steps: int = 300
) -> np.ndarray:
    """Fit logistic regression on hashed features using Adagrad with light L2 regularization."""
    value_rows, context_rows = (
        pc.list_parent_indices(examples[name]).to_numpy() for name in ("own", "around")
    )
    # Treat a name's context features as a separate training example.
    is_name = examples["kind"].to_numpy() == _NAME_KIND_INDEX
    example_idx = np.r_[
        value_rows, context_rows + len(examples) * is_name[context_rows]
    ]
    targets = np.tile(soft_labels, 2)
    feature_idx = np.concatenate(
        [pc.list_flatten(examples[name]).to_numpy() for name in ("own", "around")]
    )
    weights = np.zeros(FEATURE_BUCKETS)
    squared_grad_sum = np.ones(FEATURE_BUCKETS)
    for _ in range(steps):
        logits = PRIOR_LOGIT + np.bincount(
            example_idx, weights[feature_idx], len(targets)
        )
        errors = _sigmoid(logits) - targets
        gradient = (
            np.bincount(feature_idx, errors[example_idx], FEATURE_BUCKETS)
            + 0.05 * weights
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return weights


def _score_candidate(candidate: Column, weights: np.ndarray) -> Column:
    weights_col = F.from_json(
        F.lit(json.dumps(weights.round(6).tolist())), "array<double>"
    )
    feature_idx = F.concat(candidate["own"], candidate["around"])
    logit = F.aggregate(
        feature_idx, F.lit(PRIOR_LOGIT), lambda acc, idx: acc + weights_col[idx]
    )
    return F.struct(
        F.lit(list(PII_KINDS))[candidate["kind"]].alias("kind"),
        *[candidate[name].alias(name) for name in ("start", "end", "base")],
        (1 / (1 + F.exp(-logit))).alias("score"),
    )


def _vote_matrix(votes) -> np.ndarray:
    return pc.list_flatten(votes).to_numpy().reshape(-1, len(LABELERS))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
