"""Train a subword classifier from document-level binary labels using multiple-instance learning.

The window responsible for a text's label is unknown, so training alternates (Andrews et al., 2002)
between selecting each text's highest-scoring window and jointly fitting the embeddings and softmax
layer to those windows. Every window of a class-0 text is a true negative, so its selected windows
are retained across rounds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.llm.subwords import Classifier, SubwordConfig
from skytally.llm.words import split_words

SMOOTHING = 5.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: alternating rounds, steps per round and noise assumptions.

    ``paces`` are the learning rates for the embeddings, the softmax weights and the bias.
    ``label_noise`` is the assumed fraction of wrong labels, which keeps them from being memorized.
    ``max_dropout`` is the maximum attenuation of a positive window, simulating misspellings.
    """

    alternations: int = 3
    steps: int = 40
    paces: tuple[float, float, float] = (0.01, 0.005, 0.1)
    label_noise: float = 0.01
    max_dropout: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """A sparse COO matrix of normalized subword frequencies, by window and embedding row."""

    shape: tuple[int, int]
    windows: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool per-row values over each window."""
        return np.bincount(self.windows, self.shares * values[self.rows], self.shape[0])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Distribute each window's value across its embedding rows. The transpose of `means`."""
        return np.bincount(self.rows, self.shares * values[self.windows], self.shape[1])


def train(
    texts: list[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    subword_config: SubwordConfig = SubwordConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit an embedding for each observed bucket, and the softmax layer, to the weighted labels."""
    rng = np.random.default_rng(training_config.seed)
    sample_weights = sample_weights / max(sample_weights.sum(), 1e-12)
    model = _initialize_classifier(texts, labels, sample_weights, subword_config, rng)
    instances: set[tuple[int, int]] = set()
    for _ in range(training_config.alternations if len(set(labels)) == 2 else 0):
        _, starts = model.scorer().best_windows(texts, len(texts))
        instances = {
            instance for instance in instances if not labels[instance[0]]
        } | set(enumerate(starts.tolist()))
        text_idx = np.array([i for i, _ in sorted(instances)])
        bags, rows = _build_bags(texts, sorted(instances), model)
        embeddings = model.embeddings[rows]
        window_weights = sample_weights[text_idx] / np.bincount(text_idx)[text_idx]
        optimizers = list(
            map(_Adam, (embeddings, model.weights, model.bias), training_config.paces)
        )
        for _ in range(training_config.steps):
            dropout_scale = 1 - labels[text_idx] * rng.uniform(
                0, training_config.max_dropout, len(text_idx)
            )
            loss_args = (
                bags,
                dropout_scale,
                labels[text_idx],
                window_weights,
                training_config.label_noise,
            )
            _, gradients = loss_and_gradients(
                embeddings, model.weights, model.bias, *loss_args
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        model.embeddings[rows] = embeddings
    return model


def loss_and_gradients(
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    bags: SubwordBags,
    dropout_scale: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    label_noise: float,
) -> tuple[float, list[np.ndarray]]:
    """Return the weighted cross-entropy loss and its gradients for embeddings, weights and bias.

    A two-class softmax depends only on the difference between its logits, so only that margin is
    computed. ``dropout_scale`` scales each window's mean embedding.
    """
    class_signs = np.array([-1.0, 1.0])
    weight_diff = weights @ class_signs
    margins = dropout_scale * bags.means(embeddings @ weight_diff) + bias @ class_signs
    label_prob = 0.5 + 0.5 * np.tanh(class_signs[labels] * margins / 2)
    likelihood = label_noise + (1 - 2 * label_noise) * label_prob + 1e-300
    likelihood_grads = (
        (1 - 2 * label_noise) * label_prob * (1 - label_prob) * class_signs[labels]
    )
    margin_grads = -sample_weights * likelihood_grads / likelihood
    row_grads = bags.spread(dropout_scale * margin_grads)
    layer_grads = (
        np.outer(row_grads @ embeddings, class_signs),
        margin_grads.sum() * class_signs,
    )
    return -sample_weights @ np.log(likelihood), [
        np.outer(row_grads, weight_diff),
        *layer_grads,
    ]


def _initialize_classifier(
    texts: list[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    subword_config: SubwordConfig,
    rng: np.random.Generator,
) -> Classifier:
    """Initialize a model for the first window selection from per-bucket class log ratios."""
    counts = np.zeros((2, 2**subword_config.bucket_bits), np.float32)
    for words in split_words(texts):
        pairs = np.unique(
            words.texts * len(words.distinct) + words.codes, return_counts=True
        )[0]
        text_idx, codes = np.divmod(pairs, len(words.distinct))
        doc_freq = np.zeros((2, len(words.distinct)), np.float32)
        np.add.at(doc_freq, (labels[text_idx], codes), 1)
        for word_idx, bucket_idx in subword_config.of(words.distinct):
            for label in (0, 1):
                np.add.at(counts[label], bucket_idx, doc_freq[label, word_idx])
    buckets = np.flatnonzero(counts.any(axis=0))
    totals = counts.sum(axis=1, keepdims=True)
    balanced_counts = (
        counts[:, buckets] * (totals.min() / np.maximum(totals, 1)) + SMOOTHING
    )
    # Scale by the window size, since each word contributes only a fraction of the window's mean.
    margins = subword_config.window_words * np.log(
        balanced_counts[1] / balanced_counts[0]
    )
    weights = rng.normal(0, 0.3, (subword_config.dimensions, 2))
    weight_diff = np.diff(weights)[:, 0].astype(np.float32)
    bias = np.log(np.bincount(labels, sample_weights, 2) + [1e-6, 1e-9])
    embeddings = np.outer(margins, weight_diff / (weight_diff @ weight_diff))
    return Classifier(
        subword_config,
        buckets,
        embeddings,
        weights,
        bias,
        min(sample_weights @ labels, 1.0),
    )


def _build_bags(
    texts: list[bytes], instances: list[tuple[int, int]], model: Classifier
) -> tuple[SubwordBags, np.ndarray]:
    """Return subword bags for the selected windows and the indices of the embedding rows they use.

    The bags index into that subset of rows, not the full embedding table.
    """
    window_size = model.subwords.window_words
    windows = [
        texts[i].split(None, start + window_size)[start : start + window_size]
        for i, start in instances
    ]
    words = pa.array([word for window in windows for word in window], pa.binary())
    pairs = [
        np.empty((2, 0), np.int32),
        *map(np.stack, model.subwords.of(words.view(pa.string()))),
    ]
    word_idx, bucket_idx = np.hstack(pairs)
    window_idx = np.repeat(np.arange(len(instances)), list(map(len, windows)))[word_idx]
    is_used = np.zeros(2**model.subwords.bucket_bits, bool)
    is_used[bucket_idx] = True
    row_idx = (is_used.cumsum(dtype=np.int32) - 1)[bucket_idx]
    pooling_weights = (1 / np.bincount(window_idx).clip(1)).astype(np.float32)[
        window_idx
    ]
    bags = SubwordBags(
        (len(instances), is_used.sum()), window_idx, row_idx, pooling_weights
    )
    return bags, np.flatnonzero(is_used[model.buckets])


class _Adam:
    """Adam optimizer with one second-moment estimate per array, so rare buckets get small updates."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self._values, self._pace = values, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        gradient = gradient.astype(self._values.dtype)
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.9 * self._square + 0.1 * (gradient**2).sum() / max(
            gradient.size, 1
        )
        rms = np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-15
        self._values -= self._pace * self._mean / (1 - 0.8**self._steps) / rms
