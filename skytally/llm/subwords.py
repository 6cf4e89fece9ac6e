"""A text classifier on bags of subwords (Joulin et al. and Bojanowski et al., 2017).

A word stands for its character n-grams, each of them hashed to a row of an embedding table. A
window of words is the mean of all those rows, and a linear softmax turns the mean into two
probabilities. A misspelling that training never saw shares most n-grams with the word, and so most
of its vector.

A text is as likely of class 1 as its likeliest window, so no amount of harmless text around a
passage can dilute it.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.words import decode_words, split_words

CHARACTERS_AT_ONCE = 1 << 18
WORDS_PER_BATCH = 1 << 16

_NON_WORD_PATTERN = re.compile(r"[^\w ]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordConfig:
    """The n-gram lengths, word boundaries included, the embedding table's size and a window's."""

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 21
    dimensions: int = 8
    window_words: int = 4

    def of(self, words: pa.StringArray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a word's index and one of its buckets, in bounded portions.

        Case and punctuation are ignored, so that "I.d.i.o.t!" is the same word as "idiot".
        """
        # Every word lies between two spaces of its own, which mark its boundaries.
        line = _NON_WORD_PATTERN.sub("", f" {'  '.join(decode_words(words))} ".lower())
        spaces_seen = 0
        for start in range(0, len(line), CHARACTERS_AT_ONCE):
            part = line[start : start + CHARACTERS_AT_ONCE + self.longest]
            points = np.frombuffer(part.encode("utf-32-le"), "<u4").astype(np.uint64)
            spaces = spaces_seen + np.cumsum(points == ord(" "), dtype=np.int32)
            spaces_seen = spaces[:CHARACTERS_AT_ONCE][-1]
            word = (spaces - 1) // 2
            hashes = points * _HASH_MULTIPLIER
            for size in range(2, self.longest + 1):
                hashes = (
                    hashes[:-1] ^ hashes[:-1] >> 32 ^ points[size - 1 :]
                ) * _HASH_MULTIPLIER
                if size >= self.shortest:
                    inside = (word[: len(hashes)] == word[size - 1 :])[
                        :CHARACTERS_AT_ONCE
                    ]
                    at = inside.nonzero()[0]
                    yield word[at], (hashes[at] >> 64 - self.bucket_bits).astype(
                        np.int32
                    )

    def totals(self, words: pa.StringArray, values: np.ndarray) -> np.ndarray:
        """For each word the sum of its buckets' values, and below that their number."""
        totals = np.zeros((2, len(words)))
        for word, bucket in self.of(words):
            totals[0] += np.bincount(word, values[bucket], len(words))
            totals[1] += np.bincount(word, minlength=len(words))
        return totals


@dataclass(frozen=True)
class Scorer:
    """A classifier as tasks need it. Its layer is linear, so it was applied to the rows already."""

    subwords: SubwordConfig
    margins: np.ndarray
    bias: float
    prior: float

    def probabilities(self, texts: Iterable[bytes], count: int) -> np.ndarray:
        """The probability of class 1 for each of ``count`` texts. No subwords leave the prior."""
        margins, _ = self.best_windows(texts, count)
        chances = 0.5 + 0.5 * np.tanh((margins + self.bias) / 2)
        return np.where(margins > -np.inf, chances, self.prior)

    def best_windows(
        self, texts: Iterable[bytes], count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest mean margin over a window, and the words before that window.

        A window starts at every word. A text with fewer words than a window is one. A window of
        mere punctuation has no mean, and counts as minus infinity.
        """
        width = self.subwords.window_words
        best = np.full(count, -np.inf)
        starts = np.zeros(count, int)
        lengths = np.zeros(count, int)
        whole = np.zeros((2, count))
        owners = np.empty(0, int)
        values = np.empty((2, 0))
        for own, new in self._word_totals(texts):
            lengths += np.bincount(own, minlength=count)
            whole += [np.bincount(own, row, count) for row in new]
            carried = max(len(owners) - width + 1, 0)
            owners = np.r_[owners[carried:], own]
            values = np.c_[values[:, carried:], new]
            running = np.c_[np.zeros(2), values.cumsum(axis=1)]
            means = _compute_means(running[:, width:] - running[:, :-width])
            bounds = np.flatnonzero(np.diff(owners, prepend=-1, append=-1)).tolist()
            for first, end in zip(bounds, bounds[1:]):
                if end - first >= width:
                    text = owners[first]
                    at = first + means[first : end - width + 1].argmax()
                    if means[at] > best[text]:
                        best[text], starts[text] = means[at], lengths[text] - (end - at)
        return np.where(lengths < width, _compute_means(whole), best), starts

    def _word_totals(
        self, texts: Iterable[bytes]
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """The text and the `Subwords.totals` of every word in order, in bounded portions."""
        for words in split_words(texts):
            totals = self.subwords.totals(words.distinct, self.margins)
            owners = words.texts
            is_word = pc.binary_length(words.distinct).to_numpy() > 0
            for start in range(0, len(owners), WORDS_PER_BATCH):
                at = start + np.flatnonzero(
                    is_word[words.codes[start : start + WORDS_PER_BATCH]]
                )
                yield owners[at], totals.take(words.codes[at], axis=1)


@dataclass(frozen=True)
class Classifier:
    """The embeddings of all buckets that training saw, others being zero, and the softmax layer.

    ``prior`` is the share of class 1 in training.
    """

    subwords: SubwordConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    prior: float

    def scorer(self) -> Scorer:
        """The same model with one number per bucket."""
        margins = np.zeros(2**self.subwords.bucket_bits, np.float32)
        margins[self.buckets] = self.embeddings @ np.diff(self.weights)[:, 0].astype(
            np.float32
        )
        return Scorer(self.subwords, margins, self.bias[1] - self.bias[0], self.prior)

    def probabilities(self, texts: Iterable[bytes], count: int) -> np.ndarray:
        """See `Scorer.probabilities`."""
        return self.scorer().probabilities(texts, count)


def _compute_means(totals: np.ndarray) -> np.ndarray:
    return np.where(totals[1] > 0, totals[0] / np.maximum(totals[1], 1), -np.inf)
