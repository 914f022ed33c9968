"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemirror.llm import ragged
from lakemirror.llm.words import Words

_FEATURE_BITS = 18
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_LEARNING_RATE = 0.05
_TRANSITION_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class WordCrf:
    """A word-level CRF with per-label weights for hashed features and a matrix of label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, minibatches: Iterable[tuple[Words, np.ndarray]], n_labels: int
    ) -> WordCrf:
        """Maximize the conditional likelihood of labeled word sequences, taking one AdaGrad step per minibatch."""
        crf = cls(
            np.zeros((n_labels, 1 << _FEATURE_BITS), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )
        params = (crf.weights, _LEARNING_RATE), (
            crf.transitions,
            _TRANSITION_LEARNING_RATE,
        )
        accumulators = [np.ones_like(param) for param, _ in params]
        for words, labels in minibatches:
            for (param, lr), acc, gradient in zip(
                params, accumulators, crf.gradients(words, labels), strict=True
            ):
                acc += gradient**2
                param += lr * gradient / np.sqrt(acc)
        return crf

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full sequence."""
        potentials = self._potentials(
            *extract_word_features(words.distinct), len(words.distinct)
        )
        return forward_backward(
            potentials[words.codes], self.transitions, words.bounds
        )[0]

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for ``labels``: observed minus expected feature and transition counts."""
        features, word_ids = extract_word_features(words.distinct)
        potentials = self._potentials(features, word_ids, len(words.distinct))
        marginals, expected = forward_backward(
            potentials[words.codes], self.transitions, words.bounds
        )
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[labels]
        word_errors = (
            np.bincount(words.codes, errors, len(words.distinct))
            for errors in (one_hot - marginals).T
        )
        feature_grads = [
            np.bincount(features, errors[word_ids], self.weights.shape[1])
            for errors in word_errors
        ]
        next_indices = np.flatnonzero(ragged.places(words.bounds))
        return (
            np.array(feature_grads, np.float32),
            one_hot[next_indices - 1].T @ one_hot[next_indices] - expected,
        )

    def _potentials(
        self, features: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(word_ids, weights[features], n_words)
                for weights in self.weights
            ],
            np.float32,
        )
        # Clip the scores: smaller potentials don't affect the result and would cause slow denormal arithmetic.
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), -40)).T
        )


def extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of ``words`` and the index of the word each feature belongs to.

    Features are computed after trimming punctuation: byte n-grams, prefixes, suffixes and the whole word.
    """
    trimmed = pc.ascii_trim(words, string.punctuation)
    data, offsets = ragged.flat_bytes(trimmed)
    word_ids = ragged.parent_indices(offsets).astype(np.intp)
    lengths = np.diff(offsets)
    bytes_left = offsets[1:][word_ids] - np.arange(len(data))
    padded = np.append(data, np.zeros(max(_AFFIX_BYTES), np.uint8))
    ngrams = np.zeros(len(data), np.uint64)
    feature_groups = [(ragged.hash_strings(trimmed), np.arange(len(words)))]
    for size in _AFFIX_BYTES:
        ngrams = ngrams << np.uint64(8) | padded[size - 1 : size - 1 + len(data)]
        eligible = np.flatnonzero(lengths >= size)
        feature_groups += [
            (ngrams[offsets[eligible]], eligible),
            (ngrams[offsets[eligible + 1] - size], eligible),
        ]
        if size in _NGRAM_BYTES:
            feature_groups.append(
                (ngrams[bytes_left >= size], word_ids[bytes_left >= size])
            )
    keys = np.concatenate(
        [
            values * np.uint64(64) + np.uint64(i)
            for i, (values, _) in enumerate(feature_groups)
        ]
    )
    features = keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FEATURE_BITS)
    return features.view(np.int64), np.concatenate([ids for _, ids in feature_groups])


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position marginals and expected transition counts for a batch of sequences.

    Messages are normalized at every step, so the computation is numerically stable for any sequence length.
    """
    order, steps = ragged.time_major_order(offsets)
    unary = potentials.take(order, axis=0)
    pairwise = np.exp(transitions)
    ones = np.ones_like(pairwise)
    # For each time step after the first: its index range, and the range of the same sequences at the previous step.
    step_ranges = np.stack(
        [steps[1:-1], steps[2:], steps[:-2], steps[:-2] + np.diff(steps)[1:]], axis=1
    )

    forward = unary / (unary @ ones)
    for start, end, prev_start, prev_end in step_ranges:
        message = unary[start:end] * (forward[prev_start:prev_end] @ pairwise)
        forward[start:end] = message / (message @ ones)
    backward = np.ones_like(unary)
    for start, end, prev_start, prev_end in step_ranges[::-1]:
        message = (unary[start:end] * backward[start:end]) @ pairwise.T
        backward[prev_start:prev_end] = message / (message @ ones)

    marginals = np.empty_like(unary)
    joint = forward * backward
    marginals[order] = joint / (joint @ ones)
    left_msgs = forward.take(
        ragged.concat_ranges(step_ranges[:, 2], step_ranges[:, 3] - step_ranges[:, 2]),
        axis=0,
    )
    right_msgs = (unary * backward)[len(unary) - len(left_msgs) :]
    return marginals, pairwise * (
        left_msgs.T @ (right_msgs / ((left_msgs @ pairwise * right_msgs) @ ones))
    )
