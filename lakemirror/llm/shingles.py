"""Word shingling, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakemirror.llm import ragged
from lakemirror.llm.words import split_words

N_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``width``-word shingles of each text as sorted 64-bit hashes, with their bounds.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    padding = width - 1
    padded = np.insert(
        ragged.hash_strings(words.distinct)[words.codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    window_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for offset, multiplier in enumerate(_random_odd_numbers(width, seed=0)):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
    n_shingles = np.maximum(n_words - padding, n_words > 0)
    hashes = ragged.mix64(
        window_hashes[
            ragged.concat_ranges(
                words.bounds[:-1] + padding * np.arange(len(n_words)), n_shingles
            )
        ]
    )
    bounds = ragged.lengths_to_bounds(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], ragged.lengths_to_bounds(is_first[:-1])[bounds]


def set_digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a 128-bit digest that identifies each set."""
    return np.stack(
        [
            ragged.segment_sums(hashes, bounds),
            ragged.segment_sums(ragged.mix64(hashes), bounds),
        ],
        axis=1,
    )


def minhash_tokens(hashes: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """Compute a row of MinHash tokens per set. The probability that two sets agree on a token is their Jaccard similarity."""
    is_nonempty = np.diff(bounds) > 0
    values = hashes.astype(np.uint32)
    starts = bounds[:-1][is_nonempty]
    tokens = np.zeros((len(is_nonempty), N_TOKENS), TOKEN_TYPE)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(
        _random_odd_numbers(N_TOKENS, seed).astype(np.uint32)
    ):
        # The high bits determine the minimum. Only the low bits are stored, as they identify which value it was.
        tokens[is_nonempty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return tokens


def _random_odd_numbers(count: int, seed: int) -> np.ndarray:
    return ragged.mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed * count % 2**63)
    ) | np.uint64(1)


def cluster_by_jaccard(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each of the non-empty ``sets`` with the smallest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(members) for members in sets])
    bounds = ragged.lengths_to_bounds(sizes)
    universe, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels = np.arange(len(sets))
    for i in range(len(sets) - 1):
        remaining = slice(i + 1, None)
        if (labels[remaining] == labels[i]).all():
            continue
        is_member = np.zeros(len(universe), bool)
        is_member[codes[bounds[i] : bounds[i + 1]]] = True
        intersection_sizes = ragged.segment_sums(
            is_member[codes[bounds[i + 1] :]], bounds[remaining] - bounds[i + 1]
        )
        union_sizes = sizes[i] + sizes[remaining] - intersection_sizes
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        if is_match.any():
            labels_to_merge = np.append(labels[remaining][is_match], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
