"""Linear-time BPE tokenization using left-to-right backtracking instead of repeated merges over the whole text.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, choosing the leftmost on a tie. A piece
sequence is the BPE encoding if and only if every adjacent pair is *compatible*: re-encoding its concatenated text
yields the same two pieces. The search therefore takes the longest piece compatible with the previous one and
backtracks when there is none. Each prefix has only one such encoding, so a failed position never needs to be retried,
which keeps the running time linear.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np

_PAIR_CACHE_SIZE = 500_000
_MATCH_BATCH_SIZE = 1 << 18


class BacktrackingTokenizer:
    """BPE tokenizer over ``pieces``, a mapping of ID to text. Out-of-vocabulary characters map to :attr:`no_piece`."""

    def __init__(self, pieces: Mapping[int, str], scores: Sequence[float]):
        self.no_piece = len(scores)
        self._texts = [
            pieces.get(piece_id, "") for piece_id in range(self.no_piece + 1)
        ]
        self._scores = {text: scores[piece_id] for piece_id, text in pieces.items()}
        if not set("".join(self._scores)) <= self._scores.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.lengths = np.array([len(text) or 1 for text in self._texts], np.int32)
        self._automaton = ahocorasick.Automaton()
        for piece_id, text in pieces.items():
            self._automaton.add_word(text, piece_id)
        self._automaton.make_automaton()
        self._shorter = [self._longest_prefix(text[:-1]) for text in self._texts]
        self._compatible: dict[int, bool] = {}

    def cut(self, text: str) -> np.ndarray:
        """Tokenize ``text`` into piece IDs."""
        longest = self._longest_matches(text).data
        lengths = self.lengths.tolist()
        prefix_ids = self._shorter
        get_cached = self._compatible.get
        n_ids = len(lengths)
        failed_bitset = bytearray(len(text) // 8 + 1)
        piece_ids = array("i")
        prev_id = self.no_piece
        piece_id = longest[0]
        position = 0
        n_chars = len(text)
        while position < n_chars:
            end = position + lengths[piece_id]
            if not failed_bitset[end >> 3] >> (end & 7) & 1:
                is_compatible = get_cached(prev_id * n_ids + piece_id)
                if is_compatible or (
                    is_compatible is None and self._check(prev_id, piece_id)
                ):
                    piece_ids.append(prev_id)
                    prev_id = piece_id
                    piece_id = longest[end]
                    position = end
                    continue
            while (piece_id := prefix_ids[piece_id]) is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece_id, prev_id = prev_id, piece_ids.pop()
                position -= lengths[piece_id]
        piece_ids.append(prev_id)
        return np.frombuffer(piece_ids, np.int32)[1:]

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text by applying BPE merges directly."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            pair_scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            merge_index = pair_scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts

    def _check(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        pair = [text for text in (self._texts[left], self._texts[right]) if text]
        is_compatible = self._compatible[left * len(self._texts) + right] = (
            self.merge("".join(pair)) == pair
        )
        return is_compatible

    def _longest_prefix(self, text: str) -> int | None:
        while text and text not in self._scores:
            text = text[:-1]
        return self._automaton.get(text) if text else None

    def _longest_matches(self, text: str) -> np.ndarray:
        """Return the ID of the longest piece starting at each position.

        Matches are ordered by end position, so the last match written for a start position is the longest.
        """
        longest = np.full(len(text) + 1, self.no_piece, np.int32)
        matches = self._automaton.iter(text)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(matches, _MATCH_BATCH_SIZE)), np.int32
            )
        ):
            end_positions, piece_ids = batch[::2], batch[1::2]
            longest.put(end_positions + 1 - self.lengths[piece_ids], piece_ids)
        return longest
