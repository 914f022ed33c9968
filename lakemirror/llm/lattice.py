"""Word probabilities under a unigram subword model, marginalized over all segmentations (Kudo, 2018)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lakemirror.llm import ragged
from lakemirror.llm.batches import get_or_build_on_worker

_PRIOR_END_PROBABILITY = 1e-3


@dataclass(frozen=True)
class PieceModel:
    """Unigram model of a text as independent pieces followed by an end token (EOS). Every word has a leading space.

    ``log_probs`` holds the natural log probability of each piece, followed by that of EOS.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing positive ``weights``, dropping pieces that cannot occur in a lowercased word.

        Missing single-byte pieces are added with the minimum weight, so that every text has a segmentation.
        """
        valid_weights = {
            piece: weights[piece]
            for piece in weights
            if b" " not in piece[1:] and piece == piece.lower()
        }
        valid_weights = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)),
                min(valid_weights.values(), default=1.0),
            )
            | valid_weights
        )
        probs = np.array(list(valid_weights.values())) / sum(valid_weights.values())
        return cls(
            tuple(valid_weights),
            np.log(
                np.append(probs * (1 - _PRIOR_END_PROBABILITY), _PRIOR_END_PROBABILITY)
            ),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Build a model from the pieces and scores in a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are negated ranks, which are converted to weights by Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            processor.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in ids
        )
        return cls.from_weights(dict(zip(pieces, weights.tolist(), strict=True)))

    def reweighted(self, counts: np.ndarray) -> PieceModel:
        """Return a copy refitted to ``counts``, using the current model as a prior worth one observation per piece."""
        smoothed = counts + len(counts) * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(smoothed / smoothed.sum()))

    def log_likelihoods(self, tokens: pa.Array) -> np.ndarray:
        """Return the natural log probability of each token. A token is a word, or empty for EOS."""
        is_word = pc.binary_length(tokens).to_numpy() > 0
        lattice = _Lattice(tokens.filter(is_word), self.pieces)
        token_log_probs = np.full(len(tokens), self.log_probs[-1])
        token_log_probs[is_word] = ragged.segment_sums(
            lattice.forward(self.log_probs)[lattice.last_states], lattice.word_bounds
        )
        return token_log_probs

    def expected_counts(self, tokens: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece and of EOS, given ``tokens`` and their ``frequencies``."""
        is_word = pc.binary_length(tokens).to_numpy() > 0
        lattice = _Lattice(tokens.filter(is_word), self.pieces)
        log_alpha = lattice.forward(self.log_probs)
        log_frequencies = np.log(frequencies[is_word])[
            ragged.parent_indices(lattice.word_bounds)
        ]
        log_beta = lattice.backward(
            self.log_probs, log_frequencies - log_alpha[lattice.last_states]
        )
        counts = np.zeros(len(self.log_probs))
        for length, (states, piece_ids, _) in lattice.edges.items():
            edge_counts = np.exp(
                log_alpha[states]
                + self.log_probs[piece_ids]
                + log_beta[states + length]
            )
            counts += np.bincount(piece_ids, edge_counts, len(counts))
        counts[-1] = frequencies[~is_word].sum()
        return counts


class _Lattice:
    """Segmentation lattice for a batch of words, where each occurrence of a piece is an edge between two states.

    Words are split into independent segments at positions that no piece spans, so segment probabilities multiply.
    Each step is vectorized across all segments, so even a very long word takes few steps.
    """

    def __init__(self, words: pa.Array, pieces: tuple[bytes, ...]):
        word_bytes, bounds = ragged.flat_bytes(words)
        # The trailing space is a sentinel that ends every trie traversal, since pieces can only have a leading space.
        data = np.insert(word_bytes, bounds, ord(" "))
        occurrences = list(_find_piece_occurrences(data, pieces))
        max_ends = np.zeros(len(data), np.int64)
        for length, starts, _ in occurrences:
            max_ends[starts + 1] = starts + length
        segment_bounds = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(data))
        )
        segment_ids = ragged.parent_indices(segment_bounds)
        byte_positions = ragged.places(segment_bounds)
        self._n_steps = int(np.diff(segment_bounds).max(initial=0))
        byte_positions = byte_positions.astype(np.min_scalar_type(self._n_steps))

        # A segment has one state before each of its bytes, plus a final state.
        self._n_states = len(data) + len(segment_bounds)
        self._first_states = segment_bounds[:-1] + np.arange(len(segment_bounds) - 1)
        self.last_states = self._first_states + np.diff(segment_bounds)
        self.word_bounds = np.searchsorted(
            segment_bounds, bounds + np.arange(len(bounds))
        )
        self.edges = {}
        for length, starts, piece_ids in occurrences:
            positions = byte_positions[starts]
            order = np.argsort(positions, kind="stable")
            step_bounds = ragged.lengths_to_bounds(
                np.bincount(positions, minlength=self._n_steps)
            )
            self.edges[length] = (
                (starts + segment_ids[starts])[order],
                piece_ids[order],
                step_bounds,
            )

    def _steps(
        self, positions: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the edges (source, target, piece id) starting at each of ``positions``, in groups that share no state."""
        for position in positions:
            for length, (states, piece_ids, step_bounds) in self.edges.items():
                if (start := step_bounds[position]) < (
                    end := step_bounds[position + 1]
                ):
                    yield states[start:end], states[start:end] + length, piece_ids[
                        start:end
                    ]

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each state's forward log probability, marginalized over all paths from the start of its segment."""
        log_alpha = np.full(self._n_states, -np.inf)
        log_alpha[self._first_states] = 0
        for sources, targets, piece_ids in self._steps(range(self._n_steps)):
            log_alpha[targets] = np.logaddexp(
                log_alpha[targets], log_alpha[sources] + log_probs[piece_ids]
            )
        return log_alpha

    def backward(
        self, log_probs: np.ndarray, final_log_weights: np.ndarray
    ) -> np.ndarray:
        """Return each state's backward log probability, plus its segment's entry in ``final_log_weights``."""
        log_beta = np.full(self._n_states, -np.inf)
        log_beta[self.last_states] = final_log_weights
        for sources, targets, piece_ids in self._steps(range(self._n_steps)[::-1]):
            log_beta[sources] = np.logaddexp(
                log_beta[sources], log_beta[targets] + log_probs[piece_ids]
            )
        return log_beta


def _find_piece_occurrences(
    data: np.ndarray, pieces: tuple[bytes, ...]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse the trie from every byte but the last, yielding (length, start offsets, piece ids) by ascending length."""
    children, node_to_piece = get_or_build_on_worker(_build_trie, pieces)
    starts = np.arange(len(data) - 1)
    nodes, length = children[0, data[:-1]], 1
    while len(starts):
        piece_ids = node_to_piece[nodes]
        if (is_piece := piece_ids >= 0).any():
            yield length, starts[is_piece], piece_ids[is_piece]
        nodes = children[nodes, data[starts + length]]
        starts = starts[nodes > 0]
        nodes = nodes[nodes > 0]
        length = length + 1


def _build_trie(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return a (node, byte) transition table, where 0 is the root or no child, and each node's piece id (-1 if none)."""
    edges: dict[tuple[int, int], int] = defaultdict(lambda: len(edges) + 1)
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = edges[node, byte]
        terminal_nodes.append(node)
    children = np.zeros((len(edges) + 1, 256), np.min_scalar_type(len(edges)))
    children[tuple(np.array(list(edges)).T)] = list(edges.values())
    node_to_piece = np.full(len(children), -1, np.int32)
    node_to_piece[terminal_nodes] = np.arange(len(pieces))
    return children, node_to_piece
