"""Fuzzy matching of words against a lexicon, in a single pass over each word.

The Levenshtein automata of all terms are intersected with the lexicon's trie, so terms with a common prefix share
states. Each DFA state is a set of (trie node, edit count) pairs. States are built lazily and cached, after which each
character costs one transition table lookup regardless of lexicon size (Schulz and Mihov, 2002).
An adjacent transposition counts as one edit. A pending one is encoded as the bitwise complement of its target node.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemirror.llm import ragged

MAX_EDITS = 2

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_TABLE_CELLS = 8 << 20

_State = tuple[tuple[int, int], ...]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for ``term``. Short terms allow fewer edits to limit false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 10 else MAX_EDITS


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


class LexiconAutomaton:
    """Matches words to the closest of ``terms`` within its :func:`max_edit_distance`. Ties go to the first term."""

    def __init__(self, terms: Sequence[str]):
        # Symbol 0 is reserved for characters that appear in no term.
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._n_symbols = len(alphabet) + 1
        self._children: list[dict[int, int]] = [{}]
        self._budgets = [
            0
        ]  # Maximum edit distance allowed by any term in each node's subtree.
        self._last_two = [(0, 0)]  # Last two symbols on the path to each node.
        self._endings: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def _insert(self, term_id: int, term: str) -> None:
        path = [0]
        for symbol in self._symbols[[ord(char) for char in term]].tolist():
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budgets.append(0)
                self._last_two.append((self._last_two[path[-2]][1], symbol))
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        self._endings.setdefault(path[-1], (term_id, max_edit_distance(term)))

    def _forget_states(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._table = np.full((64, self._n_symbols), _UNKNOWN, np.int32)
        self._nearest = np.zeros((64, 2), np.int32)
        self._number_of([])
        self._number_of([(0, 0)])

    def _number_of(self, nfa_states: Iterable[tuple[int, int]]) -> int:
        """Get or create the DFA state ID for these (node, edits) pairs, closed under deletion of term characters."""
        min_edits, stack = {}, list(nfa_states)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[max(node, ~node)] + 1):
                min_edits[node] = edits
                if node >= 0:
                    stack += (
                        (child, edits + 1) for child in self._children[node].values()
                    )
        state = tuple(sorted(min_edits.items()))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._nearest = np.concatenate([self._nearest, self._nearest])
            candidates = (
                (edits, *self._endings[node])
                for node, edits in state
                if node in self._endings
            )
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            ]
            self._nearest[state_id] = min(matches, default=(0, -1))
        return state_id

    def _follow(self, state_id: int, symbol: int) -> None:
        successors = []
        for node, edits in self._states[state_id]:
            if node < 0:
                successors += [(~node, edits)] * (self._last_two[~node][0] == symbol)
                continue
            successors.append((node, edits + 1))
            for label, child in self._children[node].items():
                successors.append((child, edits + (label != symbol)))
                if symbol in self._children[child]:
                    successors.append((~self._children[child][symbol], edits + 1))
        next_state_id = self._number_of(successors)
        self._table[state_id, symbol] = next_state_id

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched term index (-1 if unmatched) and the edit distance for each word."""
        if self._table.size > _MAX_TABLE_CELLS:
            self._forget_states()
        symbols = self._symbols.take(
            code_points(ragged.flat_bytes(words)[0]), mode="clip"
        )
        bounds = ragged.lengths_to_bounds(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        positions = bounds[:-1].copy()
        active = np.flatnonzero(positions < bounds[1:])
        while len(active):
            transitions = states[active], symbols[positions[active]]
            is_uncached = self._table[transitions] == _UNKNOWN
            for state_id, symbol in set(
                zip(
                    *(indices[is_uncached].tolist() for indices in transitions),
                    strict=True,
                )
            ):
                self._follow(state_id, symbol)
            states[active] = self._table[transitions]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < bounds[active + 1])
            ]
        edits, term_ids = self._nearest[states].T
        return term_ids, edits
