"""Find mentions of lexicon terms in texts and extract context features for each mention."""

from __future__ import annotations

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemirror.llm import ragged
from lakemirror.llm.batches import get_or_build_on_worker
from lakemirror.llm.levenshtein import MAX_EDITS, LexiconAutomaton, code_points
from lakemirror.llm.words import Words

# English, German, French and Spanish cue words for reported speech or discussion of a word itself.
REPORTING_WORDS = (
    "said says wrote quoted quote called word words term slur insult "
    "sagte schrieb zitiert nannte wort dit écrit cité traité mot dijo escribió citó llamó palabra"
).split()
# Second-person forms in the same languages.
ADDRESSING_WORDS = (
    "you your yours yourself du dich dir dein deine tu toi vous tú usted eres".split()
)
# A mention's log odds decrease piecewise linearly with spacing (words per mention) between these knots.
SPACING_KNOTS = (1, 25, 50, 100, 200)
_SPACING_BITS = SPACING_KNOTS[-1].bit_length()
# Terms up to this length are often one edit away from an ordinary word.
_SHORT_TERM_LENGTH = 7
# Symbols used in place of letters.
LETTER_SUBSTITUTES = "@$*"


class Context(IntEnum):
    """Bit positions of a mention's flags. LOOKALIKE comes from its spelling, the others from its context window."""

    QUOTED = 0
    REPORTED = 1
    ADDRESSED = 2
    AMONG_OTHERS = 3
    LOOKALIKE = 4


class _CharClass(IntEnum):
    OTHER = 0
    WORD = 1
    SPACE = 2
    QUOTE = 3
    OPENING_QUOTE = 4
    CLOSING_QUOTE = 5


# Letter substitutes count as word characters. Adjacent characters determine whether an ambiguous quote opens or closes.
_CHARS_BY_CLASS = {
    _CharClass.WORD: LETTER_SUBSTITUTES,
    _CharClass.QUOTE: "\"'“‘’",
    _CharClass.OPENING_QUOTE: "„«",
    _CharClass.CLOSING_QUOTE: "”»",
}


class Mentions(NamedTuple):
    """Bit-packed term mentions, deduplicated per text. Those of text i are ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @property
    def spellings(self) -> np.ndarray:
        """Each mention's term index and edit distance, encoded as a single integer."""
        return self.codes >> _SPACING_BITS + len(Context)

    @property
    def terms(self) -> np.ndarray:
        return self.spellings // (MAX_EDITS + 1)

    @property
    def edits(self) -> np.ndarray:
        return self.spellings % (MAX_EDITS + 1)

    @property
    def contexts(self) -> np.ndarray:
        """Binary matrix with one row per mention and one column per :class:`Context` flag."""
        return self.codes[:, None] >> _SPACING_BITS + np.arange(len(Context)) & 1

    @property
    def spacings(self) -> np.ndarray:
        """Words per mention in the window around each mention. Obfuscated terms get 1, as they are never incidental."""
        return self.codes & (1 << _SPACING_BITS) - 1

    @property
    def features(self) -> np.ndarray:
        """The :attr:`contexts` plus a piecewise linear encoding of spacing, one value in [0, 1] per knot interval."""
        ramps = (self.spacings[:, None] - SPACING_KNOTS[:-1]) / np.diff(SPACING_KNOTS)
        return np.hstack([self.contexts, ramps.clip(0, 1)])


class TokenizedBatch:
    """A batch of texts, lowercased and tokenized into runs of letters, digits and letter substitutes."""

    def __init__(self, texts: pa.Array):
        data, bounds = ragged.flat_bytes(pc.utf8_lower(texts))
        data = np.insert(data, bounds, ord("\n"))
        self._text_bounds = bounds + np.arange(len(bounds))
        self._kinds = _classify_bytes(data)
        in_word = self._kinds == _CharClass.WORD
        self._starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        tokens = ragged.to_binary_array(
            data[in_word], ragged.lengths_to_bounds(ends - self._starts)
        ).view(pa.large_string())
        self.words = Words.encode(
            tokens, np.searchsorted(self._starts, self._text_bounds)
        )
        # Leading and trailing letter substitutes may just be emphasis or noise, so also match the stripped form.
        self.bare = pc.utf8_trim(self.words.distinct, LETTER_SUBSTITUTES)

    def mentions(
        self,
        terms: tuple[str, ...],
        window: int,
        benign_spellings: tuple[int, ...] = (),
    ) -> Mentions:
        """Find exact and fuzzy matches of ``terms``, with ``window`` words of context per side within the same text.

        Lookalikes and ``benign_spellings`` are also returned, but do not reduce the spacing of other mentions.
        """
        _, codes, bounds = self.words
        term_ids, edits = self._nearest(get_or_build_on_worker(LexiconAutomaton, terms))
        positions = np.flatnonzero((term_ids >= 0)[codes])
        text_ids = np.searchsorted(bounds, positions, side="right") - 1
        low = np.maximum(positions - window, bounds[text_ids])
        high = np.minimum(positions + window + 1, bounds[text_ids + 1])

        def has_cue_in_window(is_cue: np.ndarray) -> np.ndarray:
            cues = np.flatnonzero(is_cue[codes])
            return (
                np.searchsorted(cues, high) - np.searchsorted(cues, low)
                > is_cue[codes[positions]]
            )

        def is_one_of(words: list[str]) -> np.ndarray:
            return pc.is_in(self.bare, pa.array(words)).to_numpy(zero_copy_only=False)

        is_exact = (term_ids >= 0) & (edits == 0)
        spellings = (term_ids * (MAX_EDITS + 1) + edits)[codes[positions]]
        is_lookalike = np.zeros(len(term_ids), bool)
        for word_id in np.flatnonzero(edits).tolist():
            is_lookalike[word_id] = is_likely_ordinary_word(
                self.words.distinct[word_id].as_py(), terms[term_ids[word_id]]
            )
        counted_positions = positions[
            ~np.isin(spellings, benign_spellings) & ~is_lookalike[codes[positions]]
        ]
        spacings = np.where(
            is_exact[codes[positions]],
            _compute_spacing(
                counted_positions, positions, bounds[text_ids], bounds[text_ids + 1]
            ),
            1,
        )
        context_flags = {
            Context.QUOTED: self._is_quoted(positions, text_ids, low, high),
            Context.REPORTED: has_cue_in_window(is_one_of(REPORTING_WORDS)),
            Context.ADDRESSED: has_cue_in_window(is_one_of(ADDRESSING_WORDS)),
            Context.AMONG_OTHERS: has_cue_in_window(is_exact),
            Context.LOOKALIKE: is_lookalike[codes[positions]],
        }
        mention_codes = sum(
            (flag << bit for bit, flag in context_flags.items()),
            spellings << len(Context),
        )
        packed = np.sort((text_ids << 32 | mention_codes) << _SPACING_BITS | spacings)
        # Deduplicate mentions that differ only in spacing, keeping the smallest spacing.
        text_ids, mention_codes = np.divmod(
            packed[np.diff(packed >> _SPACING_BITS, prepend=-1) != 0],
            1 << 32 + _SPACING_BITS,
        )
        return Mentions(
            mention_codes, np.searchsorted(text_ids, np.arange(len(bounds)))
        )

    def vocabularies(self) -> Words:
        """Return the distinct words of each text, in both their original and stripped forms."""
        distinct, codes, bounds = self.words
        stripped = pc.if_else(pc.equal(self.bare, ""), distinct, self.bare)
        forms = pa.concat_arrays([distinct, stripped]).dictionary_encode()
        original_codes, stripped_codes = (
            indices[codes] for indices in np.split(forms.indices.to_numpy(), 2)
        )
        text_keys = ragged.parent_indices(bounds).astype(np.int64) << 32
        is_padded = original_codes != stripped_codes
        pairs = np.sort(
            np.concatenate(
                [
                    text_keys | original_codes,
                    text_keys[is_padded] | stripped_codes[is_padded],
                ]
            )
        )
        text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
        return Words(
            forms.dictionary,
            word_ids,
            np.searchsorted(text_ids, np.arange(len(bounds))),
        )

    def _nearest(self, automaton: LexiconAutomaton) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's closest term index (or -1) and edit distance, trying its stripped form too."""
        term_ids, edits = automaton.match(self.words.distinct)
        padded = np.flatnonzero(
            pc.not_equal(self.bare, self.words.distinct).to_numpy(zero_copy_only=False)
        )
        stripped_term_ids, stripped_edits = automaton.match(self.bare.take(padded))
        is_closer = (stripped_term_ids >= 0) & (
            (term_ids[padded] < 0) | (stripped_edits < edits[padded])
        )
        term_ids[padded[is_closer]], edits[padded[is_closer]] = (
            stripped_term_ids[is_closer],
            stripped_edits[is_closer],
        )
        return term_ids, edits

    def _is_quoted(
        self,
        positions: np.ndarray,
        text_ids: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return whether the nearest quotes around each word are an opening/closing pair within its window and text."""
        classes = self._kinds
        starts, ends = (
            (np.flatnonzero(np.diff(classes >= _CharClass.QUOTE)) + 1).reshape(-1, 2).T
        )
        before = classes[starts - 1]
        quote_class = classes[starts]
        after = classes[ends]
        is_opening = (quote_class == _CharClass.OPENING_QUOTE) | (
            quote_class == _CharClass.QUOTE
        ) & (before != _CharClass.WORD) & (after != _CharClass.SPACE)
        is_closing = (quote_class == _CharClass.CLOSING_QUOTE) | (
            quote_class == _CharClass.QUOTE
        ) & (before != _CharClass.SPACE) & (after != _CharClass.WORD)
        # Drop apostrophes inside words, which neither open nor close. Append a sentinel for "no quote found".
        is_quote = is_opening | is_closing
        is_opening = np.append(is_opening[is_quote], False)
        is_closing = np.append(is_closing[is_quote], False)
        starts = np.append(starts[is_quote], len(classes))
        next_word = np.searchsorted(self._starts, starts)
        right = np.searchsorted(starts, self._starts[positions])
        left = right - 1
        has_opening = (
            is_opening[left]
            & (next_word[left] >= low)
            & (starts[left] > self._text_bounds[text_ids])
        )
        return (
            has_opening
            & is_closing[right]
            & (next_word[right] <= high)
            & (starts[right] < self._text_bounds[text_ids + 1])
        )


def is_likely_ordinary_word(word: str, term: str) -> bool:
    """Detect likely false matches of a short term: alphabetic words that are shorter or use a different letter set."""
    return (
        len(term) <= _SHORT_TERM_LENGTH
        and word.isalpha()
        and not (len(word) >= len(term) and set(word) == set(term))
    )


def _compute_spacing(
    counted_positions: np.ndarray,
    positions: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return the words per counted mention in the window ending or starting at each position, whichever is smaller.

    Windows are shifted to stay within the text, between ``text_starts`` and ``text_ends``.
    """
    window_size = SPACING_KNOTS[-1]
    low = np.maximum(
        np.minimum([positions + 1 - window_size, positions], text_ends - window_size),
        text_starts,
    )
    high = np.minimum(low + window_size, text_ends)
    return (
        (high - low)
        // np.maximum(
            np.searchsorted(counted_positions, high)
            - np.searchsorted(counted_positions, low),
            1,
        )
    ).min(axis=0)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = _build_char_class_table()[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    chars = code_points(data[non_ascii])
    n_bytes = 2 + (chars >= 0x800) + (chars >= 0x10000)
    classes[non_ascii] = np.repeat(_build_char_class_table()[chars], n_bytes)
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    by_category = {
        "L": _CharClass.WORD,
        "M": _CharClass.WORD,
        "N": _CharClass.WORD,
        "Z": _CharClass.SPACE,
        "C": _CharClass.SPACE,
    }
    categories = (
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    classes = np.frombuffer(
        bytearray(
            by_category.get(category, _CharClass.OTHER) for category in categories
        ),
        np.uint8,
    )
    for char_class, chars in _CHARS_BY_CLASS.items():
        classes[list(map(ord, chars))] = char_class
    return classes
