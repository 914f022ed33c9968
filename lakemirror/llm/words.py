"""Split batches of text into words, dictionary-encoded so that expensive operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemirror.llm import ragged

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text i are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, flat_words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = flat_words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split each text on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat_words = word_lists.flatten()
    nonempty = pc.binary_length(flat_words).to_numpy() > 0
    return Words.encode(
        flat_words.filter(nonempty),
        ragged.lengths_to_bounds(nonempty)[word_lists.offsets.to_numpy()],
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using the same rules as :func:`split_words`."""
    data, bounds = ragged.flat_bytes(texts)
    is_space = _IS_SPACE[data]
    can_start_word = np.append(True, is_space)
    can_start_word[bounds] = True
    return ragged.segment_sums(can_start_word[:-1] & ~is_space, bounds)
