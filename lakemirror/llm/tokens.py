"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lakemirror.llm import ragged
from lakemirror.llm.batches import get_or_build_on_worker

_REMEMBERED_BYTES = 48 << 20
_PART_BYTES = 1 << 20
_STRINGS_PER_CALL = 2048

_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": _IDS_TYPE})

# Whitespace bytes and the leading bytes of multi-byte UTF-8 whitespace characters.
_MAY_BE_SPACE = np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Encoding:
    """Encodes each text with the tokenizer at ``path`` and appends ``end_id``. Every executor must have the file.

    No other special tokens are added, and special-token strings in the input are treated as ordinary text.
    """

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids as little-endian unsigned 32-bit integers, and the bounds of each text."""
        ids, bounds = get_or_build_on_worker(_load_encoder, self.path).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id).astype(
            "<u4", copy=False
        ), bounds + np.arange(len(bounds))

    def greatest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())


class _Encoder:
    """Caches token ids per distinct word, which is several times faster than tokenizing full texts.

    The ids are identical for byte-level tokenizers, which never merge across words. Other tokenizers get full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._tokenizer = tokenizer
        self._parts: list[pa.Table] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = ragged.flat_bytes(texts)
        word_bounds = (
            _find_word_boundaries(data, bounds) if self._by_word else np.unique(bounds)
        )
        words = ragged.to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, bounds)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, tokenizing only cache misses."""
        cache = pa.concat_tables(self._parts or [_WORDS_SCHEMA.empty_table()])
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = cache["ids"].filter(word_indices.is_valid())
        positions = np.full(len(words), -1)
        positions[hits] = np.arange(len(hits))
        is_miss = positions < 0
        misses = words.filter(is_miss)
        positions[is_miss] = len(hits) + np.arange(len(misses))
        encoded = [
            self._tokenize(misses[i : i + _STRINGS_PER_CALL])
            for i in range(0, len(misses), _STRINGS_PER_CALL)
        ]
        self._remember(
            pa.table(
                [misses, pa.chunked_array(encoded, _IDS_TYPE)], schema=_WORDS_SCHEMA
            )
        )
        return (
            pa.chunked_array([*cached_ids.chunks, *encoded], _IDS_TYPE)
            .combine_chunks()
            .take(positions)
        )

    def _remember(self, entries: pa.Table) -> None:
        """Add ``entries`` to the cache, which is chunked so that an insert never copies the whole cache."""
        if self._parts and self._parts[-1].nbytes < _PART_BYTES:
            entries = pa.concat_tables([self._parts.pop(), entries])
        self._parts.append(entries.combine_chunks())
        # Evict the newest entries, since frequent words tend to be cached early.
        while sum(part.nbytes for part in self._parts) > _REMEMBERED_BYTES:
            del self._parts[len(self._parts) * 3 // 4 :]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level split pattern always starts a new match, regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    # Ignore the lookahead at the last byte of a text, since the next byte belongs to a different text.
    is_boundary[bounds - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_ALPHANUMERIC[data[before_punctuation]]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _load_encoder(path: str) -> _Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(Tokenizer.from_file(path))
