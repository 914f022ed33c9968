"""Encode texts to SentencePiece ids and decode them, with results identical to the sentencepiece library.

Both directions are row-wise maps with no shuffle. A BPE merge cannot span two characters that are never adjacent in a
piece, so each batch of texts is split at those boundaries, and only its distinct fragments are tokenized by
:mod:`lakemirror.llm.backtracking`. The model file at ``model_path`` must be available on every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from pyspark.sql.types import StructType

from lakemirror.llm import ragged
from lakemirror.llm.backtracking import BacktrackingTokenizer
from lakemirror.llm.batches import (
    Batches,
    get_or_build_on_worker,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.piece_model import SPACE_MARK, PieceType, Vocabulary

_IDS_SCHEMA = "ids array<int>"
_REMEMBERED_BYTES = 32 << 20
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text and return ``doc_id`` and ``ids``, without BOS or EOS ids.

    A null or empty text gives no ids. Duplicate rows and null doc_ids are preserved, other columns are ignored, and
    empty input gives empty output. Time and memory are linear in text length, at about 30 bytes per input byte.
    """
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda texts: [_get_codec(model_path).encode(texts)],
        _IDS_SCHEMA,
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null and empty lists give an empty text. Null entries and control ids produce no output, each invalid UTF-8 byte
    becomes U+FFFD, and an out-of-vocabulary id raises an error. Rows are handled as in :func:`encode_documents`.
    """
    rows = encoded.select(
        "doc_id",
        array_compact(coalesce("ids", array())).cast("array<int>").alias("ids"),
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        return (
            [batch["doc_id"], _get_codec(model_path).decode(batch["ids"])]
            for batch in batches
        )

    return map_batches(
        rows, decode_batches, StructType([rows.schema["doc_id"]]).add("text", "string")
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Like :func:`encode_documents`, but add the ``decoded`` text in the same pass. Only U+2581 changes, to a space."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _get_codec(model_path).encode(texts)
        return [ids, _get_codec(model_path).decode(ids)]

    return map_texts(
        docs.select("doc_id", sanitize_text()),
        encode_and_decode,
        f"{_IDS_SCHEMA}, decoded string",
    )


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays without nulls."""

    def __init__(self, model_path: str):
        vocabulary = Vocabulary.read(model_path)
        pieces = {
            piece_id: vocabulary.surfaces[piece_id].decode()
            for piece_id in vocabulary.ids_of(PieceType.NORMAL)
        }
        self._search = BacktrackingTokenizer(pieces, vocabulary.scores)
        self._prefix = " " * vocabulary.leading_space
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._byte_ids = np.array(
            sorted(
                vocabulary.ids_of(PieceType.BYTE), key=vocabulary.surfaces.__getitem__
            ),
            np.int32,
        )
        self._has_prefix = np.zeros(len(self._surfaces), bool)
        self._has_prefix[
            [piece_id for piece_id, text in pieces.items() if text[0] == self._prefix]
        ] = True

        self._may_join = np.zeros((256, 256), bool)
        data, bounds = ragged.flat_bytes(self._surfaces.take(list(pieces)))
        inner_positions = np.flatnonzero(ragged.places(bounds))
        self._may_join[data[inner_positions - 1], data[inner_positions]] = True
        # Never split before a UTF-8 continuation byte.
        self._may_join[:, 0x80:0xC0] = True

        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to a list of ids."""
        data, bounds = ragged.flat_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_prefixed = (np.diff(bounds) > 0) & bool(self._prefix)
        data = np.insert(data, bounds[:-1][is_prefixed], ord(" "))
        bounds = bounds + ragged.lengths_to_bounds(is_prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        fragments = ragged.to_binary_array(data, fragment_bounds).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return ragged.to_list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(fragment_bounds, bounds)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().to_numpy()
        data, piece_bounds = ragged.flat_bytes(self._surfaces.take(flat_ids))
        data = _break_utf8_at_controls(data, piece_bounds)
        bounds = piece_bounds[ragged.lengths_to_bounds(ids.value_lengths().to_numpy())]
        is_prefixed = np.diff(bounds) > 0
        first_nonempty = (
            np.searchsorted(piece_bounds, bounds[:-1][is_prefixed], side="right") - 1
        )
        is_prefixed[is_prefixed] = self._has_prefix[flat_ids[first_nonempty]]
        text_bytes = ragged.to_binary_array(
            np.delete(data, bounds[:-1][is_prefixed]),
            bounds - ragged.lengths_to_bounds(is_prefixed),
        )
        try:
            return text_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array(
                [_UNDECODABLE_BYTE.sub("\ufffd", text) for text in texts],
                pa.large_string(),
            )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Encode distinct fragments through a bounded cache. Frequent ones appear early, so nothing is evicted."""
        cache_indices = (
            pc.index_in(fragments, self._fragments).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        uncached = fragments.filter(is_miss)
        cache_indices[is_miss] = len(self._ids) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._ids, self._encode_fragments(uncached)])
        if ids.nbytes + self._fragments.nbytes + uncached.nbytes <= _REMEMBERED_BYTES:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Tokenize all fragments as one text, terminating each with ``SPACE_MARK``, which no fragment or piece contains."""
        text = SPACE_MARK.join([*fragments.cast(pa.large_string()).to_pylist(), ""])
        pieces = self._search.cut(text)
        is_oov = pieces == self._search.no_piece
        oov_positions = ragged.lengths_to_bounds(self._search.lengths[pieces])[:-1][
            is_oov
        ]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")[oov_positions]
        is_terminator = code_points == ord(SPACE_MARK)
        fallback_bytes = np.frombuffer(
            code_points[~is_terminator].tobytes().decode("utf-32-le").encode(), np.uint8
        )

        n_ids = np.ones(len(pieces), np.int32)
        n_ids[is_oov] = np.where(
            is_terminator,
            0,
            np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right"),
        )
        ids = np.repeat(pieces, n_ids)
        ids[ids == self._search.no_piece] = self._byte_ids[fallback_bytes]
        return ragged.to_list_array(
            ids, np.append(0, np.cumsum(n_ids)[is_oov][is_terminator])
        )


def _break_utf8_at_controls(data: np.ndarray, piece_bounds: np.ndarray) -> np.ndarray:
    """Invalidate any UTF-8 continuation byte right after a control id, which emits nothing but ends the character."""
    after_control = piece_bounds[1:][piece_bounds[1:] == piece_bounds[:-1]]
    after_control = after_control[after_control < len(data)]
    if len(continuation_positions := after_control[data[after_control] & 0xC0 == 0x80]):
        data = data.copy()
        data[continuation_positions] = 0xFF
    return data


def _get_codec(model_path: str) -> PieceCodec:
    return get_or_build_on_worker(PieceCodec, model_path)
