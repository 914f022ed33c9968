"""Read the vocabulary from a SentencePiece BPE model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

# The character that represents a space in a piece.
SPACE_MARK = "\u2581"

# Protobuf field numbers, one line each for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Vocabulary:
    """The decoded bytes, score and type of each piece id, and whether a space is prepended to every text."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[PieceType]
    leading_space: bool

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback and no text normalization. Raise ValueError for unsupported models."""
        model = list(_iter_protobuf_fields(Path(path).read_bytes()))
        specs = (
            dict(model).get(field_number, b"")
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(spec)) for spec in specs
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in model
            if field_number == _PIECES
        ]
        piece_types = [
            PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces
        ]
        unsupported_settings = {
            "doesn't merge": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "doesn't begin words with a mark": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARK_SPACES, True),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if errors := [
            reason for reason, applies in unsupported_settings.items() if applies
        ]:
            raise ValueError(f"the model {path} {' and '.join(errors)}")

        def decode_piece(text: bytes, piece_type: PieceType) -> bytes:
            match piece_type:
                case PieceType.NORMAL:
                    return text.replace(SPACE_MARK.encode(), b" ")
                case PieceType.BYTE:
                    return bytes([int(text.strip(b"<>"), 16)])
                case PieceType.UNKNOWN:
                    return trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
            return b""

        return cls(
            [
                decode_piece(piece[_TEXT], piece_type)
                for piece, piece_type in zip(pieces, piece_types)
            ],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            piece_types,
            bool(normalizer.get(_LEADING_SPACE, True)),
        )

    def ids_of(self, piece_type: PieceType) -> list[int]:
        return [
            piece_id for piece_id, kind in enumerate(self.kinds) if kind is piece_type
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        value = shift = 0
        while (byte := ord(stream.read(1))) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
