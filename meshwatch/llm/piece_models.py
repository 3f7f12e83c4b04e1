"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer and normalizer messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by id, and its encoding settings. Space markers become plain spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    merges_pairs: bool
    byte_fallback: bool
    dummy_prefix: bool
    maps_characters: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting models with user-defined or unused pieces."""
        model = _fields(content)
        pieces = [_parse_settings(piece) for piece in model[_PIECES]]
        trainer, normalizer = (
            _parse_settings(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        piece_types = [
            PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_unsupported_pieces = (
            PieceType.USER_DEFINED in piece_types or PieceType.UNUSED in piece_types
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or has_unsupported_pieces
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and ordinary pieces are supported"
            )
        return cls(
            pieces=[piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            merges_pairs=model_type == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )


def _parse_settings(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields
