"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

SPACE_MARK = "▁"

# Enum values and field numbers from the public SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. Token ids index into ``pieces``, ``scores`` and ``kinds``.

    Attributes:
        algorithm: ``BPE``, where scores are merge priorities, or ``UNIGRAM``, where they are
            log-probabilities.
        dummy_prefix: Whether to prepend a space to each text.
        squeeze_spaces: Whether to collapse repeated spaces and strip leading and trailing ones.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    algorithm: int = BPE
    dummy_prefix: bool = True
    squeeze_spaces: bool = False

    def __post_init__(self) -> None:
        normal_pieces = [
            piece for piece, kind in zip(self.pieces, self.kinds) if kind == NORMAL
        ]
        alphabet = {piece for piece in normal_pieces if len(piece) == 1}
        checks = {
            "the BPE or unigram algorithm": self.algorithm in (BPE, UNIGRAM),
            "an unknown piece": UNKNOWN in self.kinds,
            "no user-defined pieces": set(self.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a piece for each character in use": alphabet
            >= {SPACE_MARK, *"".join(normal_pieces)},
            "no piece across words": all(
                SPACE_MARK not in piece.lstrip(SPACE_MARK) for piece in normal_pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in checks.items() if not is_met
        ]:
            raise ValueError(f"The model must have {' and '.join(unmet)}.")

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a ``.model`` file on the submitting machine. Executors do not need the file."""
        model = _parse_protobuf_fields(Path(path).read_bytes())
        trainer, normaliser = (
            _parse_protobuf_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER)
        )
        marks_word_starts = all(normaliser[_MARK_SPACES]) and not any(
            trainer[_MARK_AS_SUFFIX]
        )
        if any(normaliser[_CHARACTER_MAP]) or not marks_word_starts:
            raise ValueError(
                "The model must leave characters as they are and mark word starts."
            )
        pieces = [_parse_protobuf_fields(piece) for piece in model[_PIECES]]
        return cls(
            [piece[_PIECE_TEXT][-1].decode() for piece in pieces],
            [
                struct.unpack("<f", _last(piece[_PIECE_SCORE], bytes(4)))[0]
                for piece in pieces
            ],
            [_last(piece[_PIECE_KIND], NORMAL) for piece in pieces],
            _last(trainer[_MODEL_KIND], UNIGRAM),
            bool(_last(normaliser[_DUMMY_PREFIX], True)),
            bool(_last(normaliser[_SQUEEZE_SPACES], True)),
        )


def _last(values: list, default):
    return values[-1] if values else default


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
