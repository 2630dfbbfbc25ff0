"""Load a SentencePiece BPE vocabulary into lookup tables for vectorized encoding and decoding."""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from wavefold.llm.arrays import lengths_to_offsets

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

# Sentinel for control pieces, which terminate a byte sequence but emit no text. It never occurs in valid UTF-8.
CONTROL_BYTE = 0xFF


class PieceModel:
    """A BPE model with byte fallback and no normalization other than prepending a space.

    Other model types are rejected to avoid producing encodings that differ from the sentencepiece library's.
    """

    def __init__(self, model_file: bytes) -> None:
        fields = list(_fields(model_file))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        specs = [
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        ]
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == _NORMAL
        }
        _validate_model_support(*specs, piece_types, vocab)

        self.none = len(pieces)
        """Sentinel id for an out-of-vocabulary character or a pair that cannot be merged."""
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], self.none)
        """Lower ranks merge first. Pieces with equal scores have equal ranks."""
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.character_ids = np.full(sys.maxunicode + 1, self.none, np.int32)
        characters = [text for text in vocab if len(text) == 1]
        self.character_ids[[ord(text) for text in characters]] = [
            vocab[text] for text in characters
        ]

        self.merges = {
            (vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self.merges], dtype=np.int64
        )
        self._results = np.array([*self.merges.values(), self.none], np.int32)
        char_bigrams = {
            vocab[left] << 32 | vocab[right]
            for text in vocab
            for left, right in pairwise(text)
        }
        self._neighbours = pd.Index(list(char_bigrams), dtype=np.int64)

        unknown_surface = specs[0].get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _surface_bytes(text, piece_type, unknown_surface)
            for text, piece_type in zip(texts, piece_types, strict=True)
        ]
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_offsets = lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        )
        self.is_control = np.array(piece_types) == _CONTROL
        self.opens_word = (np.array(piece_types) == _NORMAL) & np.array(
            [text.startswith(" ") for text in texts]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of symbols, or ``none`` if the pair cannot be merged."""
        return self._results[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any vocabulary piece."""
        return self._neighbours.get_indexer(left.astype(np.int64) << 32 | right) >= 0


def _surface_bytes(text: str, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        byte = int(text[1:-1], 16)
        return "�".encode() if byte == CONTROL_BYTE else bytes([byte])
    return {
        _NORMAL: text.encode(),
        _UNKNOWN: unknown_surface,
        _CONTROL: bytes([CONTROL_BYTE]),
    }[piece_type]


def _validate_model_support(
    trainer: dict,
    normalizer: dict,
    denormalizer: dict,
    piece_types: list[int],
    vocab: dict[str, int],
) -> None:
    requirements = {
        "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "not normalize characters": not (
            normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
        ),
        "keep every space": not normalizer.get(_SQUEEZE_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "put a space before the text": normalizer.get(_ADD_PREFIX, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "have no user-defined or unused pieces": set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "have no pieces that span words": not any(
            re.search("[^ ] ", text) for text in vocab
        ),
        "have a piece for each character of its pieces": set("".join(vocab))
        <= vocab.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}.")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` from a protobuf message, with varints as ints and other values as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
