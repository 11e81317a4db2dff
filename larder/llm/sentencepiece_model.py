"""Build a SentencePiece BPE model directly from a ranked byte-level vocabulary.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first.
This is equivalent to byte-level BPE when each byte maps to one character, each piece's score is
its negated rank, and normalization is disabled. No training is needed.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from pathlib import Path

from larder.errors import ConfigError

# Byte b maps to code point U+0100 + b. None of these has a special meaning in SentencePiece.
ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "vocab_size": 4,
    "unk_id": 40,
    "bos_id": 41,
    "eos_id": 42,
}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL, _UNKNOWN_PIECE = 2, 2

# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_TOKENS = 2**24


def to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", ALPHABET)[0]


def from_piece(piece: str) -> bytes:
    """Convert a piece back to bytes by taking the low byte of each code point."""
    return piece.encode("utf-16-le")[::2]


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a `.tiktoken` file's tokens in rank order. Each line has a Base64 token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ConfigError(
            f"the ranks in {path} must count from 0 without gaps or repeats"
        )
    return [token for _, token in ranked]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a model that uses ranks as token IDs. The required `<unk>` piece comes last."""
    unique_tokens = set(tokens)
    if not len(unique_tokens) == len(tokens) <= _MAX_TOKENS:
        raise ConfigError(
            f"a vocabulary needs distinct tokens, and at most {_MAX_TOKENS}"
        )
    if not all(bytes([byte]) in unique_tokens for byte in range(256)):
        raise ConfigError("a byte-level vocabulary must hold each of the 256 bytes")
    # Pieces cannot be empty, so an empty token gets a placeholder that never occurs in mapped text.
    pieces = [
        _encode_message(
            _PIECE_FIELDS,
            piece=to_piece(token).encode() or b"<empty>",
            score=-float(rank),
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE))
    vocab_options = {
        "vocab_size": len(pieces),
        "unk_id": len(tokens),
        "bos_id": -1,
        "eos_id": -1,
    }
    trainer = _encode_message(_TRAINER_FIELDS, model_type=_BPE_MODEL, **vocab_options)
    whitespace_options = {
        "add_dummy_prefix": 0,
        "remove_extra_whitespaces": 0,
        "escape_whitespaces": 0,
    }
    normalizer = _encode_message(
        _NORMALIZER_FIELDS, name=b"identity", **whitespace_options
    )
    specs = _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )
    return (
        b"".join(_encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces)
        + specs
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: bytes | float | int
) -> bytes:
    encoded = b""
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            encoded += _encode_varint(tag | 2) + _encode_varint(len(value)) + value
        elif isinstance(value, float):
            encoded += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(tag) + _encode_varint(value % 2**64)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
