"""Parse a SentencePiece model file, which is a single protobuf message."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import TypedDict

# Piece type and model type enum values from the SentencePiece schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
_UNIGRAM, _BPE = 1, 2

# Protobuf field numbers for each message type.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "model_type",
    24: "space_as_suffix",
    35: "byte_fallback",
    44: "unknown_surface",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "adds_space",
    4: "trims_spaces",
    5: "escapes_spaces",
}


class PieceModel(TypedDict):
    """Model data in built-in types, so executors can load the broadcast without this package."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_space: bool
    trims_spaces: bool


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_proto_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            value = _read_varint(stream)
        else:
            value = stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
        if field_number in field_names:
            yield field_names[field_number], value


def read_model(path: str) -> PieceModel:
    """Read a BPE model, raising `ValueError` if it uses features that cannot be applied exactly."""
    fields = list(_iter_proto_fields(Path(path).read_bytes(), _MODEL_FIELDS))
    pieces = [
        dict(_iter_proto_fields(value, _PIECE_FIELDS))
        for name, value in fields
        if name == "piece"
    ]

    def parse_spec(section: str, field_names: dict[int, str]) -> dict:
        return dict(
            _iter_proto_fields(
                b"".join(value for name, value in fields if name == section),
                field_names,
            )
        )

    trainer = parse_spec("trainer", _TRAINER_FIELDS)
    normalizer = parse_spec("normalizer", _NORMALIZER_FIELDS)
    kinds = [piece.get("kind", NORMAL) for piece in pieces]
    texts = [piece["text"].decode() for piece in pieces]
    normal = {text for text, kind in zip(texts, kinds) if kind == NORMAL}
    reserved = {text for text, kind in zip(texts, kinds) if kind == USER_DEFINED}
    unsupported = {
        "is not a byte-pair model": trainer.get("model_type", _UNIGRAM) != _BPE,
        "has unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE},
        "merges characters that are no pieces": set("".join(normal))
        - normal
        - reserved,
        "marks the ends of words": trainer.get("space_as_suffix"),
        "leaves spaces unmarked": not normalizer.get("escapes_spaces", True),
        "rewrites decoded text": parse_spec("denormalizer", _NORMALIZER_FIELDS).get(
            "character_map"
        ),
    }
    if errors := [error for error, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} {' and '.join(errors)}")
    return PieceModel(
        texts=texts,
        scores=[
            struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
        ],
        kinds=kinds,
        byte_fallback=bool(trainer.get("byte_fallback")),
        unknown_surface=trainer.get(
            "unknown_surface", " \N{DOUBLE QUESTION MARK} ".encode()
        ),
        character_map=normalizer.get("character_map", b""),
        adds_space=bool(normalizer.get("adds_space", True)),
        trims_spaces=bool(normalizer.get("trims_spaces", True)),
    )
