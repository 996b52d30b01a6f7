"""Pieces and scores of a SentencePiece model file, for use inside tasks."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import sentencepiece

#: SentencePiece's mark for a space, and so for the start of a word.
MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` by id, empty for control, unknown and byte pieces; ``bytes`` holds the ids of the 256 bytes."""

    name: str
    pieces: list[str]
    scores: list[float]
    bytes: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read the model file at ``path`` on the driver; it must have a piece for every byte."""
    with open(path, "rb") as f:
        data = f.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
    return Vocabulary(
        name=hashlib.sha256(data).hexdigest(),
        pieces=["" if s else model.id_to_piece(i) for i, s in zip(ids, special)],
        scores=[model.get_score(i) for i in ids],
        bytes=[model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
    )
