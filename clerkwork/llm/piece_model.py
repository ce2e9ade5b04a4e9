"""Load a SentencePiece model file into the piece table used to build the segmentation lattice.

Viterbi needs a cost for each piece. For a unigram model, the cost is derived from the score. A BPE model
has no additive scores, but the same search reproduces it exactly if the cost is the list of merges that
build the piece, each with its rank and position. Because BPE greedily applies the best available merge,
it picks the path through a word whose sorted merges are lexicographically smallest.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

SPACE_MARKER = "▁"
# A merge is packed into a long: 19 bits for rank, 11 for position, and 33 to order the merges it immediately triggers.
POSITION_SHIFT = 33
# A piece marker uses the bit layout of a merge with the maximum rank, and holds the piece's end, length and id.
PIECE_MARKER_BASE = (2**19 - 1) << 44
PIECE_MARKER_SIZE_SHIFT = 24

_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
# A normalizer spec with no character map, dummy prefix or whitespace collapsing. Appending it overrides the model's spec.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with the space marker replaced by a plain space.

    ``pieces`` holds each multi-character ``piece`` and its ``cost``, which includes its piece marker.
    ``characters`` maps single-character pieces to ids, and ``surfaces`` holds the decoded bytes for each id.
    ``joinable[a, b]`` is false if no piece or character contains byte ``a`` immediately followed by byte ``b``.
    ``normalizer`` is the serialized model if it normalizes text before tokenizing, and ``verbatim`` is the
    serialized model with normalization disabled.
    """

    is_bpe: bool
    pieces: pa.Table
    characters: dict[str, int]
    surfaces: pa.Array
    joinable: np.ndarray
    unknown_id: int
    first_byte_id: int | None
    adds_space: bool
    normalizer: bytes | None
    verbatim: bytes


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model."""
    model_proto = Path(path).read_bytes()
    sections = list(_iter_protobuf_fields(model_proto))
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(sections).get(number, b"")))
        for number in (2, 3)
    )
    if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model.")
    entries = [
        dict(_iter_protobuf_fields(entry)) for number, entry in sections if number == 1
    ]
    texts = [entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries]
    kinds = [entry.get(3, _NORMAL) for entry in entries]
    scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]

    normal_scores = {
        text: score
        for text, score, kind in zip(texts, scores, kinds)
        if kind == _NORMAL
    }
    user_defined = [text for text, kind in zip(texts, kinds) if kind == _USER_DEFINED]
    is_bpe = trainer_spec.get(3) == _BPE
    ids = {
        text: piece_id
        for piece_id, (text, kind) in enumerate(zip(texts, kinds))
        if kind in (_NORMAL, _USER_DEFINED)
    }
    markers = {
        text: PIECE_MARKER_BASE
        | len(text) << POSITION_SHIFT
        | len(text) << PIECE_MARKER_SIZE_SHIFT
        | ids[text]
        for text in ids
    }
    if is_bpe:
        costs = {
            text: [*merges, markers[text]]
            for text, merges in _bpe_costs(normal_scores, user_defined).items()
        }
    else:
        costs = {
            text: {"loss": loss, "mark": markers[text]}
            for text, loss in _unigram_costs(normal_scores, user_defined).items()
        }
    pieces = pa.table({"piece": list(costs), "cost": list(costs.values())})
    normalizes_text = normalizer_spec.get(2) or normalizer_spec.get(4, True)
    return PieceModel(
        is_bpe=is_bpe,
        pieces=pieces.filter([len(text) > 1 for text in costs]),
        characters={text: piece_id for text, piece_id in ids.items() if len(text) == 1},
        surfaces=pa.array(map(_surface_form, texts, kinds), pa.binary()),
        joinable=_build_joinable_mask(list(costs)),
        unknown_id=kinds.index(_UNKNOWN),
        first_byte_id=kinds.index(_BYTE) if _BYTE in kinds else None,
        adds_space=bool(normalizer_spec.get(3, True)),
        normalizer=model_proto if normalizes_text else None,
        verbatim=model_proto + _NO_NORMALIZATION,
    )


def _unigram_costs(
    scores: dict[str, float], user_defined: list[str]
) -> dict[str, float]:
    """Return each piece's cost: the summed log probability of its characters minus its own."""
    unknown_score, scores = min(
        scores.values(), default=0
    ) - _UNKNOWN_PENALTY, scores | dict.fromkeys(user_defined, 0.0)
    return {
        piece: sum(scores.get(char, unknown_score) for char in piece) - scores[piece]
        for piece in scores
    }


def _bpe_costs(
    scores: dict[str, float], user_defined: list[str]
) -> dict[str, list[int]]:
    """Return the merges for each piece that BPE can reach. User-defined pieces sort before all merges, longest first."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    merges_by_piece = {piece: list(_iter_bpe_merges(piece, ranks)) for piece in ranks}
    reachable = {
        piece: merges
        for piece, merges in merges_by_piece.items()
        if len(merges) == len(piece) - 1
    }
    return reachable | {
        piece: [(1 << POSITION_SHIFT) - len(piece)] for piece in user_defined
    }


def _iter_bpe_merges(piece: str, ranks: dict[str, int]) -> Iterator[int]:
    """Yield the merges that BPE applies to ``piece``, encoded as ascending integers.

    A merge may enable a higher-priority merge, which is then applied immediately. That merge is encoded
    to sort after the one that triggered it.
    """
    symbols, trigger, depth = list(piece), (0, 0), 0
    while True:
        positions = accumulate(map(len, symbols), initial=0)
        pairs = enumerate(zip(map("".join, pairwise(symbols)), positions))
        candidates = [
            (ranks[pair], position, index)
            for index, (pair, position) in pairs
            if pair in ranks
        ]
        if not candidates:
            return
        rank, position, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        trigger, depth = (
            ((rank, position), 0)
            if (rank, position) > trigger
            else (trigger, depth + 1)
        )
        yield (
            trigger[0] << 11 | trigger[1]
        ) << POSITION_SHIFT | depth << 26 | rank << 7 | 127 + position - trigger[1]


def _surface_form(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return {_CONTROL: "", _UNKNOWN: " ⁇ "}.get(kind, text).encode()


def _build_joinable_mask(pieces: list[str]) -> np.ndarray:
    # Byte 0xFF never occurs in UTF-8, so it is a safe delimiter.
    data = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
    joinable = np.zeros((256, 256), bool)
    joinable[data[:-1], data[1:]] = True
    joinable[:, 0x80:0xC0] = True
    return joinable


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
