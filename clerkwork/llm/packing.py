"""Harmonic bin packing of tokenized documents into training sequences (based on Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` has size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. This needs no search, sorting or coordination:
each task keeps one open sequence per class and packs its documents in a single streaming pass.

Packing whole documents could leave up to half of a sequence empty. A document that underfills its slot
is therefore split into a piece that exactly fills the next smaller slot and a remainder that is reclassified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.tokens import ID_TYPE, BatchTokenizer

SEQUENCE_TOKENS = 2048

_INTEGER_FIELDS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_TYPE = pa.struct(
    [*[(name, pa.int64()) for name in _INTEGER_FIELDS], ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 2_000


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "_Piece":
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return _Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


def pack_harmonic(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_slack: float = 0.04,
    tokenizer: BatchTokenizer | None = None,
) -> DataFrame:
    """Split documents (``doc_id``, ``ids`` as returned by ``tokenize``) into pieces and assign each to a sequence.

    If ``tokenizer`` is given, documents have a ``text`` column instead, which is tokenized in the packing worker.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length`` and ``ids``, the
    document's ``doc_tokens``, the ``sequence_id``, its ``offset`` in the sequence, and the sequence's ``size_class``.
    ``max_slack`` is the largest fraction of a slot a piece may leave empty; at 1, only documents longer than a
    sequence are split to fit a class. Sequences still open at the end of a task are concatenated into
    class 0 sequences, so each task leaves at most one sequence unfilled.

    There is no shuffle, and failed tasks can simply be retried. Sequence ids are unique but not
    consecutive. Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty
    ``ids`` produce no pieces, and other columns are ignored.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        batches = chain([first_batch], batches)
        documents = _iter_documents(tokenizer(batches) if tokenizer else batches)
        pieces = (
            piece
            for document in documents
            for piece in _split_document(document, capacity, max_slack)
        )
        rows = _rows(
            _pack_sequences(pieces, capacity), first_batch["first_sequence"][0].as_py()
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _PIECE_TYPE))

    schema = ", ".join(f"{name} long" for name in _INTEGER_FIELDS) + ", ids binary"
    # The partition id, unlike the task id, stays unique if the result is coalesced.
    first_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 33).alias(
        "first_sequence"
    )
    return docs.select(
        "doc_id", "text" if tokenizer else "ids", first_sequence_id
    ).mapInArrow(pack_partition, schema)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate stored pieces into one row per ``sequence_id``, with its ``ids`` and the pieces' start ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        capacity * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def _iter_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids = ids.as_py() or b""
            yield _Piece(
                doc_id,
                0,
                len(ids) // ID_TYPE.itemsize,
                len(ids) // ID_TYPE.itemsize,
                ids,
            )


def _split_document(
    document: _Piece, capacity: int, max_slack: float
) -> Iterator[_Piece]:
    offset = 0
    while offset < document.length:
        length = min(document.length - offset, capacity)
        size_class = capacity // length
        if length < (1 - max_slack) * (capacity // size_class):
            length = capacity // (size_class + 1)
        yield document.part(offset, length)
        offset += length


def _pack_sequences(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield the size class and pieces of each completed sequence."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    sequence, remaining = [], capacity
    for piece in (
        piece for open_sequence in open_sequences.values() for piece in open_sequence
    ):
        if piece.length >= remaining:
            yield 0, [*sequence, piece.part(0, remaining)]
            piece, sequence, remaining = (
                piece.part(remaining, piece.length - remaining),
                [],
                capacity,
            )
        if piece.length:
            sequence.append(piece)
            remaining -= piece.length
    if sequence:
        yield 0, sequence


def _rows(
    sequences: Iterable[tuple[int, list[_Piece]]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in zip(count(first_id), sequences):
        offset = 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            yield doc_id, start, length, doc_tokens, sequence_id, offset, size_class, ids
            offset += length
