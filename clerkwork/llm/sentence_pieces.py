"""SentencePiece encoding and decoding of whole corpora.

Texts are split into *words* at every boundary that no piece can span, and each distinct word in the
corpus is segmented once with the lattice (``piece_lattice.py``). The resulting lexicon grows with the
corpus, so only the most frequent words are broadcast, up to a size limit. If any words remain, documents
are hash-partitioned (``lane`` is the partition id), and each partition receives the rare words it uses.

A word's lattice is stored in one row and takes quadratic time to reduce. Words longer than ``MAX_WORD_CHARS``,
such as gene sequences, therefore skip the word shuffle: each task encodes them whole with the SentencePiece library.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from clerkwork.llm.arrays import (
    binary_array,
    split_batches_by_size,
    concat_lists,
    flatten_to_bytes,
    lookup_vocabulary_indices,
)
from clerkwork.llm.corpus import pack_row
from clerkwork.llm.piece_lattice import segment_words
from clerkwork.llm.piece_model import SPACE_MARKER, PieceModel
from clerkwork.llm.staging import shuffles_released
from clerkwork.operators.skew import get_shuffle_parallelism
from clerkwork.sources.workspace import release_staged, stage, stage_measured

MAX_WORD_CHARS = 256
MAX_BROADCAST_BYTES = 32 << 20

_BATCH_BYTES = 10 << 20
_PARTITION_BYTES = 16 << 20
_PAIRS_IN_CACHE = 1 << 15
_WORD_BYTES_PER_TASK = 1 << 18
_LEXICON_SCHEMA = pa.schema([("word", pa.binary()), ("ids", pa.list_(pa.int32()))])

Batches = Iterator[pa.RecordBatch]


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Encode each full ``text`` into ``ids``. With ``verify``, also add ``round_trip``: whether they decode to the text.

    The ids match the SentencePiece library's output for words of any length. Without byte fallback,
    each run of unknown characters becomes a single unknown piece.

    Null and empty texts produce an empty array. Each input row produces exactly one output row, including
    duplicates and rows with a null ``doc_id``. The added columns overwrite existing columns of the same name.
    """
    added_fields = StructType.fromDDL(
        "ids array<int>" + ", round_trip boolean" * verify
    )
    docs = docs.drop(*added_fields.names)
    split = _WordSplitter(model)
    lexicon, text_bytes = _build_lexicon(docs, model, split)
    min_frequency, fits_in_broadcast = _broadcast_frequency_threshold(
        lexicon, max_broadcast_bytes
    )
    entries = lexicon.withColumn("word", F.col("word").cast("binary"))
    is_common = F.col("frequency") >= min_frequency
    common_words = entries.filter(is_common).select(*_LEXICON_SCHEMA.names).toArrow()
    common = docs.sparkSession.sparkContext.broadcast(
        _serialize_arrow(common_words.cast(_LEXICON_SCHEMA).combine_chunks())
    )
    add_ids = partial(
        _append_token_ids,
        encode=_Encoder(model, split),
        decode=_Decoder(model) if verify else None,
    )
    output_schema = StructType([*docs.schema, *added_fields])
    if fits_in_broadcast:
        packed_rows = docs.select(pack_row())
        return packed_rows.mapInArrow(
            lambda batches: add_ids(
                map(_unpack_row_batch, batches), _deserialize_arrow(common.value)
            ),
            output_schema,
        )

    num_partitions = max(
        ceil(text_bytes / _PARTITION_BYTES), get_shuffle_parallelism(docs.sparkSession)
    )
    partition_id = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions))
        .cast("int")
        .alias("lane")
    )
    rare_words = docs.select(partition_id, "text").mapInArrow(
        partial(_extract_rare_words, split, common), "lane int, word binary"
    )
    rare_entries = (
        rare_words.join(entries.filter(~is_common), "word")
        .drop("frequency")
        .repartitionById(num_partitions, "lane")
    )
    with shuffles_released(docs.sparkSession):
        lexicon_chunks = stage(
            rare_entries.mapInArrow(_compress_word_batches, "lane int, words binary")
        )
    release_staged(lexicon)
    partitioned = lexicon_chunks.unionByName(
        docs.select(partition_id, pack_row()), allowMissingColumns=True
    ).repartitionById(num_partitions, "lane")
    return partitioned.sortWithinPartitions(F.isnull("words")).mapInArrow(
        partial(_encode_partition, add_ids, common), output_schema
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control pieces decode to an empty string, null or out-of-range ids to the unknown piece, and invalid UTF-8 to U+FFFD.
    Decoding inverts encoding up to the model's normalization, which always converts a literal '▁' to a space.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decode(ids)


class _Decoder:
    """Decodes a batch of token id lists into texts."""

    def __init__(self, model: PieceModel):
        self.surfaces = model.surfaces
        self.unknown_id = model.unknown_id
        self.added = " " if model.adds_space else ""

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.fill_null(self.unknown_id).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, pieces), b"")
        texts = [
            data.decode(errors="replace").removeprefix(self.added)
            for data in joined.to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


class _WordSplitter:
    """Splits a batch of texts into dictionary-encoded words, returning (distinct words, word indices, text offsets)."""

    def __init__(self, model: PieceModel):
        self.apart = ~model.joinable.T.ravel()
        self.added = " " if model.adds_space else ""
        self.normalizer = model.normalizer

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(
            self._normalized(texts.cast(pa.string()).fill_null(""))
        )
        is_word_start = np.ones(len(data) + 1, bool)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        for start in range(0, len(byte_pairs), _PAIRS_IN_CACHE):
            chunk = slice(start, start + _PAIRS_IN_CACHE)
            is_word_start[1:-1][chunk] = self.apart.take(byte_pairs[chunk])
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            processor = SentencePieceProcessor(model_proto=self.normalizer)
            texts = pa.array(processor.normalize(texts.to_pylist()), pa.string())
        else:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", self.added), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")


class _Encoder:
    """Encodes a batch of texts by concatenating the token ids of their words."""

    def __init__(self, model: PieceModel, split: _WordSplitter):
        self.split, self.verbatim = split, model.verbatim
        self.unknown_id = model.unknown_id if model.first_byte_id is None else None

    def __call__(self, texts: pa.Array, lexicon: pa.Table) -> pa.ListArray:
        words, word_indices, text_offsets = self.split(texts)
        lexicon_indices = lookup_vocabulary_indices(lexicon["word"], words)
        word_ids = lexicon["ids"]
        if (is_long := _exceeds_max_word_length(words)).any():
            processor = SentencePieceProcessor(model_proto=self.verbatim)
            long_word_ids = processor.encode(
                words.filter(is_long).view(pa.string()).to_pylist(), num_threads=1
            )
            lexicon_indices[is_long] = len(word_ids) + np.arange(len(long_word_ids))
            word_ids = pa.chunked_array(
                [*word_ids.chunks, pa.array(long_word_ids, word_ids.type)]
            )
        id_lists = concat_lists(
            word_ids.take(lexicon_indices).combine_chunks().take(word_indices),
            text_offsets,
        )
        return (
            id_lists if self.unknown_id is None else self._unknown_runs_joined(id_lists)
        )

    def _unknown_runs_joined(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            np.cumsum(keep_mask)[offsets] - 1, ids[keep_mask[:-1]]
        )


def _exceeds_max_word_length(words: pa.Array) -> np.ndarray:
    return pc.utf8_length(words.view(pa.string())).to_numpy() > MAX_WORD_CHARS


def _build_lexicon(
    docs: DataFrame, model: PieceModel, split: _WordSplitter
) -> tuple[DataFrame, int]:
    """Return the lexicon (``word``, ``ids``, log ``frequency``) of words up to ``MAX_WORD_CHARS``, and total text bytes."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            words, word_indices, _ = split(batch["text"])
            counts = np.bincount(word_indices)
            is_long = _exceeds_max_word_length(words)
            # Count a long word as one space per byte, so the total text size stays correct.
            counts[is_long] *= pc.binary_length(words.filter(is_long)).to_numpy()
            yield pa.record_batch(
                {
                    "word": pc.if_else(is_long, " ", words.view(pa.string())),
                    "uses": counts,
                }
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, uses long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    word_size = F.octet_length("word")
    with shuffles_released(docs.sparkSession):
        words, metrics = stage_measured(
            word_counts,
            word_bytes=F.sum(word_size),
            text_bytes=F.sum(word_size * F.col("uses")),
        )
        # Each word expands to dozens of lattice edges, so use much smaller partitions than Spark would choose.
        num_partitions = max(
            ceil((metrics["word_bytes"] or 0) / _WORD_BYTES_PER_TASK),
            get_shuffle_parallelism(docs.sparkSession),
        )
        partitioned_words = words.selectExpr(
            "word", "int(4 * log2(uses)) as frequency"
        ).repartition(num_partitions, "word")
        lexicon = stage(segment_words(partitioned_words, model))
    release_staged(words)
    return lexicon, metrics["text_bytes"] or 0


def _broadcast_frequency_threshold(
    lexicon: DataFrame, max_bytes: int
) -> tuple[float, bool]:
    """Return the lowest ``frequency`` that fits in the broadcast, and whether all words fit. Collects at most 256 rows."""
    sizes = lexicon.groupBy("frequency").agg(
        F.expr("sum(octet_length(word) + 4 * size(ids) + 8)")
    )
    size_by_frequency = dict(sorted(sizes.collect(), reverse=True))
    cumulative_sizes = zip(size_by_frequency, accumulate(size_by_frequency.values()))
    broadcast_frequencies = [
        frequency for frequency, size in cumulative_sizes if size <= max_bytes
    ]
    return min(broadcast_frequencies, default=inf), len(broadcast_frequencies) == len(
        size_by_frequency
    )


def _extract_rare_words(
    split: _WordSplitter, common: Broadcast, batches: Batches
) -> Batches:
    common_words = _deserialize_arrow(common.value)["word"]
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        words, word_indices, text_offsets = split(batch["text"])
        is_rare = (
            (lookup_vocabulary_indices(common_words, words) < 0)
            & ~_exceeds_max_word_length(words)
        )[word_indices]
        partition_ids = np.repeat(batch["lane"].to_numpy(), np.diff(text_offsets))[
            is_rare
        ].astype(np.int64)
        partition_ids, rare_indices = np.divmod(
            pc.unique(partition_ids << 32 | word_indices[is_rare]).to_numpy(), 1 << 32
        )
        yield pa.record_batch(
            {"lane": partition_ids.astype(np.int32), "word": words.take(rare_indices)}
        )


def _compress_word_batches(batches: Batches) -> Batches:
    """Serialize each batch of a partition's lexicon entries into a single compressed value."""
    for batch in batches:
        words = pa.table(batch.select(_LEXICON_SCHEMA.names)).cast(_LEXICON_SCHEMA)
        yield pa.record_batch(
            {"lane": batch["lane"][:1], "words": [_serialize_arrow(words)]}
        )


def _encode_partition(
    add_ids: Callable, common: Broadcast, batches: Batches
) -> Batches:
    """Add the rare words, which sort first in the partition, to the lexicon, then encode the texts batch by batch."""
    lexicon = _deserialize_arrow(common.value)
    for batch in batches:
        if lexicon_chunks := [
            _deserialize_arrow(words.as_buffer())
            for words in batch["words"].drop_null()
        ]:
            lexicon = pa.concat_tables([lexicon, *lexicon_chunks]).combine_chunks()
        yield from add_ids(
            [_unpack_row_batch(batch.slice(len(lexicon_chunks)))], lexicon
        )


def _append_token_ids(
    batches: Batches, lexicon: pa.Table, encode: _Encoder, decode: _Decoder | None
) -> Batches:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        batch = batch.append_column("ids", encode(batch["text"], lexicon))
        if decode:
            batch = batch.append_column(
                "round_trip",
                pc.equal(decode(batch["ids"]), batch["text"].fill_null("")),
            )
        yield batch
        pa.default_memory_pool().release_unused()


def _serialize_arrow(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow(compressed: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(compressed).read_all()


def _unpack_row_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch["row"])
