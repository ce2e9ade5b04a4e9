"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from clerkwork.llm.arrays import (
    binary_array,
    split_batches_by_size,
    concat_lists,
    lookup_vocabulary_indices,
)

BatchTokenizer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 8 << 20
_TEXTS_PER_CALL = 256
_WORD_CACHE_BYTES = 64 << 20
_SEPARATOR = "\x01"
# A plain word contains only these letters, in either case, and at most one trailing punctuation mark.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœабвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_TRAILING_PUNCTUATION = ".,!?;:"
_PLAIN_WORD = f"^[{_PLAIN_LETTERS}{_PLAIN_LETTERS.upper()}]+[{_TRAILING_PUNCTUATION}]?$"
_STEM = f"^[{_PLAIN_LETTERS}]+$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, word_by_word: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: the full text's tokens followed by ``end_id``, as little-endian uint32.

    Null text is treated as empty. ``word_by_word`` encodes each distinct word only once per worker, which
    is several times faster. It produces the same ids if the tokenizer splits on whitespace and discards it.
    """
    encode = make_batch_tokenizer(
        docs.sparkSession, tokenizer_path, end_id, word_by_word
    )
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int, word_by_word: bool = False
) -> BatchTokenizer:
    """Build the function that ``tokenize`` applies to a task's Arrow batches, so other steps can call it directly."""
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            id_lists = (encoder.by_word if word_by_word else encoder.whole)(
                batch["text"].fill_null("")
            )
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            packed = binary_array(
                ids, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "ids": packed}
            )
            pa.default_memory_pool().release_unused()

    return encode


class _StemEncoder:
    """Encodes lowercase plain words with a tokenizer's model, bypassing its expensive normaliser and split pattern."""

    def __init__(self, tokenizer: Tokenizer, end_of_word_suffix: str):
        self.tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
        )
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(end_of_word_suffix)
            ]
        ] = True

    @classmethod
    def fitting(cls, tokenizer: Tokenizer) -> "_StemEncoder | None":
        """Return an encoder for ``tokenizer``, or None if it is incompatible.

        The tokenizer must mark word ends, lowercase every plain letter and split off trailing punctuation.
        """
        end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = [
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not end_of_word_suffix or not all(
            token.strip(_PLAIN_LETTERS + _TRAILING_PUNCTUATION)
            for token in added_tokens
        ):
            return None
        encoder = cls(tokenizer, end_of_word_suffix)
        probes = [
            (stem, punct)
            for stem in (_PLAIN_LETTERS, _PLAIN_LETTERS.upper())
            for punct in _TRAILING_PUNCTUATION
        ]
        expected = tokenizer.encode(
            " ".join(stem + punct for stem, punct in probes), add_special_tokens=False
        )
        actual = encoder.tokenizer.encode(
            " ".join(f"{stem.lower()} {punct}" for stem, punct in probes)
        )
        return encoder if expected.ids == actual.ids else None

    def __call__(self, stems: pa.Array) -> pa.ListArray:
        chunk_offsets = [*range(0, len(stems), _TEXTS_PER_CALL), len(stems)]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(chunk_offsets, stems), " "
        ).to_pylist()
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )


class _CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word. Frequent words appear early, so nothing is evicted."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator_ids = self.tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self.known = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)
        self.stems = _StemEncoder.fitting(self.tokenizer)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        return self._in_calls(texts, self._one_by_one)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        word_ids = (self._by_stem if self.stems else self._remembered)(words.dictionary)
        return concat_lists(word_ids.take(words.indices), word_lists.offsets)

    def _by_stem(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as stem plus punctuation, so that 'Word', 'word' and 'word,' share a cache entry."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words
        )
        punctuation = pc.if_else(
            pc.equal(stems, words), "", pc.utf8_slice_codeunits(words, -1)
        )
        parts = pa.concat_arrays(
            [pc.if_else(is_plain, pc.utf8_lower(stems), stems), punctuation]
        ).dictionary_encode()
        interleaved_ids = self._remembered(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return concat_lists(interleaved_ids, np.arange(0, len(interleaved_ids) + 1, 2))

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cached_words, cached_ids = self.known
        positions = lookup_vocabulary_indices(cached_words, words)
        miss_indices = np.flatnonzero(positions < 0)
        is_stem = np.asarray(
            pc.match_substring_regex(words.take(miss_indices), _STEM)
        ) & bool(self.stems)
        stem_indices = miss_indices[is_stem]
        other_indices = miss_indices[~is_stem]
        miss_indices = np.concatenate([stem_indices, other_indices])
        positions[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
        stem_ids = (
            self.stems(words.take(stem_indices))
            if len(stem_indices)
            else pa.array([], _ID_LIST_TYPE)
        )
        all_ids = pa.concat_arrays(
            [
                cached_ids,
                stem_ids,
                self._in_calls(words.take(other_indices), self._as_one_text),
            ]
        )
        if cached_words.nbytes + cached_ids.nbytes < _WORD_CACHE_BYTES:
            self.known = (
                pa.concat_arrays([cached_words, words.take(miss_indices)]),
                all_ids,
            )
        return all_ids.take(positions)

    def _in_calls(
        self, texts: pa.Array, encode: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        chunks = [
            texts.slice(offset, _TEXTS_PER_CALL)
            for offset in range(0, len(texts), _TEXTS_PER_CALL)
        ]
        return pa.concat_arrays(
            [
                pa.array([], _ID_LIST_TYPE),
                *(encode(chunk.to_pylist()) for chunk in chunks),
            ]
        )

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _as_one_text(self, words: list[str]) -> pa.ListArray:
        """Encode words as a single separator-delimited text to avoid the library's per-text overhead.

        Falls back to encoding each word separately if any word also produces the separator token.
        """
        ids = self._one_by_one(
            [f" {_SEPARATOR} ".join(["", *words, ""])]
        ).values.to_numpy()
        separator_indices = np.flatnonzero(np.isin(ids, self.separator_ids))
        if len(separator_indices) != len(words) + 1:
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(
            separator_indices - np.arange(len(separator_indices)),
            np.delete(ids, separator_indices),
        )
