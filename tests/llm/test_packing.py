"""Tests for tokenization and harmonic packing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clerkwork.llm.packing import pack_harmonic, build_padded_sequences
from clerkwork.llm.tokens import ID_TYPE, tokenize, resolve_tokenizer_path
from tests.llm.support import (
    make_docs_df,
    get_query_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def pack_token_ids(ids) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def make_tokenized_df(spark, tokens_by_doc: dict):
    return spark.createDataFrame(
        [(doc_id, pack_token_ids(ids)) for doc_id, ids in tokens_by_doc.items()],
        "doc_id long, ids binary",
    )


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0\u2003'sΣİé🙂.1",
        "e\u0301",
        " \u0301",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [None, "", " ", "a \x01 b\x01", prose(rng, 60_000)]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    reference_tokenizer = Tokenizer.from_file(path)
    tokenized_df = tokenize(
        with_conflicting_columns(make_docs_df(spark, rows), "ids"),
        path,
        1,
        word_by_word,
    )
    expected = [
        (
            doc_id,
            pack_token_ids(
                [
                    *reference_tokenizer.encode(
                        text or "", add_special_tokens=False
                    ).ids,
                    1,
                ]
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows(tokenized_df, expected)


@pytest.mark.parametrize("max_slack, least_fill", [(0.04, 0.98), (1, 0.75)])
def test_packs_each_token_exactly_once_by_size_class(
    spark, capsys, max_slack, least_fill
):
    rng = random.Random(2)
    lengths = [
        1,
        2047,
        2048,
        2049,
        1025,
        300_000,
        *[int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(2_000)],
    ]
    tokens_by_doc = {
        doc_id: np.arange(length) + doc_id for doc_id, length in enumerate(lengths)
    }
    pieces_df = pack_harmonic(
        make_tokenized_df(spark, tokens_by_doc).coalesce(3), max_slack=max_slack
    ).coalesce(1)
    assert "Exchange" not in get_query_plan(pieces_df, capsys)

    reconstructed = defaultdict(bytes)
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        assert (4 * piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            lengths[piece.doc_id],
        )
        assert 4 * piece.length == len(piece.ids) > 0
        reconstructed[piece.doc_id] += piece.ids
        pieces_by_sequence[piece.sequence_id].append(
            (piece.offset, piece.length, piece.size_class)
        )
    assert reconstructed == {
        doc_id: pack_token_ids(ids) for doc_id, ids in tokens_by_doc.items()
    }
    for sequence_pieces in pieces_by_sequence.values():
        offsets, sizes, (size_class, *_) = zip(*sorted(sequence_pieces))
        assert list(offsets) == [0, *np.cumsum(sizes)[:-1]] and sum(sizes) <= 2048
        assert size_class == 0 or {2048 // size for size in sizes} == {len(sizes)} == {
            size_class
        }
    assert sum(lengths) / (2048 * len(pieces_by_sequence)) > least_fill


def test_packing_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, pack_token_ids([7, 8])),
        (1, pack_token_ids([9])),
        (1, pack_token_ids([9])),
        (2, b""),
        (3, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids binary"), "start", "length"
    )
    assert_rows(
        pack_harmonic(docs).select("doc_id", "start", "length"),
        [(None, 0, 2), (1, 0, 1), (1, 0, 1)],
    )


@pytest.mark.parametrize(
    "last, stored", [([9, 9], [9, 9]), ([9, 9, 9], [9, 9, 9, 5, 5, 5, 5, 5])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, last, stored):
    pieces_df = pack_harmonic(
        make_tokenized_df(spark, {1: [1] * 4, 2: [2] * 4, 3: last}).coalesce(1),
        capacity=8,
        max_slack=1,
    )
    sequences_df = build_padded_sequences(pieces_df, capacity=8, pad_id=5).select(
        "offsets", "ids"
    )
    assert_rows(
        sequences_df,
        [([0, 4], pack_token_ids([1] * 4 + [2] * 4)), ([0], pack_token_ids(stored))],
    )
