"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clerkwork.llm.piece_model import load_piece_model
from clerkwork.llm.sentence_pieces import (
    MAX_BROADCAST_BYTES,
    decode_pieces,
    encode_pieces,
)
from clerkwork.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    make_docs_df,
    get_query_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, evaluate_expression

BPE_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(BPE_FILE))


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path: Path, scores: dict[str, float]) -> str:
    """Write a minimal unigram model that collapses spaces and has no byte fallback."""
    unknown_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + b"\x18\x02"
    )
    pieces = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", scores[text]),
        )
        for text in scores
    ]
    path.write_bytes(
        b"".join(
            [
                unknown_piece,
                *pieces,
                encode_protobuf_field(3, encode_protobuf_field(1, b"identity")),
            ]
        )
    )
    return str(path)


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 3_000, 0])
def test_bpe_ids_match_reference_tokenizer(
    spark, model, library, capsys, max_broadcast_bytes
):
    rng = random.Random(1)
    vocabulary = [
        library.id_to_piece(piece_id) for piece_id in range(259, len(library))
    ]
    texts = [
        *[
            None,
            "",
            " ",
            "\n",
            "a\0b",
            "<s> x </s>",
            "<0x41>",
            "🙂𓀀\u0301 日本語",
            prose(rng, 3_000),
        ],
        *[char * length + "x" for char in " a=.-" for length in range(1, 40)],
        *["".join(rng.choices(vocabulary, k=12)) for _ in range(400)],
        *["".join(rng.choices("aeinrst ", k=40)) for _ in range(200)],
        *[
            f"x{char * length} y"
            for char in " a=é"
            for length in (255, 256, 257, 3_001)
        ],
        *["".join(rng.choices("acgt", k=length)) for length in (255, 256, 257, 50_000)],
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice"), (3, "a shared id")]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "ids", "lane", "word")
    encoded_df = encode_pieces(docs, model, max_broadcast_bytes)
    assert_rows(
        encoded_df.select("doc_id", "lane", "ids"),
        [(doc_id, "mine", library.encode(text or "")) for doc_id, text in rows],
    )
    assert ("Exchange" in get_query_plan(encoded_df, capsys)) == (
        max_broadcast_bytes < MAX_BROADCAST_BYTES
    )


def test_unigram_ids_match_reference_tokenizer(spark, tmp_path):
    rng = random.Random(2)
    pieces = {
        *"▁abc",
        *[
            "▁" * rng.randrange(2) + "".join(rng.choices("abc", k=2 + n % 3))
            for n in range(60)
        ],
    }
    scores = {piece: -rng.randrange(512, 4096) / 512 for piece in sorted(pieces)}
    path = write_unigram_model(tmp_path / "made.model", scores)
    texts = [
        "  a   b ",
        "abéc",
        *["".join(rng.choices("abc ", k=30)) for _ in range(300)],
    ]
    texts += [
        "xyz",
        "éé",
        "éa xyé zz",
        "".join(rng.choices("abc", k=900)),
        "ab" * 400 + "xy  " + "ca" * 400,
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    encoded_df = encode_pieces(
        make_docs_df(spark, enumerate(texts)), load_piece_model(path)
    )
    assert_rows(encoded_df.drop("text"), enumerate(expected))


def test_long_texts_and_words_round_trip(spark, model):
    rng = random.Random(3)
    texts = [
        prose(rng, 200_000),
        "é" * 200_000,
        " " * 5_000,
        "".join(rng.choices("acgt", k=5_000)),
    ]
    encoded_df = encode_pieces(make_docs_df(spark, enumerate(texts)), model)
    assert_rows(
        encoded_df.select(decode_pieces(F.col("ids"), model) == F.col("text")),
        [(True,)] * 4,
    )


def test_corpus_of_null_and_empty_texts_encodes_to_empty_ids(spark, model):
    assert_rows(
        encode_pieces(make_docs_df(spark, [(1, None), (2, "")]), model).drop("text"),
        [(1, []), (2, [])],
    )


def test_decoding_handles_special_null_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello  world")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [1, *hello_ids, 2],
        [],
        None,
        [*hello_ids, None, -1, 10**6],
        [hello_ids[0], lead_byte_id],
    ]
    expected = [
        "Hello  world",
        "",
        None,
        library.decode([*hello_ids, 0, 0, 0]),
        "Hello\ufffd",
    ]
    assert (
        evaluate_expression(
            spark, decode_pieces(F.col("value"), model), id_lists, "value array<int>"
        )
        == expected
    )
