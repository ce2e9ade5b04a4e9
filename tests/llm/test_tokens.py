"""Test word-by-word tokenization against full-text encoding by the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers

from clerkwork.llm.tokens import ID_TYPE, tokenize, resolve_tokenizer_path
from tests.llm.support import make_docs_df


def keep_case(tokenizer: Tokenizer) -> None:
    tokenizer.normalizer = normalizers.NFC()


def add_plain_token(tokenizer: Tokenizer) -> None:
    tokenizer.add_tokens(["est"])


@pytest.mark.parametrize("change", [None, keep_case, add_plain_token])
def test_token_ids_match_library_for_all_word_variants(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    path = str(tmp_path / "tokenizer.json")
    if change:
        change(tokenizer)
    tokenizer.save(path)
    rng = random.Random(1)
    characters = "aestAESTéÉßŸœЁяΣİ\u0301.,!?;:'7    \n\xa0"
    texts = [
        *[
            None,
            "",
            " ",
            ".",
            "Word word word, WORD. word... it's end<|endoftext|>, a</w>",
        ],
        *["".join(rng.choices(characters, k=60)) for _ in range(500)],
    ]
    encoded_df = tokenize(
        make_docs_df(spark, enumerate(texts)), path, end_id=1, word_by_word=True
    )
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist() for _, ids in sorted(encoded_df.collect())
    ]
    assert actual == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
