"""Tests for the byte-level CNN and its training data sampling. Low-quality texts are deliberately corrupted."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from clerkwork.llm import byte_cnn
from clerkwork.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    quality_score,
)
from clerkwork.llm.sampling import sample_labelled_texts, text_metadata
from tests.llm.support import (
    make_docs_df,
    get_query_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, evaluate_expression

LABELS_SCHEMA = "doc_id long, quality int"


def junk(chance: random.Random, words: int) -> str:
    source_words = prose(chance, words).split()
    repetitive_text = " ".join(
        word for word in source_words[:3] for _ in range(words // 3)
    )
    return chance.choice(
        [
            " | ".join(source_words),
            "!! ".join(source_words).upper(),
            "$$$ ".join(source_words),
            repetitive_text,
        ]
    )


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    return [
        ((prose if n % 4 else junk)(rng, rng.randint(60, 120)), int(n % 4 > 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def network(spark):
    texts, labels = zip(*examples(1, 400))
    docs = make_docs_df(
        spark, [*enumerate(texts), (None, "no id"), (900, None), (901, "no label")]
    )
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (0, 0), (None, 1), (900, 0), (901, None)], LABELS_SCHEMA
    )
    return fit_quality_classifier(
        with_conflicting_columns(docs, "label", "quality"), labels_df, steps=300
    )


def test_held_out_accuracy(spark, network):
    texts, labels = zip(*examples(2, 300))
    scores = evaluate_expression(
        spark, quality_score(F.col("value"), network), list(texts)
    )
    assert mean((score >= 0.3) == label for score, label in zip(scores, labels)) > 0.97


def test_end_of_long_text_affects_score(spark, network):
    rng = random.Random(3)
    clean_text = prose(rng, 20_000)
    texts = [
        clean_text,
        clean_text + "$$$ ".join(prose(rng, 400_000).split()),
        None,
        "",
    ]
    clean_score, corrupted_score, null_score, empty_score = evaluate_expression(
        spark, quality_score(F.col("value"), network), texts
    )
    assert (
        corrupted_score < 0.3 < clean_score
        and 0 <= null_score == pytest.approx(empty_score)
        and empty_score <= 1
    )


def test_filter_preserves_accepted_rows_and_columns_without_shuffle(
    spark, network, capsys
):
    clean_text = prose(random.Random(4), 90)
    spam_text = "buy$$$ now$$$ " * 40
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, clean_text), (None, clean_text), (1, spam_text)]),
        "score",
    )
    filtered_df = drop_low_quality(docs, network)
    assert_rows(filtered_df, docs.filter("doc_id is null"))
    assert "Exchange" not in get_query_plan(filtered_df, capsys)


def test_scores_are_neutral_without_labels(spark):
    untrained_model = fit_quality_classifier(
        make_docs_df(spark, [(1, "text")]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert evaluate_expression(
        spark, quality_score(F.col("value"), untrained_model), ["text", None]
    ) == [0.5, 0.5]


@pytest.mark.parametrize("length", [0, 1, 192, 193, 368, 369, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks, counts = byte_cnn._chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1 : 1 + counts[1]]]
    assert all(
        any(
            text[offset : offset + byte_cnn.FILTER_BYTES] in chunk
            for chunk in text_chunks
        )
        for offset in range(length)
    )


def test_gradients_match_finite_differences():
    rng, (texts, labels) = np.random.default_rng(5), zip(*examples(5, 4))
    texts, labels = [text.encode() for text in texts], np.array(labels)
    weights = byte_cnn.Network(
        *[layer + rng.normal(0, 0.1, layer.shape) for layer in byte_cnn.init_network()]
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = byte_cnn.probabilities(
            weights._replace(**{name: getattr(weights, name) + delta}), texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        byte_cnn.compute_gradients(weights, texts, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = spark.range(600).selectExpr(
        "id % 2 as label", "lpad(id % 300, 10, '0') as text"
    )
    input_dfs = (docs, docs.repartition(5))
    sample, repartitioned_sample = (
        sample_labelled_texts(df, text_metadata(df, "label"), 50, 10_000)
        for df in input_dfs
    )
    assert sample == repartitioned_sample and len(set(sample)) == 50
    assert (
        sample_labelled_texts(docs, text_metadata(docs, "label"), 50, 205)
        == sample[:20]
    )
