"""Tests for language identification accuracy on held-out texts in synthetic languages."""

import random
from statistics import mean

import numpy as np
import pytest

from clerkwork.llm.language_id import FtrlParams, fit_language_model, identify_language
from tests.llm.support import make_docs_df, prose, with_conflicting_columns
from tests.support import assert_rows

VOCABULARY_BY_LANGUAGE = {
    "north": "ka lo mi ra ten sho an es".split(),
    "south": "ka lo mi ra dor pli an es".split(),
    "east": "жи ва ко ну ст ре".split(),
}


def make_labelled_samples(
    seed: int, counts: dict[str, int], num_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (prose(rng, num_words, VOCABULARY_BY_LANGUAGE[lang]), lang)
        for lang, count in counts.items()
        for _ in range(count)
    ]


def make_samples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "ghost"), ("123", "digits"), ("no language", None)]
    rows = (
        make_labelled_samples(1, {"north": 900, "south": 200, "east": 3}, 25) * 2
        + invalid_rows
    )
    return fit_language_model(make_samples_df(spark, rows), max_rows=150)


def test_identifies_held_out_texts_including_rare_language(spark, model):
    assert model.languages == ["east", "north", "south"]
    predictions = identify_language(
        make_samples_df(
            spark,
            make_labelled_samples(2, dict.fromkeys(VOCABULARY_BY_LANGUAGE, 100), 25),
        ),
        model,
    ).collect()
    assert mean(row.lang == row.lang_pred for row in predictions) > 0.98


def test_scores_are_calibrated_for_short_ambiguous_texts(spark):
    counts = {"north": 1_500, "south": 1_500}
    short_text_model = fit_language_model(
        make_samples_df(spark, make_labelled_samples(3, counts, 3))
    )
    predictions = identify_language(
        make_samples_df(spark, make_labelled_samples(4, counts, 3)), short_text_model
    ).collect()
    accuracy = mean(row.lang == row.lang_pred for row in predictions)
    assert 0.8 < accuracy < 0.95 and mean(
        row.score for row in predictions
    ) == pytest.approx(accuracy, abs=0.04)


def test_idf_uses_all_documents_and_l1_penalty_prunes_features(spark):
    docs = make_samples_df(
        spark, make_labelled_samples(5, {"north": 200, "south": 200}, 25)
    )
    baseline_model, l1_model = (
        fit_language_model(docs, max_rows, ftrl=FtrlParams(l1=l1, steps=500))
        for max_rows, l1 in ((20, 0), (400, 0.5))
    )
    assert np.array_equal(baseline_model.idf, l1_model.idf)
    assert 0 < len(l1_model.features) < len(baseline_model.features) / 2


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(6)
    mixed_text = (
        prose(rng, 3, VOCABULARY_BY_LANGUAGE["north"])
        + " " * 100_000
        + prose(rng, 100_000, VOCABULARY_BY_LANGUAGE["east"])
    )
    rows = [(1, None), (2, ""), (3, "42 ² !"), (None, mixed_text), (None, mixed_text)]
    predictions_df = identify_language(
        with_conflicting_columns(make_docs_df(spark, rows), "score", "guess"), model
    )
    expected = [
        *[(doc_id, "und", False, "mine") for doc_id in (1, 2, 3)],
        *[(None, "east", True, "mine")] * 2,
    ]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0", "guess"), expected
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([("kalo", "north")], ("north", 1))]
)
def test_handles_empty_or_single_language_training_set(spark, training, expected):
    predictions_df = identify_language(
        make_docs_df(spark, [(1, "text")]),
        fit_language_model(make_samples_df(spark, training)),
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [expected])
