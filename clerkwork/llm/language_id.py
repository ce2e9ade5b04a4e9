"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training documents. The weights are fitted on a bounded
sample by FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them exactly zero. A
held-out part of the sample is then used to calibrate the probabilities by temperature scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.corpus import unpack_row, pack_row
from clerkwork.llm.sampling import sample_labelled_texts, text_metadata

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``), elastic-net penalties and training steps."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    steps: int = 6_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has a column per language and a row for each of the active ``features``."""

    languages: Sequence[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 32 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of ``docs``, skipping rows with a null language or no letters.

    The weights are fitted on a language-balanced sample of distinct, untruncated texts, capped at ``max_rows``
    and ``max_bytes``. If there is no training data, the model has no languages.
    """
    valid_docs = docs.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(valid_docs)
    metadata = text_metadata(valid_docs, F.col("lang").alias("label"))
    sample = sample_labelled_texts(
        valid_docs, metadata, max_rows, max_bytes, balanced=True
    )
    languages = sorted({language for _, language in sample})

    train_set = []
    calibration_set = []
    language_counts = dict.fromkeys(languages, 0)
    for text, language in sample:
        language_counts[language] += 1
        split = (
            train_set
            if language_counts[language] % _CALIBRATE_EVERY
            else calibration_set
        )
        split.append((_tf_idf(text, idf), languages.index(language)))
    weights = _fit_weights(train_set, len(languages), ftrl)
    features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages,
        idf,
        features,
        weights[features],
        _fit_temperature(calibration_set, weights),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only the full ``text``.

    Returns 'und' and 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Rows are scored independently, without a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros((_NUM_FEATURES, len(model.languages)), np.float32)
        weights[model.features] = model.weights / model.temperature

        def predict_one(text: str | None) -> tuple[str, float]:
            if text is None or not model.languages:
                return UNDETERMINED, 0.0
            probabilities = _softmax(_logits(_tf_idf(text, model.idf), weights))
            return model.languages[probabilities.argmax()], float(probabilities.max())

        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array([predict_one(text.as_py()) for text in texts], result_type)

    predictions = docs.select(
        pack_row(),
        predict(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))).alias("guess"),
    )
    return unpack_row(
        predictions,
        {"lang_pred": F.col("guess.lang_pred"), "score": F.col("guess.score")},
    )


def _ngram_counts(text: str) -> Features:
    """Return the hashed 1- to 3-grams of the lower-cased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = [(code_points + np.uint32(1)) * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_SIZE):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
            * _HASH_MULTIPLIER
        )
    return np.unique(np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True)


def _tf_idf(text: str, idf: np.ndarray) -> Features:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[_NUM_FEATURES] += len(batch)
            for text in batch["text"]:
                doc_freqs[_ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))
    ).astype(np.float32)


def _fit_weights(
    examples: Sequence[tuple[Features, int]], n_languages: int, ftrl: FtrlParams
) -> np.ndarray:
    z_acc, n_acc = np.zeros((2, _NUM_FEATURES, n_languages), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2
        )

    order = np.random.default_rng(0).permutation(len(examples))
    for example_idx in (
        np.resize(order, max(ftrl.steps, len(order))) if examples else ()
    ):
        (features, values), language = examples[example_idx]
        z, n = z_acc.take(features, axis=0), n_acc.take(features, axis=0)
        weights = compute_weights(z, n)
        error = _softmax(values @ weights)
        error[language] -= 1
        gradient = np.outer(values, error)
        n_acc[features] = new_n = n + gradient**2
        z_acc[features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / ftrl.alpha * weights
        )
    return compute_weights(z_acc, n_acc)


def _fit_temperature(
    examples: Sequence[tuple[Features, int]], weights: np.ndarray
) -> float:
    """Find the temperature that minimises log loss. Platt's label smoothing lowers confidence on small samples."""
    if not examples:
        return 1.0
    logits = np.array(
        [_logits(features, weights) for features, _ in examples], np.float64
    )
    smoothing = 1 / (len(examples) + 2)
    targets = (1 - smoothing) * np.eye(weights.shape[1])[
        [label for _, label in examples]
    ] + smoothing / weights.shape[1]
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _logits(features: Features, weights: np.ndarray) -> np.ndarray:
    return features[1] @ weights.take(features[0], axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
