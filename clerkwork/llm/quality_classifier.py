"""Train a byte-level document quality classifier and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.arrays import split_batches_by_size
from clerkwork.llm.byte_cnn import Network, probabilities, train
from clerkwork.llm.sampling import sample_labelled_texts, labelled_text_metadata

MIN_QUALITY = 0.3

_BATCH_BYTES = 2 << 20


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
) -> Network:
    """Fit the network to ``labels`` (``doc_id``, ``quality`` 0 or 1), using only the ``text`` column of ``docs``.

    Trains for ``steps`` mini-batches on a sample of distinct, untruncated texts, capped at ``max_rows`` and
    ``max_bytes``. Rows with a null id, text or label are dropped, duplicates count once, and a text with
    conflicting labels is included once per label. With no training data, every text scores 0.5.
    """
    valid_labels = labels.filter("quality in (0, 1)").selectExpr(
        "doc_id", "quality as label"
    )
    sample = sample_labelled_texts(
        docs, labelled_text_metadata(docs, valid_labels), max_rows, max_bytes
    )
    return train(
        [text.encode() for text, _ in sample], [label for _, label in sample], steps
    )


def quality_score(text: Column, network: Network) -> Column:
    """Return the probability that a text is high quality, without truncating it. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_size(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            )
            yield pa.array(
                np.concatenate(
                    [
                        probabilities(network, chunk["text"].to_pylist())
                        for chunk in chunks
                    ]
                )
            )

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def drop_low_quality(
    docs: DataFrame, network: Network, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_quality``. Preserves all columns and does not shuffle."""
    return docs.filter(quality_score(F.col("text"), network) >= min_quality)
