"""Draw a size-limited sample of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join


def text_metadata(docs: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` plus the hash and byte size of each non-null ``text``, so sampling can run without the text."""
    metadata_columns = [
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("n_bytes"),
    ]
    return docs.filter(F.isnotnull("text")).select(*columns, *metadata_columns)


def sample_labelled_texts(
    docs: DataFrame,
    metadata: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> list[tuple[str, object]]:
    """Sample up to ``max_rows`` distinct (full text, label) pairs, totalling at most ``max_bytes``.

    ``metadata`` is the ``text_metadata`` of the eligible ``docs``, with a ``label`` column. Texts are sampled
    in hash order, so the result is independent of partitioning, and duplicates count once. If ``balanced``,
    each label is sampled about equally often until its texts are exhausted.
    """
    metadata = (
        metadata.filter(F.isnotnull("label"))
        .select("text_hash", "n_bytes", "label")
        .distinct()
    )
    sort_key = F.shiftrightunsigned("text_hash", 1).cast("double")
    if balanced:
        metadata = metadata.join(metadata.groupBy("label").count(), "label")
        sort_key *= F.col("count")
    sampled_rows, remaining_bytes = [], max_bytes
    for row in (
        metadata.orderBy(sort_key, "text_hash", "label")
        .limit(max_rows)
        .toArrow()
        .to_pylist()
    ):
        if row["n_bytes"] <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row["n_bytes"]
    if not sampled_rows:
        return []
    hashes = ", ".join(str(row["text_hash"]) for row in sampled_rows)
    sampled_docs = docs.selectExpr("xxhash64(text) as text_hash", "text").filter(
        f"text_hash in ({hashes})"
    )
    text_by_hash = dict(sampled_docs.distinct().collect())
    return [(text_by_hash[row["text_hash"]], row["label"]) for row in sampled_rows]


def labelled_text_metadata(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the ``text_metadata`` of ``docs`` with the distinct ``labels`` (``doc_id``, ``label``)."""
    return lookup_join(
        text_metadata(docs, "doc_id"), labels.distinct(), ["doc_id"], "inner", like=docs
    )
