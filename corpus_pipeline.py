"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
Its output is written to Parquet and read back as the next stage's ``docs``. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.corpus import read_corpus_table, unpack_row, pack_row
from clerkwork.llm.pii import replace_pii
from clerkwork.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from clerkwork.llm.queries import packed_pieces
from clerkwork.llm.simhash import drop_near_duplicates
from clerkwork.llm.suffix_dedup import remove_duplicate_spans
from clerkwork.sources.sinks import save_table
from clerkwork.sources.workspace import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and use it to drop low-quality documents.

    Null text is scored as empty, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    return drop_low_quality(
        docs, fit_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur under a smaller ``doc_id``, and drop documents that become empty.

    Texts with no removed spans pass through unchanged, including null or empty texts and those with a null ID.
    """
    deduplicated_df = remove_duplicate_spans(_pack_columns(docs))
    is_unchanged = F.size("removed_spans") == 0
    retained_df = deduplicated_df.filter(is_unchanged | (F.col("kept_text") != ""))
    return _unpack_with_text(
        retained_df, F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and null or PII-free texts are unchanged."""
    return _unpack_with_text(replace_pii(_pack_columns(docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return the pieces of the packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii_surrogates", replace_personal_data),
    ("harmonic_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each output to a subdirectory of ``out_dir`` named after the stage."""
    output_path = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack the other columns into a struct so operators cannot overwrite them."""
    packed_df = docs.select("doc_id", "text", pack_row())
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the packed columns, replacing ``text`` and recomputing ``n_chars``."""
    return unpack_row(packed_df, {"text": text, "n_chars": F.length(text).cast("long")})
