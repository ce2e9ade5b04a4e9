"""Queries that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.llm.corpus import in_fold, read_corpus_table
from clerkwork.llm.language_id import fit_language_model, identify_language
from clerkwork.llm.line_rules import TEXT_METRICS, clean_lines
from clerkwork.llm.packing import pack_harmonic
from clerkwork.llm.piece_model import load_piece_model
from clerkwork.llm.pii import replace_pii
from clerkwork.llm.quality_classifier import (
    MIN_QUALITY,
    fit_quality_classifier,
    quality_score,
)
from clerkwork.llm.sentence_pieces import encode_pieces
from clerkwork.llm.simhash import near_duplicate_groups
from clerkwork.llm.suffix_dedup import remove_duplicate_spans
from clerkwork.llm.tokens import make_batch_tokenizer, resolve_tokenizer_path
from clerkwork.llm.top_k import quantize, top_k_inner_product

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the mention count and the kinds of PII found."""
    return replace_pii(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they round-trip to the original text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model, verify=True)
    return encoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), "round_trip", "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for each document, clean its lines, and flag whether enough text remains to keep it."""
    cleaned = clean_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "removed_lines", "clean_text"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate an earlier document, with a hash of the remaining bytes."""
    return remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) as n_bytes",
        "n_bytes - octet_length(kept_bytes) as n_removed",
        "bigint(size(removed_spans)) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, returning each chunk with a checksum of its token ids."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 word tokens, returning each chunk with its ``ids`` and ``ids_crc32``."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = pack_harmonic(
        docs,
        tokenizer=make_batch_tokenizer(
            docs.sparkSession, path, END_OF_DOCUMENT, word_by_word=True
        ),
    )
    packing_columns = ["doc_tokens", "sequence_id", "offset", "size_class"]
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *packing_columns,
        "ids"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = fit_language_model(docs.filter("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on four fifths of the labels, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    network = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(F.col("text"), network).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


QUERIES = (
    pii_surrogates,
    sentence_piece_ids,
    near_duplicates,
    line_quality,
    repeated_bytes,
    packed_documents,
    nearest_embeddings,
    document_languages,
    document_quality,
)
