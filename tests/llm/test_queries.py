"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clerkwork.llm import queries
from clerkwork.llm.corpus import CORPUS_TABLES, read_corpus_table
from tests.llm.support import make_docs_df, prose, with_conflicting_columns
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_suffix_dedup import reference_span_removal
from tests.support import assert_matches_sql, assert_rows, started_together

QUERIES = {query.__name__: query for query in (*queries.QUERIES, corpus_pipeline.run)}


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_corpus_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    with started_together(
        request, lambda name: QUERIES[name](spark.newSession(), empty_dir).collect()
    ) as runs:
        yield runs


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_empty_result(empty_runs, name):
    assert empty_runs[name].result() == []


def test_text_metrics_match_reference_sql(spark, data_dir):
    metrics_df = queries.line_quality(spark, data_dir).drop(
        "kept", "removed_lines", "clean_text"
    )
    assert_matches_sql(metrics_df, "text_measures", data_dir)


def test_nearest_embeddings_match_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir), "nearest_embeddings", data_dir
    )


def test_fingerprints_are_formatted_as_hex(spark, data_dir, documents):
    expected = [
        (row.doc_id, f"{plain_fingerprint(row.text):016x}")
        for row in documents.collect()
    ]
    assert_rows(
        queries.near_duplicates(spark, data_dir).select("doc_id", "fingerprint"),
        expected,
    )


def test_repeated_bytes_summary_matches_reference(spark, data_dir, documents):
    expected = []
    for doc_id, spans, kept_bytes in reference_span_removal(
        documents.select("doc_id", "text").collect()
    ):
        removed_length = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                removed_length + len(kept_bytes),
                removed_length,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_sentencepiece_round_trips_every_document(spark, data_dir, documents):
    assert (
        queries.sentence_piece_ids(spark, data_dir).filter("round_trip").count()
        == documents.count()
    )


def test_predicts_language_of_held_out_documents_without_label_leakage(
    spark, documents, tmp_path
):
    held_out = [
        row
        for row in documents.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    ]
    masked_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "hidden"
    ).otherwise(F.col("lang"))
    documents.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.document_languages(spark, str(tmp_path))
    predictions = dict(
        predictions_df.filter("held_out").select("doc_id", "lang_pred").collect()
    )
    assert len(predictions) == len(held_out) and "hidden" not in predictions.values()
    assert sum(predictions[row.doc_id] == row.lang for row in held_out) >= 0.95 * len(
        held_out
    )


def test_predicts_quality_of_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    predictions = (
        queries.document_quality(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [row.predicted == row.quality for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_each_stage_processes_previous_stage_output(spark, data_dir, documents, out):
    pieces = corpus_pipeline.run(spark, data_dir, out).collect()
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)
    filtered, near_deduped, span_deduped, anonymized = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = dict(
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert near_deduped.items() < filtered.items() and len(
        set(near_deduped.values())
    ) == len(near_deduped)
    expected_texts = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, _, kept_bytes in reference_span_removal(near_deduped.items())
        if kept_bytes
    }
    assert span_deduped == expected_texts != near_deduped
    assert anonymized.keys() == span_deduped.keys()
    assert "@mail" in "".join(span_deduped.values()) and "@mail" not in "".join(
        anonymized.values()
    )
    assert {piece.doc_id for piece in pieces} == anonymized.keys()
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


@pytest.mark.parametrize(
    "stage, surviving_ids",
    [
        (corpus_pipeline.keep_good_documents, [1, 1, 2, None, 3, 4, 5]),
        (corpus_pipeline.keep_one_of_each_copy, [1, 3, 5]),
        (corpus_pipeline.cut_repeated_passages, [1, 1, None, 3, 4, 5]),
        (corpus_pipeline.replace_personal_data, [1, 1, 2, None, 3, 4, 5]),
        (corpus_pipeline.pack_sequences, [1, 1, 2, None, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, empty_dir, stage, surviving_ids
):
    text, long_text = (
        prose(random.Random(num_words), num_words) for num_words in (40, 50_000)
    )
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    null_columns = [
        "string(null) as lang",
        "string(null) as source",
        "bigint(null) as n_chars",
    ]
    docs = make_docs_df(spark, rows).selectExpr("*", *null_columns)
    docs = with_conflicting_columns(docs, "score", "kept_text", "n_mentions", "start")
    result_df = stage(spark, docs, empty_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert_rows(result_df.filter("start = 0").select("doc_id"), zip(surviving_ids))
    else:
        assert result_df.dtypes == docs.dtypes
        assert_rows(
            result_df.select("doc_id", "kept_text", "n_mentions"),
            [(doc_id, "mine", "mine") for doc_id in surviving_ids],
        )
