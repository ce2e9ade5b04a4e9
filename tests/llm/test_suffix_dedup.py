"""Test duplicate span removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from clerkwork.llm import passages, suffix_dedup
from clerkwork.llm.suffix_dedup import SuffixIndex, remove_duplicate_spans
from clerkwork.llm.suffix_levels import LevelFamily
from clerkwork.sources.store import VersionedTable
from tests.llm.support import make_docs_df, prose, with_conflicting_columns
from tests.support import assert_rows, failing_after

GEOMETRY = passages.PassageParams(50)


def reference_span_removal(rows, length: int = 50) -> list[tuple]:
    """Return the ID, expected removed spans and expected remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    results = []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1) if doc_id is not None else ():
            if min_doc_id_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def make_overlapping_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate texts that share substrings near the minimum duplicate length."""
    rng = random.Random(seed)
    sources = [
        prose(rng, 120),
        "ab" * 90,
        "\0" * 130,
        "é🙂" * 40,
        "".join(rng.choices("ab", k=300)),
    ]

    def sample_substring() -> str:
        source = rng.choice([*sources, prose(rng, 20)])
        return source[rng.randrange(len(source)) :][
            : rng.choice([20, 49, 50, 51, 90, 400])
        ]

    return [
        (doc_id, "".join(sample_substring() for _ in range(4)))
        for doc_id in rng.sample(range(-50, 900), count)
    ]


def outcome(deduped_df):
    return deduped_df.select("doc_id", "removed_spans", "kept_bytes")


def remove_common_passages(texts: list[bytes], common_buckets=()):
    is_common = np.zeros(1 << passages.ANCHOR_BUCKET_BITS, bool)
    is_common[list(common_buckets)] = True
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    return passages.extract_passages(data, offsets, GEOMETRY, is_common)


@pytest.mark.parametrize(
    "length, batches, shard_bytes",
    [(50, 4, 1 << 20), (50, 7, 2_000), (15, 1, 1 << 20), (301, 2, 9_000)],
)
def test_span_removal_matches_brute_force(spark, length, batches, shard_bytes):
    rows = make_overlapping_texts(length + batches, 200)
    deduped_df = remove_duplicate_spans(
        make_docs_df(spark, rows), length, batches, shard_bytes
    )
    assert_rows(outcome(deduped_df), reference_span_removal(rows, length))


def test_incremental_dedup_within_shard_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_PASSAGES_HELD", 5)
    repeated_text = prose(random.Random(7), 60)
    rows = [
        *make_overlapping_texts(7, 40),
        *[(doc_id % 70, repeated_text) for doc_id in range(300)],
    ]
    assert_rows(
        outcome(remove_duplicate_spans(make_docs_df(spark, rows).repartition(12))),
        reference_span_removal(rows),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    a, b = (prose(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (None, a),
        (2, a + a),
        (2, a + a),
        (2, b + a),
        (3, b),
        (3, "x" + a),
        (4, None),
        (5, ""),
        (6, a[:45]),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "start", "variant", "spans", "data", "kept_bytes"
    )
    deduped_df = remove_duplicate_spans(docs_df)
    assert_rows(outcome(deduped_df), reference_span_removal(rows))
    assert_rows(
        deduped_df.select("start", "variant", "spans", "data").distinct(),
        [("mine",) * 4],
    )


def test_splitting_multibyte_character_leaves_valid_text(spark):
    shared = "0123456789" * 5
    row = (
        remove_duplicate_spans(
            make_docs_df(spark, [(1, f"é{shared}é"), (2, f"a©{shared}èb")])
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept_bytes, row.kept_text) == (b"a\xc2\xa8b", "ab")


def test_finds_duplicates_across_chunk_boundaries_in_long_text(spark):
    long_text = random.Random(3).randbytes(2_300_000).hex()
    boundary = suffix_dedup._BATCH_BYTES
    docs_df = make_docs_df(
        spark,
        [
            (1, long_text[boundary - 25 : boundary + 25]),
            (2, long_text),
            (3, "!" + long_text[-60:]),
        ],
    )
    expected = [(1, []), (2, [(boundary - 25, boundary + 25)]), (3, [(1, 61)])]
    assert_rows(
        remove_duplicate_spans(docs_df).select("doc_id", "removed_spans"), expected
    )


def test_levels_double_in_size_and_stay_sorted():
    extracted_passages, *_ = remove_common_passages(
        [prose(random.Random(4), 3_000).encode()]
    )
    family = LevelFamily(extracted_passages, GEOMETRY)
    sizes = []
    for batch in np.array_split(np.arange(len(extracted_passages)), 7):
        family.add(batch)
        sizes.append([level.batches for level in family.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    text = extracted_passages["text"].tobytes()
    for level in family.levels:
        suffixes = [
            text[position : position + GEOMETRY.depth] for position in level.positions
        ]
        assert suffixes == sorted(suffixes)


def test_common_phrase_does_not_cause_anchor_skew():
    rng = random.Random(5)
    phrase = b" a phrase that is everywhere "
    texts = [rng.randbytes(40) + phrase + rng.randbytes(40) for _ in range(2_000)]
    common_buckets = passages.anchor_buckets(
        passages.anchor_hashes(np.frombuffer(phrase, np.uint8))
    )
    max_count_before, max_count_after = (
        np.unique(remove_common_passages(texts, buckets)[2], return_counts=True)[
            1
        ].max()
        for buckets in ((), common_buckets)
    )
    assert max_count_after < 30 < max_count_before


def test_persisted_index_matches_single_run_after_crash(spark, out):
    rows = sorted(make_overlapping_texts(6, 100))
    batches = [rows[:30], rows[30:31], [], rows[31:70], rows[70:]]
    index = SuffixIndex(spark, out, planned_bytes=1 << 20)
    results = []
    for batch_number, batch in enumerate(batches, 1):
        if batch_number == 4:
            with failing_after(VersionedTable, "write"):
                index.add(batch_number, make_docs_df(spark, batch))
        results += outcome(
            index.add(batch_number, make_docs_df(spark, batch))
        ).collect()
    assert_rows(results, reference_span_removal(rows))
    with pytest.raises(ValueError, match="number 6"):
        index.add(9, make_docs_df(spark, rows))
