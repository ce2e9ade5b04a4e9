"""Near-duplicate detection with SimHash fingerprints and an inverted index of their bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index is therefore keyed by (position, byte), a self-join counts the matching bytes of each pair, and
the exact distance is computed only for candidate pairs that reach that threshold.

A single global index would put 1/256 of the corpus in each posting list, so the index is sharded: a
shard holds the fingerprints that match in four fixed bytes and indexes the four wildcard bytes. The
wildcard positions are chosen so that every near-duplicate pair shares at least one shard. Shards
that are oversized because of many near duplicates are split recursively, treating their four
wildcard bytes as eight half-size blocks. Posting lists are never truncated, and the number of
candidate pairs per fingerprint is bounded.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.components import connected_components
from clerkwork.llm.corpus import row_key, pack_row
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.workspace import stage, stage_measured

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_FINGERPRINT_BLOCKS = 8
_WILDCARD_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null texts and texts with no words have fingerprint zero
    and are matched like any other. Duplicate rows are preserved. Rows with a null ``doc_id`` are
    grouped too, but ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input returns an empty result.
    """
    fingerprints, members, representatives = _groups(docs, shingle_words, max_distance)
    representative_lookup = lookup_join(
        members.drop("first"), representatives, ["root"], "inner"
    )
    grouped = lookup_join(fingerprints, representative_lookup, ["fingerprint"], "inner")
    return grouped.selectExpr(
        "row_key.doc_id", "fingerprint", "leader.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the smallest
    text hash, and any remaining duplicates are dropped.
    """
    *_, representatives = _groups(docs, shingle_words, max_distance)
    representative_keys = representatives.selectExpr("leader as row_key")
    representative_rows = docs.select(row_key(), pack_row()).join(
        representative_keys, "row_key", "semi"
    )
    return representative_rows.dropDuplicates(["row_key"]).select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data.as_py() or b"", shingle_words) for data in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_shard: int = 32
) -> DataFrame:
    """Find all pairs ``low`` < ``high`` of the distinct ``fingerprint`` values within ``max_distance`` bits.

    ``max_distance`` must be at most 3. A pair is returned once for each shard that contains both
    values. Shards with more than ``max_shard`` fingerprints are split further, which affects
    performance but not the set of pairs.
    """
    if not 0 <= max_distance < _WILDCARD_BLOCKS:
        raise ValueError(
            f"max_distance is between 0 and {_WILDCARD_BLOCKS - 1}, not {max_distance}."
        )
    layouts = _wildcard_combinations(max_distance)
    members = fingerprints.selectExpr(
        "fingerprint", "0L as shard", "fingerprint as digits"
    )
    postings = []
    for block_bits in (8, 4, 2, 1):
        sharded = members.select(
            "fingerprint",
            F.inline(F.array(*[_place(layout, block_bits) for layout in layouts])),
        )
        shard_sizes = sharded.groupBy("shard").count().filter("count > 1")
        is_oversized = (F.col("count") > max_shard) & F.lit(block_bits > 1)
        candidates, metrics = stage_measured(
            lookup_join(sharded, shard_sizes, ["shard"], "inner"),
            crowded=F.count_if(is_oversized),
        )
        blocks = F.posexplode(
            F.array(
                *[
                    _fingerprint_block(position, block_bits)
                    for position in range(_WILDCARD_BLOCKS)
                ]
            )
        )
        postings.append(
            candidates.filter(~is_oversized).select(
                "shard", blocks.alias("position", "digit"), "fingerprint"
            )
        )
        if not metrics["crowded"]:
            break
        members = candidates.filter(is_oversized)

    index = reduce(DataFrame.union, postings)
    return (
        index.withColumnRenamed("fingerprint", "low")
        .join(
            index.withColumnRenamed("fingerprint", "high"),
            ["shard", "position", "digit"],
        )
        .filter("low < high")
        .groupBy("shard", "low", "high")
        .count()
        .filter(F.col("count") >= _WILDCARD_BLOCKS - max_distance)
        .filter(F.expr("bit_count(low ^ high)") <= max_distance)
        .select("low", "high")
    )


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per row, ``root`` per fingerprint, and representative row key (``leader``) per root."""
    fingerprints = stage(
        docs.select(
            row_key(), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    min_row_key = F.min(
        F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    ).alias("first")
    distinct = stage(fingerprints.groupBy("fingerprint").agg(min_row_key))
    roots = connected_components(
        find_hamming_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return (
        fingerprints,
        members,
        members.groupBy("root").agg(F.min("first")["row_key"].alias("leader")),
    )


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _wildcard_combinations(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose wildcard layouts so that every set of ``max_distance`` positions is covered by one."""
    candidates = list(combinations(range(_FINGERPRINT_BLOCKS), _WILDCARD_BLOCKS))
    uncovered, layouts = set(combinations(range(_FINGERPRINT_BLOCKS), max_distance)), []
    while uncovered:
        layouts.append(
            max(
                candidates,
                key=lambda layout: len(
                    uncovered & set(combinations(layout, max_distance))
                ),
            )
        )
        uncovered -= set(combinations(layouts[-1], max_distance))
    return layouts


def _place(layout: tuple[int, ...], block_bits: int) -> Column:
    """Return a fingerprint's shard key and packed wildcard blocks for the given layout."""
    fixed_blocks = [
        _fingerprint_block(position, block_bits)
        for position in range(_FINGERPRINT_BLOCKS)
        if position not in layout
    ]
    wildcard_blocks = [
        F.shiftleft(_fingerprint_block(position, block_bits), i * block_bits)
        for i, position in enumerate(layout)
    ]
    return F.struct(
        F.xxhash64("shard", F.lit(str(layout)), *fixed_blocks).alias("shard"),
        sum(wildcard_blocks).alias("digits"),
    )


def _fingerprint_block(position: int, block_bits: int) -> Column:
    return F.expr(
        f"shiftrightunsigned(digits, {position * block_bits}) & {(1 << block_bits) - 1}"
    )
