"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from clerkwork.llm.components import connected_components
from clerkwork.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    make_docs_df,
    get_query_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, session_settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É b",
        "é B",
        "a\xa0b c d",
        "a b c d",
        "x y " * 200_000,
    ]
    for _ in range(4):
        words = prose(rng, 900).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    groups_df = near_duplicate_groups(make_docs_df(spark, enumerate(texts)))
    assert_rows(
        groups_df,
        [
            (doc_id, signed(fingerprints[doc_id]), root)
            for doc_id, root in roots.items()
        ],
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_pairs_in_oversized_shards(spark, distance):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(150)
    }
    fingerprints = sorted(
        map(signed, variants | {base_fingerprint ^ low_bits for low_bits in range(40)})
    )
    pairs_df = find_hamming_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        max_shard=6,
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_rows(pairs_df.distinct(), expected)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_pairs(spark.range(1).toDF("fingerprint"), 4)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    pairs = [
        *zip(path, path[1:]),
        *[(leaf, 999) for leaf in range(500, 600)],
        (700, 701),
        (701, 702),
        (700, 702),
    ]
    edges = [tuple(sorted(pair)) for pair in pairs]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "low long, high long")
    )
    assert_rows(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, capsys):
    a, b, c = (prose(random.Random(seed), 40) for seed in range(3))
    uppercase_a = a.encode().upper().decode()
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, uppercase_a),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "fingerprint", "leader")
    deduplicated_df = drop_near_duplicates(docs)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Exchange"
            not in get_query_plan(deduplicated_df, capsys).partition("Join")[0]
        )
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(5, a), (5, b), (None, c), (8, "")]
    )
    groups_df = near_duplicate_groups(docs).drop("fingerprint")
    assert_rows(
        groups_df,
        [
            (5, 5),
            (5, 5),
            (None, 5),
            (7, 5),
            (5, 5),
            (None, None),
            (None, None),
            (9, 8),
            (8, 8),
        ],
    )
