"""Tests comparing shared operators with plain Spark or Python on data with hot keys, nulls and cycles."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from clerkwork.operators import (
    bloom,
    decision_list,
    graph,
    ordering,
    reach,
    sequences,
    skew,
)
from clerkwork.operators.item_steps import ItemStep, reject, require_fields, run_steps
from clerkwork.operators.joins import fanout_join, lookup_join
from clerkwork.operators.skew import find_hot_keys
from clerkwork.sources.workspace import stage_measured
from tests import plain_crawl
from tests.support import assert_rows, to_multiset, session_settings


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_random_graph(seed: int, num_nodes: int, num_edges: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    adjacency = {node: set() for node in range(num_nodes)}
    for _ in range(num_edges):
        adjacency[rng.randrange(num_nodes)].add(
            rng.choice([0, rng.randrange(num_nodes), rng.randrange(num_nodes)])
        )
    return adjacency


def make_edges_df(spark, adjacency):
    return spark.createDataFrame(
        [(a, b) for a in adjacency for b in adjacency[a]], "source int, target int"
    )


def make_adjacency_df(spark, adjacency):
    return spark.createDataFrame(
        [(a, list(targets)) for a, targets in adjacency.items()],
        "node int, targets array<int>",
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    @pytest.fixture
    def skewed(self, spark):
        return spark.range(3000).selectExpr(
            "case when id % 3 = 0 then 7 when id % 4 = 0 then null else id end as key",
            "id",
        )

    def test_detects_only_skewed_keys(self, spark, skewed):
        assert {row.key for row in find_hot_keys(skewed, ["key"]).table.collect()} == {
            7,
            None,
        }
        assert (
            find_hot_keys(spark.range(3000).selectExpr("id % 100 as key"), ["key"])
            is None
        )

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_lookup_join_matches_native_join_and_balances_partitions(
        self, spark, skewed, how
    ):
        right_df = spark.range(1, 3000, 2).selectExpr("id as key", "-id as found")
        joined_df = lookup_join(skewed, right_df, ["key"], how)
        assert_rows(joined_df, skewed.join(right_df, ["key"], how))
        assert (
            get_max_partition_fraction(joined_df)
            < 0.27
            < get_max_partition_fraction(skewed.join(right_df, ["key"], how))
        )

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_fanout_join_matches_native_join_with_skew_on_either_side(self, spark, how):
        def make_keyed_df(value_column, key_counts):
            keys = [key for key, count in key_counts.items() for _ in range(count)]
            return spark.createDataFrame(
                [(key, n % 97) for n, key in enumerate(keys)],
                f"key string, {value_column} int",
            )

        left_df = make_keyed_df(
            "l",
            {
                "both": 30,
                "left": 900,
                "right": 1,
                None: 30,
                "unmatched": 900,
                "cold": 2,
            },
        )
        right_df = make_keyed_df(
            "r",
            {"both": 30, "left": 1, "right": 900, None: 30, "unwanted": 900, "cold": 2},
        )
        assert_rows(
            fanout_join(left_df, right_df, ["key"], how),
            left_df.join(right_df, ["key"], how),
        )

    def test_fanout_join_balances_cross_product_of_small_groups(self, spark):
        left_df = spark.range(2000).selectExpr("if(id < 100, 0, id) as key", "id as l")
        assert (
            get_max_partition_fraction(
                fanout_join(left_df, left_df.toDF("key", "r"), ["key"])
            )
            < 0.3
        )

    def test_skew_detection_runs_once_per_table_without_executing_joins(self, spark):
        left_df = spark.range(999).selectExpr("id % 2 as key", "id % 3 as other")
        right_df = spark.range(2).toDF("key")
        with patch.object(skew, "_search", wraps=skew._search) as search_spy:
            lookup_join(left_df, right_df, ["key"], "anti")
            chained_df = lookup_join(
                lookup_join(left_df, right_df, ["key"]),
                right_df.toDF("other"),
                ["other"],
                "inner",
            )
        assert [
            skew.plan_contains_join(call.args[0]) for call in search_spy.call_args_list
        ] == [False, False]
        assert chained_df.count() == 666

    def test_rejects_unsupported_join_types(self, skewed):
        with pytest.raises(ValueError, match="full"):
            lookup_join(skewed, skewed, ["key"], "full")

    @pytest.mark.parametrize("misleading_sample", [False, True])
    def test_running_sums_and_lag_cross_partition_boundaries(
        self, skewed, misleading_sample
    ):
        df = skewed.selectExpr("key", "id % 5 as tied", "id")
        sample_df = df.filter("id between 1000 and 1400") if misleading_sample else None
        sums_df = ordering.with_running_sums(
            df,
            ["key"],
            ["tied", "id"],
            {"place": F.lit(1), "total": F.col("id")},
            sample_df,
        )
        expected_sums, expected_lag = [], []
        for _, group_rows in groupby(
            sorted(to_multiset(df), key=lambda row: (row[0] or -1, *row[1:])),
            key=lambda row: row[0],
        ):
            group_rows = list(group_rows)
            ids = [row[2] for row in group_rows]
            expected_sums += [
                (*row, row_number, total)
                for row_number, (row, total) in enumerate(
                    zip(group_rows, accumulate(ids)), 1
                )
            ]
            expected_lag += [
                (*row, previous_id)
                for row, previous_id in zip(group_rows, [None, *ids])
            ]
        assert_rows(sums_df, expected_sums)
        assert_rows(
            ordering.with_lag(df, ["key"], ["tied", "id"], "id", "before", sample_df),
            expected_lag,
        )

    def test_row_number_distributes_single_group_across_partitions(self, spark):
        df = spark.range(20_000).selectExpr("'all' as key", "id")
        assert (
            get_max_partition_fraction(
                ordering.with_row_number(df, ["key"], ["id"], "place")
            )
            < 0.3
        )


def test_find_terminal_nodes_handles_long_chains_cycles_and_dangling_links(
    spark, either_size
):
    chain = [(node, node - 1 if node else None, 2) for node in range(300)]
    unresolvable_links = [
        (1000, 1001, 1),
        (1001, 1002, 1),
        (1002, 1000, 1),
        (1003, 1000, 1),
        (1004, 1004, 1),
        (2000, -5, 1),
        (2001, 2000, 1),
    ]
    links_df = spark.createDataFrame(
        chain + unresolvable_links, "node int, next int, toll int"
    )
    result_df = graph.find_terminal_nodes(links_df, ["toll"]).select(
        "node", "end", "hops", "toll"
    )
    assert_rows(result_df, [(node, 0, node, 2 * node) for node in range(300)])


def test_shortest_paths_pick_nearest_source_and_break_ties_by_lowest_id(
    spark, either_size
):
    chain_to_hub = {node: {node + 1} for node in range(100, 110)} | {
        110: set(range(200, 300))
    }
    assert_shortest_paths(
        spark, make_random_graph(1, 60, 110) | chain_to_hub, [3, 9, 20, 100]
    )


def test_shortest_paths_converge_in_few_iterations_on_long_chains(spark):
    chain = {node: {node + 1} for node in range(100, 1100)}
    branches = {
        150: {151, 400},
        500: {501, 120, 2000},
        2000: {2001},
        2001: {510},
        1100: {100, 7},
    }
    unreachable = {3000: {3001}, 3001: {3000, 800}, 4000: {4001}}
    with patch.object(graph, "stage_measured", wraps=graph.stage_measured) as stage_spy:
        assert_shortest_paths(
            spark,
            make_random_graph(1, 60, 110) | chain | branches | unreachable,
            [3, 100, 2001, 509],
        )
    assert stage_spy.call_count < 15


def assert_shortest_paths(spark, adjacency: dict, sources: list[int]) -> None:
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, depth in plain_crawl.compute_depths(adjacency, [source]).items():
            candidates_by_node[node].append((depth, source))
    edges_df = make_edges_df(spark, adjacency).withColumn("length", F.lit(1))
    result_df = graph.find_shortest_paths(
        spark.createDataFrame(zip(sources + sources), "node int"), edges_df
    )
    assert_rows(
        result_df.select("node", "depth", "origin"),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_shortest_paths_minimize_total_weight_not_hop_count(spark):
    edges = [(0, 9, 50), (9, 10, 1), *[(node, node + 1, 2) for node in range(9)]]
    result_df = graph.find_shortest_paths(
        spark.sql("select 0 as node"),
        spark.createDataFrame(edges, "source int, target int, length int"),
    )
    assert_rows(result_df.filter("node >= 9"), [(9, 18, 0), (10, 19, 0)])


def test_transitive_closure_returns_all_reachable_pairs(spark):
    adjacency = make_random_graph(2, 40, 50) | {
        node: {node + 1} for node in range(100, 140)
    }
    expected = [
        (node, target)
        for node in adjacency
        for target in plain_crawl.compute_depths(adjacency, adjacency[node])
    ]
    assert_rows(
        graph.compute_transitive_closure(make_edges_df(spark, adjacency)), expected
    )


def test_sum_reachable_weights_counts_each_node_once_in_diamonds_and_cycles(
    spark, either_size
):
    adjacency = {}
    for seed in range(12):
        subgraph = make_random_graph(seed, 25, 14 + 3 * seed)
        adjacency |= {
            100 * seed + node: {100 * seed + target for target in targets}
            for node, targets in subgraph.items()
        }
    adjacency |= {
        5001: {5003},
        5003: {5002, 5000},
        5002: {5001},
        5000: {4999, 7},
        4999: set(),
        6000: {6000},
    }
    expected = []
    for node in adjacency:
        reachable = set(plain_crawl.compute_depths(adjacency, adjacency[node]))
        expected.append(
            (node, len(reachable - {node}), sum(reachable - {node}), node in reachable)
        )
    nodes_df = spark.createDataFrame(
        [(node, 1, node) for node in adjacency], "node int, one long, own_id long"
    )
    assert_rows(
        reach.sum_reachable_weights(nodes_df, make_edges_df(spark, adjacency)), expected
    )


def test_sum_reachable_weights_bounds_staged_rows_on_long_chains_and_cycles(spark):
    size, staged_counts = 100_000, []

    def stage_and_count(df, **aggregates):
        df, metrics = stage_measured(df, staged=F.count("*"), **aggregates)
        staged_counts.append(metrics["staged"])
        return df, metrics

    nodes_df = spark.range(2 * size).selectExpr("id as node", "1 as others")
    successor_expr = f"if(node < {2 * size - 1}, node + 1, {size})"
    edges_df = nodes_df.filter(f"node != {size - 1}").selectExpr(
        "node as source", f"{successor_expr} as target"
    )
    with patch.object(reach, "stage_measured", stage_and_count), patch.object(
        graph, "stage_measured", stage_and_count
    ):
        result_df = reach.sum_reachable_weights(nodes_df, edges_df)
    is_correct = f"if(node < {size}, others = {size - 1} - node and not in_ring, others = {size - 1} and in_ring)"
    assert result_df.filter(is_correct).count() == 2 * size
    assert max(staged_counts) == 2 * size and len(staged_counts) < 45


@pytest.mark.parametrize("budget", [1, 6])
def test_nearest_nodes(spark, budget):
    adjacency = (
        make_random_graph(3, 50, 90)
        | {100: set(range(50))}
        | {node: {node + 1} for node in range(200, 210)}
    )
    expected = []
    for source in adjacency:
        ranked_nodes = sorted(
            (depth, node)
            for node, depth in plain_crawl.compute_depths(adjacency, [source]).items()
        )
        expected += [
            (source, rank, node, depth)
            for rank, (depth, node) in enumerate(ranked_nodes[:budget], 1)
        ]
    adjacency_df = make_adjacency_df(spark, adjacency)
    assert_rows(
        graph.find_nearest_nodes(adjacency_df.select("node"), adjacency_df, budget),
        expected,
    )


def test_page_rank_with_dangling_nodes(spark):
    adjacency = make_random_graph(4, 30, 35)
    adjacency_df = make_adjacency_df(spark, adjacency)
    scores = dict(
        graph.page_rank(adjacency_df.select("node"), adjacency_df, 3, 0.85).collect()
    )
    assert scores == pytest.approx(plain_crawl.compute_page_rank(adjacency, 3))


def test_first_gap(spark):
    groups = {
        "gap": [2, 4, 6, 10],
        "even": [1, 2, 3],
        "tie": [0, 5, 6],
        "repeats": [1, 1, 2],
        "one": [4],
        "wide": [-(2**31), 2**31 - 1],
    }
    rows = [
        (name, value, position)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    result_df = sequences.find_first_gap(
        spark.createDataFrame(rows, "name string, value int, id int"),
        "name",
        "value",
        "id",
    )
    assert_rows(
        result_df,
        [
            ("gap", 2, 8, 1),
            ("even", 1, None, 0),
            ("tie", 5, 10, 1),
            ("repeats", 0, 1, 1),
            ("wide", 2**32 - 1, None, 0),
        ],
    )


def test_pair_sum_requires_distinct_values(spark):
    groups = {
        "pair": [1, 3, 9],
        "twins": [2, 2, 0, 0],
        "empty": [None],
        "reversal": [5, -5, None],
    }
    df = spark.createDataFrame(
        [(name, v) for name, values in groups.items() for v in values],
        "name string, value int",
    )
    result_df = sequences.has_pair_summing_to(df, "name", "value", [0, 4])
    expected_matches = {("pair", 4), ("empty", 0), ("reversal", 0)}
    assert_rows(
        result_df,
        [
            (name, target, (name, target) in expected_matches)
            for name in groups
            for target in (0, 4)
        ],
    )


def test_subset_support_enumerates_all_subsets_of_large_baskets(spark):
    baskets = [[], [1, 2, 3], [3, 2, 1, 1], list(range(13))]
    expected = Counter(
        s
        for basket in baskets
        for size in range(14)
        for s in combinations(sorted(set(basket)), size)
    )
    assert_rows(
        sequences.compute_subset_support(
            spark.createDataFrame(zip(baskets), "items array<int>"), "items"
        ),
        expected.items(),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(60_000).selectExpr(
        "id", "concat('https://a.example/', id) as url"
    )
    result_df = bloom.might_contain(
        urls_df, "url", bloom.build_filter(urls_df.filter("id < 30000"), "url"), "maybe"
    )
    assert result_df.filter("id < 30000 and maybe").count() == 30_000
    assert result_df.filter("id >= 30000 and maybe").count() < 0.005 * 30_000


def test_decision_list_predicts_from_most_reliable_feature(spark):
    training_rows = [("night driver", "D")] * 30 + [
        ("odd driver", "O"),
        (None, "O"),
        ("clerk", None),
    ]
    training_rows += [("driver recruiter", "O")] * 9 + [("tie", "B"), ("tie", "A")]
    features = {"title": F.col("title"), "last": F.substring_index("title", " ", -1)}
    rules_df = decision_list.fit(
        spark.createDataFrame(training_rows, "title string, label string"),
        features,
        "label",
    )
    expected = {
        "odd driver": "D",
        "new recruiter": "O",
        "tie": "A",
        "clerk": "D",
        None: "D",
    }
    titles_df = spark.createDataFrame(zip(expected), "title string")
    assert_rows(
        decision_list.predict(titles_df, rules_df, features, "guess"), expected.items()
    )
    assert_rows(
        decision_list.predict(titles_df, rules_df.limit(0), features, "guess"),
        [(title, None) for title in expected],
    )


def test_item_steps_run_by_priority_and_keep_first_rejection_reason(spark):
    items_df = spark.createDataFrame(
        [("a", "x"), ("", "spam"), (None, "x"), ("b", "spam")],
        "url string, text string",
    )
    steps = [
        ItemStep(200, lambda df: reject(df, F.col("text") == "spam", "spam")),
        ItemStep(100, require_fields("url")),
    ]
    assert [row.outcome for row in run_steps(items_df, steps).collect()] == [
        "kept",
        "missing_field",
        "missing_field",
        "spam",
    ]
