"""Traversals of chains, trees and graphs as iterative joins, supporting cycles and any depth.

A *pass* runs a few steps in one plan and stages the result on shared storage. Within a pass Spark
shuffles the edges once and reuses them for every step; between passes lineage is truncated, so plans stay
short and a lost executor costs at most the current pass. Node ids may be of any comparable type.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import fanout_join, lookup_join, salt_hot_keys
from clerkwork.operators.skew import (
    MIN_JOIN_BYTES,
    find_hot_keys,
    can_broadcast,
    meets_size_threshold,
)
from clerkwork.sources.workspace import release_staged, stage, stage_measured

_STEPS_PER_PASS = 5
_SHALLOW_DEPTH = 3 * _STEPS_PER_PASS
_BROADCAST_JUMPS_PER_PASS = 7


def find_terminal_nodes(links: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` to its terminal node, whose ``next`` is null.

    Returns ``node``, ``end``, ``hops`` and each of ``sum_cols`` summed along the path, excluding the
    terminal node. Nodes whose path enters a cycle or references an unknown node are dropped.

    Uses pointer jumping: each node appends the path of the node it currently points to, which doubles
    the distance covered, so a chain of length n takes about log2(n) passes. If the paths can be
    broadcast, further jumps need no shuffle and each pass makes several.
    """
    total_cols = ["hops", *sum_cols]
    paths = links.withColumn("hops", F.lit(1)).selectExpr(
        "node",
        "coalesce(next, node) as end",
        "next is null as arrived",
        *[f"if(next is null, 0, {name}) as {name}" for name in total_cols],
    )
    jump_exprs = [
        "node",
        "ahead.end",
        "ahead.arrived",
        *[f"{name} + ahead.{name} as {name}" for name in total_cols],
    ]
    progress_metrics = {
        "open": F.expr("count_if(not arrived)"),
        "longest": F.expr("max(if(arrived, hops, -1))"),
    }
    hops_covered, previous_pass = 1, None
    while True:
        paths, stats = stage_measured(paths, **progress_metrics)
        release_staged(previous_pass)
        previous_pass = paths
        # Distances to a terminal node are contiguous. If none reaches the current limit, unresolved paths lead into cycles.
        if not stats["open"] or stats["longest"] < hops_covered - 1:
            return paths.filter("arrived").drop("arrived")
        jump_table = paths.selectExpr(
            "node as end", f"struct(end, arrived, {', '.join(total_cols)}) as ahead"
        )
        if can_broadcast(jump_table):
            for _ in range(_BROADCAST_JUMPS_PER_PASS):
                paths = paths.join(F.broadcast(jump_table), "end").selectExpr(
                    *jump_exprs
                )
            hops_covered *= _BROADCAST_JUMPS_PER_PASS + 1
        else:
            extended = lookup_join(
                paths.filter("not arrived"), jump_table, ["end"], "inner"
            ).selectExpr(*jump_exprs)
            paths = extended.union(paths.filter("arrived"))
            hops_covered *= 2


def find_shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find shortest paths from ``start_nodes`` (``node``) over ``edges`` (``source``, ``target``, int ``length``).

    Returns each reachable ``node`` once, with ``depth``, the shortest distance from any start node, and
    ``origin``, the smallest start node at that distance. ``edges`` is read once per pass and should be staged.

    Most graphs are shallow and are searched breadth-first. If that converges slowly, the graph likely
    contains chains. A node with one incoming edge has only one predecessor, so such chains are contracted
    with ``find_terminal_nodes``, and the search continues only between start nodes and nodes where paths merge.
    """
    paths, converged = _relax_edges(
        start_nodes.selectExpr("node", "0 as depth", "node as origin"),
        edges,
        _SHALLOW_DEPTH,
    )
    if converged:
        return paths

    in_edges = edges.selectExpr("target as node", "source", "length")
    links = (
        in_edges.unionByName(start_nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("if(count(*) = 1, min(source), null) as next"),
            F.expr("min(length) as stretch"),
        )
    )
    chains = find_terminal_nodes(links, ["stretch"])
    junction_edges = lookup_join(
        in_edges, chains.filter("hops = 0").select("node"), ["node"], "semi"
    )
    contracted_edges = lookup_join(
        junction_edges,
        chains.withColumnRenamed("node", "source"),
        ["source"],
        "inner",
        like=edges,
    )
    paths, _ = _relax_edges(
        paths,
        stage(
            contracted_edges.selectExpr(
                "end as source", "node as target", "stretch + length as length"
            )
        ),
    )
    expanded_paths = lookup_join(
        chains, paths.withColumnRenamed("node", "end"), ["end"], "inner"
    )
    return expanded_paths.selectExpr("node", "depth + stretch as depth", "origin")


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) pairs connected by one or more edges. A node in a cycle reaches itself.

    Each pass extends the longest known paths by every known path, which doubles the distance covered.
    A long chain has quadratically many pairs; to count or sum over them, use ``sum_reachable_weights``.
    """
    closure = (
        edges.select("source", "target").distinct().withColumn("distance", F.lit(1))
    )
    hops_covered = 1
    previous_pass = None
    while True:
        closure, stats = stage_measured(closure, longest=F.max("distance"))
        release_staged(previous_pass)
        previous_pass = closure
        if stats["longest"] != hops_covered:
            return closure.drop("distance")
        prefixes = closure.filter(f"distance = {hops_covered}").selectExpr(
            "source", "target as via"
        )
        suffixes = closure.selectExpr(
            "source as via", "target", f"distance + {hops_covered} as distance"
        )
        extended = fanout_join(prefixes, suffixes, ["via"], "inner").drop("via")
        closure = (
            closure.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        hops_covered *= 2


def find_nearest_nodes(
    start_nodes: DataFrame, adjacency: DataFrame, max_nodes: int
) -> DataFrame:
    """Return the first ``max_nodes`` nodes reachable from each start ``node``, ordered by depth and then id.

    ``adjacency`` holds each ``node`` with the array of its distinct ``targets``. Returns ``start``,
    ``place`` (1-based rank), ``node`` and ``depth``. A traversal that has visited v nodes adds at most
    ``max_nodes - v`` more, and those are among the ``max_nodes`` smallest targets of some node. So both
    the adjacency lists and the traversals stay bounded without changing the result.
    """
    truncated_adjacency = adjacency.select(
        "node", F.slice(F.sort_array("targets"), 1, max_nodes).alias("targets")
    )
    traversals = start_nodes.selectExpr(
        "node as start", "array(named_struct('node', node, 'depth', 0)) as visited"
    )
    finished: list[DataFrame] = []
    for depth in range(1, max_nodes):
        frontier = traversals.selectExpr("start", "visited", "inline(visited)").filter(
            F.col("depth") == depth - 1
        )
        unvisited = F.sort_array(
            F.array_except(F.flatten(F.collect_list("targets")), "visited.node")
        )
        new_visits = F.transform(
            unvisited,
            lambda node: F.struct(node.alias("node"), F.lit(depth).alias("depth")),
        )
        is_active = (F.size("visited") < max_nodes) & F.array_contains(
            "visited.depth", depth
        )
        traversals, stats = stage_measured(
            lookup_join(frontier, truncated_adjacency, ["node"])
            .groupBy("start", "visited")
            .agg(F.slice(F.concat("visited", new_visits), 1, max_nodes).alias("longer"))
            .selectExpr("start", "longer as visited"),
            open=F.count_if(is_active),
        )
        if not stats["open"]:
            break
        finished.append(traversals.filter(~is_active))
        traversals = traversals.filter(is_active)
    visits = reduce(DataFrame.union, finished, traversals).select(
        "start", F.posexplode("visited")
    )
    return visits.selectExpr("start", "pos + 1 as place", "col.node", "col.depth")


def page_rank(
    nodes: DataFrame, adjacency: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` after ``iterations`` steps from a uniform distribution.

    ``adjacency`` holds each ``node`` with the array of its distinct ``targets`` and should be
    staged. A dangling node (one without targets) distributes its score to all nodes.

    Score that does not flow along edges is redistributed uniformly, so the scores are a weighted sum of
    the flows produced by one unit per node after 0, 1, 2 ... steps. The weights are derived from the totals
    of those flows afterwards, so no iteration blocks on a global aggregation.
    """
    flow = nodes.selectExpr("node", "1D as flow", "0 as step")
    staged, unstaged = [], [flow]
    for step in range(1, iterations + 1):
        contributions = flow.join(adjacency, "node").selectExpr(
            "explode(targets) as node", "flow / size(targets) as share"
        )
        flow = contributions.groupBy("node").agg(
            F.sum("share").alias("flow"), F.lit(step).alias("step")
        )
        unstaged.append(flow)
        if step % _STEPS_PER_PASS == 0 or step == iterations:
            staged.append(stage(reduce(DataFrame.union, unstaged)))
            flow = staged[-1].filter(F.col("step") == step)
            unstaged = []

    flows = reduce(DataFrame.union, staged + unstaged)
    flow_by_step = dict(flows.groupBy("step").agg(F.sum("flow")).collect())
    node_count, *totals = [flow_by_step.get(step, 0) for step in range(iterations + 1)]
    weights: list[float] = []
    for _ in range(iterations + 1):
        damped_weights = [damping * weight for weight in weights]
        residual_mass = 1 - sum(
            weight * total for weight, total in zip(damped_weights, totals)
        )
        weights = [residual_mass / max(node_count, 1), *damped_weights]
    return flows.groupBy("node").agg(
        F.sum(F.get(F.lit(weights), "step") * F.col("flow")).alias("score")
    )


def _relax_edges(
    paths: DataFrame, edges: DataFrame, max_steps: int | None = None
) -> tuple[DataFrame, bool]:
    """Repeatedly relax the edges of nodes improved by the previous step. Return the paths and whether they converged.

    Each pass starts from the frontier alone. Nodes from earlier passes are only looked up, to prune
    paths that are no better, and are merged with the new ones once, at the end of the pass.
    """
    out_edges = edges.withColumnRenamed("source", "node")
    hot_keys = (
        find_hot_keys(out_edges, ["node"])
        if meets_size_threshold(MIN_JOIN_BYTES, out_edges)
        else None
    )
    hot_keys = hot_keys and hot_keys.as_partners()
    current_paths = paths.withColumn("step", F.lit(0))
    staged_paths = None
    for step in count(1):
        salted_paths, salted_edges, join_keys = salt_hot_keys(
            current_paths, out_edges, ["node"], hot_keys
        )
        join_condition = " and ".join(
            [f"here.{name} = edge.{name}" for name in join_keys]
            + [f"step = {step - 1}"]
        )
        keep_and_extend_expr = f"stack(2, here.node, depth, step, target, depth + length, {step}) as (node, depth, step)"
        candidates = (
            salted_paths.alias("here")
            .join(salted_edges.alias("edge"), F.expr(join_condition), "left")
            .selectExpr("origin", keep_and_extend_expr)
        )
        current_paths = _select_shortest_paths(candidates.filter("node is not null"))
        if staged_paths is not None:
            known_paths = staged_paths.selectExpr(
                "node as known_node", "struct(depth, origin) as known_way"
            )
            current_paths = current_paths.join(
                known_paths,
                F.expr("node = known_node and known_way <= struct(depth, origin)"),
                "anti",
            )
        if step % _STEPS_PER_PASS == 0:
            merged = (
                current_paths
                if staged_paths is None
                else _select_shortest_paths(staged_paths.unionByName(current_paths))
            )
            merged, stats = stage_measured(merged, last_improved=F.max("step"))
            release_staged(staged_paths)
            staged_paths = merged
            converged = stats["last_improved"] != step
            if converged or step == max_steps:
                return staged_paths.drop("step"), converged
            current_paths = staged_paths.filter(F.col("step") == step)


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(F.expr("min(struct(depth, origin, step)) as best"))
        .select("node", "best.*")
    )
