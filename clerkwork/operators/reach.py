"""Sum weights over the nodes reachable from each node, without materializing the full transitive closure.

The graph is decomposed into a forest. A node with in-degree 1 belongs to a tree whose root (``head``)
has several incoming edges, has none, or was chosen to break a cycle. A node's reachable set is then
its own subtree plus the entire trees of some roots. Subtree sums use pointer jumping, with one row per
node. The transitive closure is computed only over *junctions*, where paths to roots branch or merge.
Chains, trees and cycles of any length therefore take a logarithmic number of passes over their nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.graph import compute_transitive_closure
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.workspace import release_staged, stage, stage_measured


def sum_reachable_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each weight over the distinct nodes reachable from each ``node``, excluding the node itself.

    The ``in_ring`` output column flags nodes that are part of a cycle.

    ``nodes`` has one row for each ``node`` that an edge may reference; its other columns are the weights.
    ``edges`` (``source``, ``target``) must be distinct. Both are read more than once and should be staged.
    """
    weight_cols = nodes.drop("node").columns
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("if(count(*) = 1, min(source), null) as parent")
    )
    incoming = stage(incoming)
    with_cycle_roots = incoming.join(
        _find_cycle_roots(incoming).withColumn("cut", F.lit(True)), "node", "left"
    )
    parents = stage(
        with_cycle_roots.selectExpr("node", "if(cut, null, parent) as parent")
    )
    target_roots = parents.filter("parent is null").selectExpr("node as target")
    edges_to_roots = stage(lookup_join(edges, target_roots, ["target"], "semi"))

    endpoints = edges_to_roots.selectExpr(
        "explode(array(source, target)) as node", "1L as ends"
    ).distinct()
    forest = nodes.join(parents, "node", "left").join(endpoints, "node", "left")
    trees = _compute_subtree_sums(
        forest.withColumn("first_end", F.expr("if(ends = 1, node, null)")),
        [*weight_cols, "ends"],
    )
    # Subtrees are nested or disjoint, so the minimum endpoint and the endpoint count identify the endpoint set.
    trees = trees.withColumn(
        "junction", F.expr("if(ends > 0, struct(first_end, ends), null)")
    )

    joined = lookup_join(
        trees.filter("junction is not null"),
        _sum_reachable_trees(trees, edges_to_roots, weight_cols),
        ["junction"],
    )
    all_nodes = joined.unionByName(
        trees.filter("junction is null"), allowMissingColumns=True
    ).fillna(False, ["in_ring"])
    # Avoid double counting: a node in a cycle reaches its own root, whose tree already includes its subtree.
    totals = [
        f"coalesce(beyond.{name}, 0) + if(in_ring, 0, {name}) - own.{name} as {name}"
        for name in weight_cols
    ]
    return all_nodes.selectExpr("node", *totals, "in_ring")


def _find_cycle_roots(parents: DataFrame) -> DataFrame:
    """Return the minimum ``node`` of each cycle of ``parent`` links, i.e. the node that is its own minimum ancestor."""
    pointers = parents.filter("parent is not null").selectExpr(
        "node", "parent as above", "parent as smallest"
    )
    while True:
        ancestors = pointers.selectExpr(
            "node as above", "struct(above, smallest) as ahead"
        )
        jumped = lookup_join(pointers, ancestors, ["above"], "inner").selectExpr(
            "node",
            "ahead.above",
            "ahead.smallest < smallest as fell",
            "least(smallest, ahead.smallest) as smallest",
        )
        jumped, metrics = stage_measured(jumped, fell=F.count_if("fell"))
        release_staged(pointers)
        pointers = jumped
        if not metrics["fell"]:
            return pointers.filter("smallest = node").select("node")


def _compute_subtree_sums(forest: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` and take the minimum ``first_end`` over each node's subtree.

    Each row also has the node's root (``head``) and its original values (``own``). After k iterations,
    a node has aggregated everything fewer than 2**k levels below it and points to its ancestor 2**k levels up.
    """
    own_values_expr = f"struct(parent, {', '.join(sum_cols)}) as own"
    state = forest.selectExpr(
        "node",
        own_values_expr,
        "parent as above",
        "node as head",
        *sum_cols,
        "first_end",
    )
    previous_state = None
    while True:
        state, metrics = stage_measured(state, climbing=F.count("above"))
        release_staged(previous_state)
        previous_state = state
        if not metrics["climbing"]:
            return state.drop("above")
        active = state.filter("above is not null")
        ancestors = state.selectExpr("node as above", "struct(above, head) as ahead")
        jumped = lookup_join(active, ancestors, ["above"], "inner").select(
            "node", "own", "ahead.*", *sum_cols, "first_end"
        )
        state = (
            jumped.unionByName(state.filter("above is null"))
            .unionByName(
                active.selectExpr("above as node", *sum_cols, "first_end"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("own", "above", "head", "first_end")
                ],
                *[F.sum(name).alias(name) for name in sum_cols],
            )
        )


def _sum_reachable_trees(
    trees: DataFrame, edges_to_roots: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Sum the weights of the trees each ``junction`` reaches (``beyond``) and flag whether they include its own."""
    junction_nodes = trees.filter("junction is not null")
    tree_edges = junction_nodes.filter("own.parent is not null").selectExpr(
        "own.parent as source", "node as target"
    )
    edges = edges_to_roots.withColumn("enters", F.lit(True)).unionByName(
        tree_edges, allowMissingColumns=True
    )
    for side in ("source", "target"):
        junctions = junction_nodes.selectExpr(
            f"node as {side}", f"struct(junction, head) as {side}_junction"
        )
        edges = lookup_join(edges, junctions, [side], "inner")
    contracted_edges = edges.filter("enters or source_junction != target_junction")
    closure = compute_transitive_closure(
        contracted_edges.selectExpr(
            "source_junction as source", "target_junction as target"
        )
    )

    roots = junction_nodes.filter("node = head").selectExpr(
        "struct(junction, head) as target", *weight_cols
    )
    return (
        lookup_join(closure, roots, ["target"], "inner")
        .groupBy(F.col("source.junction").alias("junction"))
        .agg(
            F.struct(*[F.sum(name).alias(name) for name in weight_cols]).alias(
                "beyond"
            ),
            F.expr("bool_or(source.head = target.head) as in_ring"),
        )
    )
