"""Connected components of an undirected graph, using the hook-and-contract algorithm."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.graph import find_terminal_nodes
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.workspace import stage_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (``low`` < ``high``) with ``root``, the smallest node in its component.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees to their
    roots. The number of iterations is logarithmic, and a high-degree node costs only a partial aggregation.
    """
    root_mappings = [edges.selectExpr("low as node", "low as end").limit(0)]
    while True:
        edges, metrics = stage_measured(edges.distinct(), remaining=F.count("*"))
        if not metrics["remaining"]:
            return _find_roots(
                reduce(DataFrame.union, root_mappings)
            ).withColumnRenamed("end", "root")
        roots = _find_roots(
            edges.selectExpr("stack(2, low, low, high, low) as (node, end)")
        )
        root_mappings.append(roots)
        for side in ("low", "high"):
            edges = lookup_join(
                edges, roots.toDF(side, f"{side}_root"), [side], "inner"
            )
        edges = edges.filter("low_root != high_root").selectExpr(
            "least(low_root, high_root) as low", "greatest(low_root, high_root) as high"
        )


def _find_roots(parent_candidates: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root, using its smallest ``end`` as its parent. A root is its own parent."""
    parents = parent_candidates.groupBy("node").agg(F.min("end").alias("end"))
    return find_terminal_nodes(
        parents.selectExpr("node", "nullif(end, node) as next")
    ).select("node", "end")
