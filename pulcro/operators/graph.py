"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized in the shared directory until the algorithm ends. A node's neighbours are never
collected in one task: minima are partially aggregated before the shuffle, and joins read materialized
tables, so adaptive query execution can split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.session import materialize, materialize_result

_JUMPS_PER_PASS = 3


@materialize_result
def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``links`` (``node``, ``target``; one per node) to a root, a node with no outgoing edge.

    Returns ``node``, its ``root`` and the number of ``hops``; the last two are null if the path enters a cycle.
    Uses pointer jumping: each iteration quadruples the distance covered and rewrites only unresolved
    paths. If an iteration resolves no path, all remaining paths lead to cycles, because a path to a
    root also contains a node at every shorter distance.
    """
    paths = materialize(
        links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    all_paths, resolved_paths = paths, paths.limit(0)
    while True:
        paths = materialize(_jump_pointers(paths.where("NOT ended"), all_paths))
        all_paths = resolved_paths.unionByName(paths)
        if not paths.selectExpr("any(ended) AND any(NOT ended)").first()[0]:
            return all_paths.selectExpr(
                "node",
                "IF(ended, target, NULL) AS root",
                "IF(ended, hops, NULL) AS hops",
            )
        resolved_paths = all_paths.where("ended")


def _jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    successors = all_paths.toDF("target", "next", "more_hops", "ends_there")
    for _ in range(_JUMPS_PER_PASS):
        paths = paths.join(successors, "target", "left").selectExpr(
            "node",
            "nvl(next, target) AS target",
            "hops + nvl(more_hops, 0) AS hops",
            "nvl(ends_there, true) AS ended",
        )
    return paths


@materialize_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in the undirected ``links`` with its ``root``, the smallest node in its component.

    Each node points to its smallest neighbour, if that is smaller than the node itself. The resulting
    trees are contracted to their roots, and this repeats on the contracted graph until no edges remain.
    """
    edges = _canonicalize_edges(links.select("node", "target"))
    components = (
        edges.selectExpr("explode(array(high, low)) AS node")
        .distinct()
        .withColumn("root", F.col("node"))
    )
    while not edges.isEmpty():
        roots = resolve_roots(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "target")
        )
        components = _contract_nodes(components, "root", roots)
        edges = _canonicalize_edges(
            _contract_nodes(_contract_nodes(edges, "high", roots), "low", roots)
        )
    return components


def _contract_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.selectExpr(f"node AS {column}", "root AS moved_to"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return materialize(ordered.distinct())
