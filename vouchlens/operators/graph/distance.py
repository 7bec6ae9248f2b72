"""Multi-source breadth-first search.

A naive BFS scans all edges once per hop, up to the longest distance. This implementation prunes
edges into visited nodes as it goes, prunes unreachable components once the frontier becomes sparse,
and adds shortcut edges across chains if the search runs deep.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.components import connected_components
from vouchlens.operators.graph.core import Graph, edges_from, undirected_with_loops
from vouchlens.operators.graph.forest import trace_to_roots
from vouchlens.operators.joins import lookup_join
from vouchlens.workspace import RollingCheckpoint, pin, pin_and_count

_FIRST_STEPS = 4
_LATER_STEPS = 8
# Above this many remaining edges per frontier node, the frontier is considered sparse.
_TENDRIL_RATIO = 1000
# Building the shortcut edges costs about as much as this many single-hop steps.
_SHORTCUT_DEPTH = 36


def find_nearest_origin(input_edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    Ties go to the smallest origin. Edges are undirected, and ``origins`` is a table of ``node``.
    """
    start = origins.distinct().selectExpr(
        "node", "named_struct('hops', 0, 'origin', node) AS best"
    )
    reached, frontier_size = pin_and_count(start)
    results = [reached]
    edges = undirected_with_loops(input_edges).selectExpr(
        "*", "if(src = dst, 0, 1) AS length"
    )

    checkpoint = RollingCheckpoint()
    depth = 0
    steps = _FIRST_STEPS
    all_reachable = False
    while frontier_size:
        frontier = reached.filter(F.col("best.hops") == depth)
        visited = reached.selectExpr("node AS dst")
        remaining_edges = lookup_join(
            edges, visited, ["dst"], spread_by=["src"], how="left_anti"
        )
        graph = Graph(remaining_edges, checkpoint)
        if (
            not (all_reachable or graph.is_small)
            and graph.size > _TENDRIL_RATIO * frontier_size
        ):
            graph = Graph(_reachable_from(graph.edges, frontier), checkpoint)
            all_reachable = True
        if depth >= _SHORTCUT_DEPTH:
            results.append(
                _relax_until_converged(
                    Graph(_build_shortcut_edges(graph.edges), checkpoint), frontier
                )
            )
            break

        distances = _advance_frontier(graph, frontier, steps)
        depth, steps = depth + steps, _LATER_STEPS
        reached, frontier_size = pin_and_count(
            distances, where=F.col("best.hops") == depth
        )
        results.append(reached)
        edges = graph.edges
    return union_by_name(results).select("node", "best.*")


def _advance_frontier(graph: Graph, distances: DataFrame, steps: int) -> DataFrame:
    candidate = F.expr(
        "named_struct('hops', best.hops + length, 'origin', best.origin)"
    )
    for _ in range(steps):
        distances = graph.send(distances, F.min(candidate).alias("best"))
    return distances


def _reachable_from(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    components = pin(connected_components(edges))
    leaders = components.join(frontier, "node", "left_semi").select("leader").distinct()
    reachable = lookup_join(
        components, leaders, ["leader"], spread_by=["node"], how="left_semi"
    )
    return edges_from(edges, reachable)


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards, through nodes of in-degree 2, to the nearest branching node.

    Edges out of leaves are dropped first, so they do not count towards their neighbour's in-degree.
    """
    directed = edges.filter("src != dst")
    leaves = _incoming_edges(directed).filter("ways = 1")
    directed = pin(
        lookup_join(directed, leaves, ["src"], spread_by=["dst"], how="left_anti")
    )
    previous_edge = "named_struct('src', if(lowest = dst, highest, lowest), 'dst', src)"
    is_chain_edge = "ways = 2 AND dst IN (lowest, highest)"
    parents = lookup_join(
        directed, _incoming_edges(directed), ["src"], spread_by=["dst"]
    ).selectExpr(
        "struct(src, dst) AS node",
        f"if({is_chain_edge}, {previous_edge}, NULL) AS parent",
    )
    shortcuts = trace_to_roots(parents).selectExpr(
        "root.src", "node.dst", "depth + 1 AS length"
    )
    return shortcuts.filter("src != dst").unionByName(edges.filter("src = dst"))


def _incoming_edges(edges: DataFrame) -> DataFrame:
    min_src = F.min("src").alias("lowest")
    max_src = F.max("src").alias("highest")
    in_degrees = edges.groupBy("dst").agg(F.count("*").alias("ways"), min_src, max_src)
    return in_degrees.withColumnRenamed("dst", "src")


def _relax_until_converged(graph: Graph, frontier: DataFrame) -> DataFrame:
    """Relax edges until convergence, since with unequal lengths a later path can be shorter."""
    checkpoint = RollingCheckpoint()
    distances, change_count = checkpoint.pin_and_count(
        _advance_frontier(graph, frontier, _LATER_STEPS)
    )
    while change_count:
        candidates = _advance_frontier(graph, distances, _LATER_STEPS)
        compared = candidates.join(
            distances.withColumnRenamed("best", "before"), "node", "left"
        )
        pinned, change_count = checkpoint.pin_and_count(
            compared, where=F.expr("NOT (best <=> before)")
        )
        distances = pinned.drop("before")
    return distances
