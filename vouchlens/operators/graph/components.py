"""Connected and strongly connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.core import (
    Graph,
    attach_to_ends,
    resolve_leaders,
    random_label,
    undirected_with_loops,
)
from vouchlens.operators.graph.forest import trace_to_roots
from vouchlens.operators.joins import lookup_join
from vouchlens.workspace import RollingCheckpoint, pin

_STEPS_PER_CONTRACTION = 4
_STEPS_PER_SHORTCUT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's representative as ``leader``.

    Each node takes the minimum random label within a few hops, and the graph is contracted to
    those leaders. It shrinks by a constant factor each time, so a long path takes a logarithmic
    number of iterations.
    """
    checkpoint = RollingCheckpoint()
    levels = []
    while (graph := Graph(undirected_with_loops(edges), checkpoint)).size:
        nodes = graph.edges.filter("src = dst").withColumnRenamed("src", "node")
        labels = nodes.select("node", random_label("node", seed=len(levels)))
        propagated = graph.spread_minimum(labels, _STEPS_PER_CONTRACTION)
        levels.append(pin(propagated.selectExpr("node", "label.node AS leader")))
        edges = attach_to_ends(
            graph.edges.filter("src < dst"), levels[-1], "leader"
        ).selectExpr("src_leader AS src", "dst_leader AS dst")
    return resolve_leaders(levels or [graph.edges.toDF("node", "leader")])


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its strongly connected component's representative as ``leader``.

    Only components of two or more nodes are returned. Each node gets the minimum random label
    among the nodes that reach it and among those it reaches. If the two match, it belongs to that
    label's component. Otherwise it can share a component only with nodes that have the same label
    pair, so all other edges are dropped and the remaining graph is searched again.
    """
    results = [edges.selectExpr("src AS node", "dst AS leader").limit(0)]
    remaining = edges.select("src", "dst").filter("src != dst").distinct()
    checkpoint = RollingCheckpoint()
    for seed in count():
        remaining, edge_count = _trim_acyclic_edges(remaining, checkpoint)
        if not edge_count:
            break
        label_pairs = pin(_propagate_min_labels(remaining, seed))
        resolved = label_pairs.filter(
            "mark.upstream = mark.downstream AND mark.upstream != node"
        )
        results.append(resolved.selectExpr("node", "mark.upstream AS leader"))
        remaining = (
            attach_to_ends(remaining, label_pairs, "mark")
            .filter("src_mark = dst_mark AND src_mark.upstream != src_mark.downstream")
            .select("src", "dst")
        )
    # Leaders are emitted from their members' rows, so singleton components are excluded.
    return (
        union_by_name(results)
        .selectExpr("explode(array(node, leader)) AS node", "leader")
        .distinct()
    )


def _trim_acyclic_edges(
    edges: DataFrame, checkpoint: RollingCheckpoint
) -> tuple[DataFrame, int]:
    """Drop edges that are trivially on no cycle, and return the remaining edges and their count.

    Repeatedly dropping source and sink edges removes high-fanout trees quickly. Once that stops
    halving the edge count, only chains are left of those trees, and the chains that start at a
    source are dropped in one step.
    """
    edges, edge_count = checkpoint.pin_and_count(edges)
    previous_count = 2 * edge_count
    while 0 < 2 * edge_count <= previous_count:
        previous_count = edge_count
        edges, edge_count = checkpoint.pin_and_count(_drop_source_and_sink_edges(edges))
    if 0 < edge_count < previous_count:
        edges, edge_count = checkpoint.pin_and_count(_drop_source_chains(edges))
    return edges, edge_count


def _drop_source_and_sink_edges(edges: DataFrame) -> DataFrame:
    trimmed = edges
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        valid_nodes = edges.select(F.col(opposite).alias(endpoint)).distinct()
        trimmed = lookup_join(
            trimmed, valid_nodes, [endpoint], spread_by=[opposite], how="left_semi"
        )
    return trimmed


def _drop_source_chains(edges: DataFrame) -> DataFrame:
    # A node with multiple incoming edges becomes its own parent, so no chain extends past it.
    parents = (
        edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, way_in)")
        .groupBy("node")
        .agg(F.expr("if(count(way_in) > 1, node, min(way_in)) AS parent"))
    )
    chain_nodes = (
        trace_to_roots(parents).filter("root IS NOT NULL").selectExpr("node AS src")
    )
    return lookup_join(edges, chain_nodes, ["src"], spread_by=["dst"], how="left_anti")


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``mark``: the minimum-label nodes ``upstream`` and ``downstream`` of it.

    The graph and its reverse are searched together, as two layers of one graph. Every few steps, a
    node also takes its label's own label (pointer jumping), which crosses long chains quickly.
    """
    layers = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    with_loops = layers.selectExpr(
        "forward", "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
    )
    node_key = "named_struct('forward', forward, 'id', {0}) AS {0}"
    graph = Graph(
        with_loops.distinct().selectExpr(node_key.format("src"), node_key.format("dst"))
    )
    nodes = graph.edges.filter("src = dst").withColumnRenamed("src", "node")
    labels = current = nodes.select("node", random_label("node.id", seed))

    checkpoint = RollingCheckpoint()
    while True:
        propagated = graph.spread_minimum(labels, _STEPS_PER_SHORTCUT)
        compared = propagated.join(current.withColumnRenamed("label", "before"), "node")
        pinned, change_count = checkpoint.pin_and_count(
            compared, where=F.expr("label != before")
        )
        current = pinned.drop("before")
        if not change_count:
            break
        labels = _take_shortcuts(current)

    upstream = F.expr("max(if(node.forward, label.node, NULL)) AS upstream")
    downstream = F.expr("max(if(node.forward, NULL, label.node)) AS downstream")
    label_pair = F.struct(upstream, downstream).alias("mark")
    return current.groupBy(F.col("node.id").alias("node")).agg(label_pair)


def _take_shortcuts(labels: DataFrame) -> DataFrame:
    pointers = labels.selectExpr(
        "node", "named_struct('forward', node.forward, 'id', label.node) AS owner"
    )
    owners = labels.withColumnRenamed("node", "owner")
    return lookup_join(
        pointers, owners, ["owner"], spread_by=["node"], how="inner"
    ).drop("owner")
