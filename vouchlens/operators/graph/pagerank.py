"""PageRank with a fixed number of iterations.

After any number of iterations, the scores are a weighted sum of "walks". Walk k is the mass at each
node after propagating one unit from every node along the edges k times. The weights depend only on
each walk's total mass. Walk k involves only the nodes at the end of a path of length k, so on a
graph that is mostly shallow trees, later iterations process a small fraction of the nodes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.core import Graph, edges_from
from vouchlens.operators.joins import lookup_join
from vouchlens.workspace import RollingCheckpoint, pin_and_count

_STEPS_PER_JOB = 5


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``. Scores start uniform and always sum to 1.

    A node splits its score among its outgoing edges; a dangling node splits it among all nodes.
    ``edges`` must be distinct and is read more than once.
    """
    nodes, node_count = pin_and_count(
        edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    )
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    walks = _propagate_walks(edges, nodes, iterations)
    totals = dict(walks.groupBy("length").sum("amount").collect())
    weights = F.lit(_walk_weights(totals, node_count, iterations, damping))
    score = F.sum(F.col("amount") * F.get(weights, "length"))
    return walks.groupBy("node").agg(score.alias("score"))


def _propagate_walks(edges: DataFrame, nodes: DataFrame, max_length: int) -> DataFrame:
    """Return the non-zero mass (``amount``) at each ``node`` for each walk ``length``."""
    transition_probs = edges.groupBy("src").agg((1 / F.count("*")).alias("share"))
    weighted_edges = lookup_join(
        edges, transition_probs, ["src"], spread_by=["dst"], how="inner"
    )
    incoming_mass = F.sum(F.col("amount") * F.col("share")).alias("amount")
    walk = nodes.withColumn("amount", F.lit(1.0))
    walks = [walk.withColumn("length", F.lit(0))]

    checkpoint = RollingCheckpoint()
    graph = Graph(weighted_edges, checkpoint)
    length, steps, active_count = 0, 1, None
    while length < max_length and active_count != 0:
        batch = []
        for _ in range(min(steps, max_length - length)):
            walk = graph.send(walk, incoming_mass)
            length = length + 1
            batch.append(walk.withColumn("length", F.lit(length)))
        pinned, active_count = pin_and_count(
            union_by_name(batch), where=F.col("length") == length
        )
        walks.append(pinned)
        walk = pinned.filter(F.col("length") == length).drop("length")
        if length == 1 or not graph.is_small:
            # A node with no mass now can never receive any again, so prune its outgoing edges.
            graph = Graph(edges_from(graph.edges, walk), checkpoint)
        steps = _STEPS_PER_JOB
    return union_by_name(walks)


def _walk_weights(
    totals: Mapping[int, float], node_count: int, iterations: int, damping: float
) -> list[float]:
    """Compute the weight of each walk length.

    Each iteration extends every walk by one step and redistributes the unpropagated mass uniformly.
    """
    weights = [1 / node_count]
    for _ in range(iterations):
        propagated = sum(
            weight * totals.get(k + 1, 0.0) for k, weight in enumerate(weights)
        )
        weights = [
            (1 - damping * propagated) / node_count,
            *(damping * w for w in weights),
        ]
    return weights
