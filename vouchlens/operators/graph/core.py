"""Shared primitives for the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.operators.sizing import fits_broadcast
from vouchlens.workspace import RollingCheckpoint


class Graph:
    """A pinned edge list with precomputed hot keys, for iterative message passing."""

    def __init__(
        self, edges: DataFrame, checkpoint: RollingCheckpoint | None = None
    ) -> None:
        self.edges, self.size = (checkpoint or RollingCheckpoint()).pin_and_count(edges)
        self.is_small = fits_broadcast(self.edges)
        # A small enough edge list is itself broadcast, in which case hubs cause no join skew.
        self._hubs = find_hot_keys_for_join(self.edges, self.edges, ["src"])

    def send(self, nodes: DataFrame, agg_expr: Column) -> DataFrame:
        """Send each ``node`` row along its edges and aggregate per destination with ``agg_expr``.

        ``nodes`` is read once, so several calls can be chained in one Spark job.
        """
        senders = nodes.withColumnRenamed("node", "src")
        messages = lookup_join(
            self.edges, senders, ["src"], spread_by=["dst"], how="inner", hot=self._hubs
        )
        return messages.groupBy(F.col("dst").alias("node")).agg(agg_expr)

    def spread_minimum(self, labels: DataFrame, steps: int) -> DataFrame:
        """Assign each node the minimum ``label`` within ``steps`` hops. Requires self-loops."""
        for _ in range(steps):
            labels = self.send(labels, F.min("label").alias("label"))
        return labels


def link_by_shared_value(
    node_values: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Link each ``node`` to the smallest node with the same values in ``value_cols``.

    The resulting star connects the same nodes as a clique would, with only one edge per node.
    """
    members = node_values.select("node", *value_cols).distinct()
    centres = (
        members.groupBy(*value_cols)
        .agg(F.min("node").alias("dst"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    hot_keys = find_hot_keys_for_join(node_values, centres, value_cols)
    stars = lookup_join(
        members, centres, value_cols, spread_by=["node"], how="inner", hot=hot_keys
    )
    return stars.filter("node != dst").selectExpr("node AS src", "dst")


def undirected_with_loops(edges: DataFrame) -> DataFrame:
    """Symmetrize and deduplicate edges, adding self-loops so that endpoints retain their state."""
    stack_expr = "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    return edges.filter("src != dst").selectExpr(stack_expr).distinct()


def random_label(node_col: str, seed: int) -> Column:
    """Build a unique node ``label`` that sorts randomly, so no ID ordering is a worst case."""
    priority = F.xxhash64(F.lit(seed), node_col).alias("priority")
    return F.struct(priority, F.col(node_col).alias("node")).alias("label")


def edges_from(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose source is one of the given ``node`` values."""
    sources = nodes.selectExpr("node AS src")
    return lookup_join(edges, sources, ["src"], spread_by=["dst"], how="left_semi")


def attach_to_ends(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add the nodes' ``column`` to edges as ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        values = nodes.selectExpr(
            f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        hot_keys = find_hot_keys_for_join(edges, values, [endpoint])
        joined = lookup_join(
            joined, values, [endpoint], spread_by=[opposite], hot=hot_keys
        )
    return joined


def resolve_leaders(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose successive contractions, each a mapping from ``node`` to ``leader``."""
    composed = levels[-1]
    for level in reversed(levels[:-1]):
        next_leaders = composed.selectExpr("node AS leader", "leader AS next_leader")
        composed = lookup_join(
            level, next_leaders, ["leader"], spread_by=["node"]
        ).selectExpr("node", "coalesce(next_leader, leader) AS leader")
    return composed
