"""Size-bounded community detection by greedy modularity merging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.operators.graph.components import connected_components
from vouchlens.operators.graph.core import attach_to_ends, resolve_leaders
from vouchlens.operators.joins import with_group_totals
from vouchlens.operators.ordered import number_rows
from vouchlens.operators.ranking import top_k_per_group
from vouchlens.workspace import RollingCheckpoint, pin, pin_and_count


def bounded_communities(input_edges: DataFrame, max_size: int) -> DataFrame:
    """Return each non-isolated ``node`` with its community's representative as ``leader``.

    Edges are undirected and have a ``weight``. Pendant nodes (those with a single neighbour) are
    merged into that neighbour first. Clusters then merge level by level into their most strongly
    connected neighbour, until no merge can increase modularity without exceeding ``max_size``
    nodes. Modularity is computed per connected component, so components never affect each other.

    No community exceeds ``max_size``. Communities are connected, with one exception: pendants that
    do not fit in their hub's community are grouped into separate overflow communities.
    """
    checkpoint = RollingCheckpoint()
    edges = checkpoint.pin(_deduplicate_edges(input_edges))
    initial_assignments = pin(_merge_pendants(_compute_degrees(edges), max_size))
    edges = checkpoint.pin(_drop_pendant_edges(edges, initial_assignments))
    assignments = _init_clusters(initial_assignments, edges, max_size)
    levels = [initial_assignments]
    while True:
        contracted = checkpoint.pin(_contract(edges, assignments, max_size))
        edges = contracted.selectExpr("one.node AS src", "other.node AS dst", "weight")
        ranked = _rank_bidirectional_edges(contracted)
        # A cluster with no neighbour left to merge with is final and is omitted from later levels.
        clusters = ranked.select("src_rank.*").drop("tie").dropDuplicates(["node"])
        merged = clusters.join(_choose_merges(ranked, max_size), "node", "left")
        assignments, merge_count = pin_and_count(
            merged.withColumn("leader", F.coalesce("leader", "node")),
            where=F.expr("leader != node"),
        )
        if not merge_count:
            return resolve_leaders([level.select("node", "leader") for level in levels])
        levels.append(assignments)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's weighted ``degree`` and, for a pendant, its neighbour as ``only``."""
    adjacency = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)", "weight"
    )
    neighbour = F.when(F.count("*") == 1, F.min("neighbour"))
    return pin(
        adjacency.groupBy("node").agg(
            F.sum("weight").alias("degree"), neighbour.alias("only")
        )
    )


def _merge_pendants(nodes: DataFrame, max_size: int) -> DataFrame:
    """Add each node's ``leader``: itself, its only neighbour, or a sibling pendant on overflow."""
    # In an isolated pair, the node with the smaller ID is the leader.
    mutual = nodes.filter("only < node").selectExpr("only AS node", "node AS only")
    pendants = nodes.filter("only IS NOT NULL").join(
        mutual, ["node", "only"], "left_anti"
    )
    ranked = number_rows(
        pin(pendants.select("node", "only")), ["node"], "place", keys=["only"]
    )
    min_sibling = F.min("node").over(
        Window.partitionBy("only", F.expr(f"place DIV {max_size}"))
    )
    leader = F.when(F.col("place") < max_size, F.col("only")).otherwise(min_sibling)
    assignments = nodes.join(
        ranked.select("node", leader.alias("leader")), "node", "left"
    )
    return assignments.withColumn("leader", F.coalesce("leader", "node"))


def _drop_pendant_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop pendant edges, which allow no merge: each is intra-cluster or ends at a full cluster."""
    pendant_edges = nodes.filter("only IS NOT NULL").selectExpr(
        "least(node, only) AS src", "greatest(node, only) AS dst"
    )
    return edges.join(pendant_edges, ["src", "dst"], "left_anti")


def _init_clusters(
    assignments: DataFrame, edges: DataFrame, max_size: int
) -> DataFrame:
    """Return the cluster ``size`` and ``degree`` and component ``volume`` for each edge endpoint.

    ``volume`` has a lower bound of ``max_size`` squared. At that resolution a single edge keeps two
    sparse halves of a community together, which avoids splitting small components unnecessarily.
    """
    anchor = F.coalesce("only", "node")
    is_member = F.col("leader") == anchor
    clusters = assignments.groupBy(anchor.alias("node")).agg(
        F.count_if(is_member).alias("size"),
        F.sum(F.when(is_member, F.col("degree"))).alias("degree"),
        F.sum("degree").alias("ends"),
    )
    with_component = pin(clusters.join(connected_components(edges), "node"))
    volume = F.greatest(F.sum("ends"), F.lit(max_size**2))
    with_volume = with_group_totals(
        with_component, ["leader"], spread_by=["node"], volume=volume
    )
    return pin(with_volume.drop("leader", "ends")).withColumn("leader", F.col("node"))


def _contract(edges: DataFrame, assignments: DataFrame, max_size: int) -> DataFrame:
    """Return one edge (``one``, ``other``) per adjacent cluster pair that fits in ``max_size``."""
    cluster_window = Window.partitionBy("leader")
    cluster = F.struct(
        F.col("leader").alias("node"),
        F.sum("degree").over(cluster_window).alias("degree"),
        F.sum("size").over(cluster_window).alias("size"),
        "volume",
    )
    endpoints = ("src_cluster", "dst_cluster")
    return (
        attach_to_ends(
            edges, assignments.select("node", cluster.alias("cluster")), "cluster"
        )
        .filter(
            f"src_cluster != dst_cluster AND src_cluster.size + dst_cluster.size <= {max_size}"
        )
        .groupBy(
            F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _rank_bidirectional_edges(contracted: DataFrame) -> DataFrame:
    """Symmetrize the inter-cluster edges and add each endpoint's ``rank`` by weighted degree."""
    symmetric = contracted.selectExpr(
        "stack(2, one, other, other, one) AS (src, dst)", "weight"
    )
    rank = "struct({0}.degree, xxhash64({0}.node) AS tie, {0}.node, {0}.size, {0}.volume) {0}_rank"
    return symmetric.selectExpr(
        "src.node AS src",
        "dst.node AS dst",
        rank.format("src"),
        rank.format("dst"),
        "weight",
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and sum the weights per node pair, with the smaller node as ``src``."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return (
        edges.filter("src != dst")
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )


def _choose_merges(edges: DataFrame, max_size: int) -> DataFrame:
    """Return the clusters that merge at this level, each with its target as ``leader``.

    A cluster proposes a merge only to a higher-ranked one, and a cluster that receives proposals
    does not move, so merges form stars and can run in parallel. A cluster whose edge weight goes
    mostly to lower-ranked ones is deferred until those are resolved. A leader accepts proposals in
    descending order of closeness, up to its remaining capacity.
    """
    # Ratio of observed to expected weight; merging increases modularity when this is above 1.
    closeness = F.expr("weight / src_rank.degree / dst_rank.degree * src_rank.volume")
    preference = F.struct(
        "closeness",
        F.col("dst").alias("leader"),
        F.col("src_rank.size").alias("needs"),
        (max_size - F.col("dst_rank.size")).alias("room"),
    )
    proposals = pin(
        edges.withColumn("closeness", closeness)
        .filter(f"closeness > 1 AND src_rank.size + dst_rank.size <= {max_size}")
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.max(F.when(F.expr("src_rank < dst_rank"), preference)).alias("choice"),
            F.expr("sum(if(src_rank < dst_rank, weight, -weight)) >= 0 AS is_ready"),
        )
        .filter("is_ready")
        .select("node", "choice.*")
    )
    leaders = proposals.selectExpr("leader AS node").distinct()
    eligible = proposals.join(leaders, "node", "left_anti")
    # A leader can accept at most max_size proposals, so the rest need no running total.
    ranked = top_k_per_group(
        eligible, ["leader"], [F.desc("closeness"), "node"], max_size, "place"
    )
    running_size = F.sum("needs").over(Window.partitionBy("leader").orderBy("place"))
    return (
        ranked.withColumn("taken", running_size)
        .filter("taken <= room")
        .select("node", "leader")
    )
