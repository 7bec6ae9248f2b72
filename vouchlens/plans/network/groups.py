"""Detection of rings, cycles and communities that may indicate collusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import normalize_phone
from vouchlens.operators.graph.communities import bounded_communities
from vouchlens.operators.graph.components import connected_components, strong_components
from vouchlens.operators.graph.core import attach_to_ends, link_by_shared_value
from vouchlens.operators.joins import lookup_join, with_group_totals
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import pin


def referral_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of referrers linked by shared referee phones or payments."""
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    identifiers = tables["user_referrals"].selectExpr(
        "referrer_id AS node",
        "stack(2, 'phone', lower(referee_phone), 'payment', transaction_id) AS (kind, value)",
    )
    edges = link_by_shared_value(identifiers.filter("value != ''"), ["kind", "value"])
    counts = (
        tables.referral_columns(F.col("referrer_id").alias("node"))
        .groupBy("node")
        .count()
    )
    rings = with_group_totals(
        pin(connected_components(edges).join(counts, "node")),
        ["leader"],
        spread_by=["node"],
        ring_id=F.min("node"),
        ring_size=F.count("*"),
        ring_referrals=F.sum("count"),
    )
    return rings.selectExpr(
        "node AS referrer_id", "ring_id", "ring_size", "ring_referrals"
    )


def referral_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find referral cycles (strongly connected components) and count the referrals within each."""
    tables = open_tables(spark, source).referrals_where("referrer_id != referee_id")
    endpoint_cols = (
        F.col("referrer_id").alias("src"),
        F.col("referee_id").alias("dst"),
    )
    edges = pin(tables.referral_columns(*endpoint_cols).groupBy("src", "dst").count())
    components = strong_components(edges)
    internal_counts = (
        attach_to_ends(edges, components, "leader")
        .filter("src_leader = dst_leader")
        .groupBy(F.col("src").alias("person_id"), F.col("src_leader").alias("leader"))
        .agg(F.sum("count").alias("made"))
    )
    cycles = with_group_totals(
        pin(internal_counts),
        ["leader"],
        spread_by=["person_id"],
        circle_id=F.min("person_id"),
        circle_size=F.count("*"),
        inner_referrals=F.sum("made"),
    )
    return cycles.select("person_id", "circle_id", "circle_size", "inner_referrals")


def referral_communities(
    spark: SparkSession, source: Source, max_size: int = 100
) -> DataFrame:
    """Partition the graph of people and shared phones into dense, size-limited communities.

    Returns one row per linked person or phone (``node_kind``, ``node_id``). Each community is
    identified by its smallest person id and has at most ``max_size`` nodes. If an account exceeds
    that limit, its referees with no other neighbors overflow into additional communities.
    ``inner_links`` and ``outer_links`` count internal and cross-community edges, which indicates
    how self-contained the community is.
    """
    raw_edges = pin(_build_referral_edges(open_tables(spark, source)), compact=True)
    # Merging and counting shuffle the nodes repeatedly, so use 64-bit hashes to cut shuffle size.
    edges = raw_edges.selectExpr(
        "xxhash64(one) AS src", "xxhash64(other) AS dst", "1L AS weight"
    )
    memberships = pin(bounded_communities(edges, max_size))
    endpoints = attach_to_ends(edges, memberships, "leader").selectExpr(
        "explode(array(src_leader, dst_leader)) AS node",
        "src_leader = dst_leader AS is_inner",
    )
    community_degrees = endpoints.groupBy("node").agg(
        F.count_if("is_inner").alias("inner_ends"), F.count("*").alias("ends")
    )
    ids_by_hash = (
        raw_edges.selectExpr("explode(array(one, other)) AS name")
        .groupBy(F.xxhash64("name").alias("node"))
        .agg(F.collect_set("name").alias("names"))
    )
    nodes = (
        ids_by_hash.join(memberships, "node")
        .join(community_degrees, "node", "left")
        .selectExpr("*", "posexplode(names) AS (place, name)")
    )
    # If ids collide on a leader's hash, assign its counts to only one to avoid double counting.
    count_exprs = (
        f"if(place = 0, {column}, 0) AS {column}" for column in ("inner_ends", "ends")
    )
    communities = with_group_totals(
        pin(nodes.selectExpr("name.*", "leader", *count_exprs), compact=True),
        ["leader"],
        spread_by=["id"],
        community_id=F.min(F.when(F.col("kind") == "person", F.col("id"))),
        first_id=F.min("id"),
        community_size=F.count("*"),
        community_phones=F.count_if(F.col("kind") == "phone"),
        inner_links=F.expr("sum(inner_ends) DIV 2"),
        outer_links=F.expr("sum(ends - inner_ends)"),
    )
    return communities.selectExpr(
        "kind AS node_kind",
        "id AS node_id",
        "coalesce(community_id, 'phone:' || first_id) AS community_id",
        "community_size",
        "community_phones",
        "inner_links",
        "outer_links",
    )


def _build_referral_edges(tables: Tables) -> DataFrame:
    """Build referrer-referee edges, plus edges from both to the referee's phone if it is reused."""
    phone = normalize_phone("referee_phone").alias("phone")
    referrals = pin(
        tables.referral_columns("referrer_id", "referee_id", phone), compact=True
    )
    reused_phones = referrals.groupBy("phone").count().filter("count > 1")
    referrer = "named_struct('kind', 'person', 'id', referrer_id)"
    referee = "named_struct('kind', 'person', 'id', referee_id)"
    shared_phone = "named_struct('kind', 'phone', 'id', if(count > 1, phone, NULL))"
    stack_args = (
        f"{referrer}, {referee}, {referrer}, {shared_phone}, {referee}, {shared_phone}"
    )
    return (
        lookup_join(referrals, reused_phones, ["phone"], spread_by=["referral_id"])
        .selectExpr(f"stack(3, {stack_args}) AS (one, other)")
        .filter("one.id IS NOT NULL AND other.id IS NOT NULL AND one != other")
    )
