"""Referral chains, referrer influence and graph distance to confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.graph.distance import find_nearest_origin
from vouchlens.operators.graph.forest import trace_to_roots
from vouchlens.operators.graph.pagerank import pagerank
from vouchlens.plans.audit.lookups import STAFF_LABEL, referrals_with
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import pin


def referral_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first referrer, chain root, depth and downline (descendant count).

    Root, depth and downline are null if the person's chain of first referrers contains a cycle.
    """
    candidate = "struct(referral_at IS NULL, referral_at, referral_id, referrer_id)"
    parents = (
        _get_non_self_referrals(open_tables(spark, source))
        .selectExpr(
            f"stack(2, referee_id, {candidate}, referrer_id, NULL) AS (node, claim)"
        )
        .groupBy("node")
        .agg(F.min("claim")["referrer_id"].alias("parent"))
    )
    return trace_to_roots(parents).selectExpr(
        "node AS person_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth",
        "descendants AS downline",
    )


def referrer_influence(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Score each person's influence with PageRank, crediting direct and indirect referrals."""
    referrals = _get_non_self_referrals(open_tables(spark, source))
    edges = pin(
        referrals.selectExpr("referee_id AS src", "referrer_id AS dst").distinct()
    )
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        pagerank(edges, iterations)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS person_id",
            "score AS influence",
            "coalesce(count, 0) AS direct_referees",
        )
    )


def fraud_proximity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the referral hops from each person to the nearest referrer with confirmed fraud."""
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    origins = (
        referrals_with(tables, STAFF_LABEL)
        .filter("label")
        .selectExpr("referrer_id AS node")
    )
    edges = _get_non_self_referrals(tables).selectExpr(
        "referrer_id AS src", "referee_id AS dst"
    )
    return find_nearest_origin(edges, origins).selectExpr(
        "node AS person_id", "hops", "origin AS origin_id"
    )


def _get_non_self_referrals(tables: Tables) -> DataFrame:
    """Return referrals whose referrer and referee are non-null and differ, keeping duplicates."""
    return tables["user_referrals"].filter("referrer_id != referee_id")
