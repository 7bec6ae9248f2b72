"""Prioritized lists of referrals.

Tier 1 (fully valid rewarded referrals) is always included in full. Any remaining quota is filled
from tier 2 (valid referrals without a reward) and then tier 3 (all others), newest first.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.times import month_of
from vouchlens.functions.zones import to_local
from vouchlens.operators.ordered import number_rows
from vouchlens.operators.ranking import fill_quota, top_k_per_group
from vouchlens.plans.audit.local_times import with_zones
from vouchlens.plans.audit.lookups import LEAD
from vouchlens.plans.audit.verdicts import (
    FULLY_VALID,
    VALID_WITHOUT_REWARD,
    classified_referrals,
)
from vouchlens.sources.csv_files import write_csv
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin

# Target number of report rows, as specified by the referral program.
REPORT_QUOTA = 46
PRIORITY_COLUMNS = ("tier", "transaction_at", "referral_at", "referral_id")


def tiered_quota(spark: SparkSession, source: Source, percent: float = 80) -> DataFrame:
    """Return a numbered audit list whose quota is a percentage of all referrals."""
    ranked = tiered_referrals(open_tables(spark, source))
    numbered = number_rows(ranked, priority_order(), "list_position")
    quota = numbered.count() * Fraction(str(percent)) // 100
    return numbered.filter(_is_listed(quota)).select(
        "referral_id", "tier", "list_position"
    )


def club_month_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
) -> DataFrame:
    """Write a priority list for each club and local month as CSV, partitioned by club."""
    classified = with_zones(classified_referrals(open_tables(spark, source), LEAD))
    ranked = with_tier(classified).select(
        "referral_id",
        F.col("referrer_homeclub").alias("club"),
        month_of(to_local("referral_at", "referral_zone")).alias("local_month"),
        "tier",
        "transaction_at",
        "referral_at",
    )
    numbered = number_rows(
        pin(ranked), priority_order(), "list_position", ["club", "local_month"]
    )
    club_lists = pin(
        numbered.filter(_is_listed(quota)).drop("transaction_at", "referral_at")
    )
    output_df = club_lists.withColumn("club_folder", _safe_folder_name("club"))
    write_csv(
        output_df.orderBy("club_folder", "local_month", "list_position"),
        f"{resolve_output_folder(spark, output, 'club_month_reports')}/club_lists",
        partition_by=["club_folder"],
    )
    return club_lists


def review_queue(
    spark: SparkSession, source: Source, size: int = REPORT_QUOTA
) -> DataFrame:
    """Return the newest invalid referrals pending a decision per reason, with backlog counts."""
    tables = open_tables(spark, source)
    labeled_ids = (
        tables["referral_reviews"].filter(F.isnotnull("is_fraud")).select("referral_id")
    )
    pending_review = pin(
        classified_referrals(tables)
        .filter("NOT is_business_logic_valid")
        .select("referral_id", "business_logic_reason", "referral_at")
        .join(labeled_ids.distinct(), "referral_id", "left_anti")
    )
    newest_first = [F.desc_nulls_last("referral_at"), "referral_id"]
    queue = top_k_per_group(
        pending_review, ["business_logic_reason"], newest_first, size, "queue_position"
    )
    # Safe to broadcast: at most one row for each of the six invalid reasons.
    backlog = pending_review.groupBy("business_logic_reason").agg(
        F.count("*").alias("backlog")
    )
    return queue.join(F.broadcast(backlog), "business_logic_reason").select(
        *queue.columns, "backlog"
    )


def tiered_referrals(tables: Tables) -> DataFrame:
    """Return each referral with only the columns that :func:`priority_order` needs."""
    ranked = with_tier(classified_referrals(tables))
    return ranked.select("referral_id", "tier", "transaction_at", "referral_at")


def select_for_report(
    ranked: DataFrame, quota: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Select all of tier 1, then fill each scope's remaining quota. ``ranked`` is read twice."""
    return fill_quota(ranked, F.col("tier") == 1, priority_order(), quota, scope)


def with_tier(classified: DataFrame) -> DataFrame:
    """Add a ``tier`` column derived from each referral's verdict."""
    reason = F.col("business_logic_reason")
    tier = (
        F.when(reason == FULLY_VALID, 1)
        .when(reason == VALID_WITHOUT_REWARD, 2)
        .otherwise(3)
    )
    return classified.withColumn("tier", tier)


def priority_order(prefix: str = "") -> list[Column]:
    """Return the sort keys: tier, newest payment (tiers 1 and 2 only), newest referral, then id.

    Uses :data:`PRIORITY_COLUMNS` with an optional ``prefix``. Timestamps are compared in UTC.
    """
    tier, paid_at, referred_at, referral_id = (
        F.col(prefix + name) for name in PRIORITY_COLUMNS
    )
    return [
        tier.asc(),
        F.when(tier < 3, paid_at).desc_nulls_last(),
        referred_at.desc_nulls_last(),
        referral_id.asc(),
    ]


def _is_listed(quota: int) -> Column:
    return (F.col("tier") == 1) | (F.col("list_position") <= quota)


def _safe_folder_name(club: str) -> Column:
    """Build a folder name safe on any storage. A hash suffix disambiguates similar club names."""
    slug = F.substring(F.regexp_replace(club, "[^A-Za-z0-9]+", "_"), 1, 48)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.hex(F.xxhash64(club))), F.lit("no_club")
    )
