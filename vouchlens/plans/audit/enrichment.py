"""Enrich referrals with lookup data, producing one cleaned, denormalized row per referral."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import title_case
from vouchlens.plans.audit.lookups import (
    AUDIT_LOOKUPS,
    LEAD,
    REFERRED_MEMBER,
    REFERRER,
    REWARD,
    referrals_with,
)
from vouchlens.sources.tables import Source, open_tables

ENRICHED_COLUMNS = (
    "referral_id",
    "referral_at",
    "updated_at",
    "referral_source",
    "referral_source_category",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "reward_value",
    "reward_granted_at",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "timezone_transaction",
    "transaction_type",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "is_deleted",
    "timezone_location",
)


def enrich_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and join the seven tables into one row per referral, with timestamps in UTC."""
    joined = referrals_with(open_tables(spark, source), *AUDIT_LOOKUPS)
    return with_descriptive_columns(joined).select(*ENRICHED_COLUMNS)


def referral_reward_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's reward as raw text, a parsed amount and whole days."""
    return referrals_with(open_tables(spark, source), REWARD).select(
        "referral_id", "reward_text", "reward_value", "num_reward_days"
    )


def resolve_referees(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each referee as member, lead, both, unknown or missing, and add current details."""
    joined = referrals_with(open_tables(spark, source), REFERRER, REFERRED_MEMBER, LEAD)
    # These two columns are never null after cleaning, so a null means the join found no match.
    is_member = F.isnotnull("member_is_deleted")
    is_lead = F.isnotnull("lead_status")
    referee_kind = (
        F.when(F.isnull("referee_id"), "missing")
        .when(is_member & is_lead, "both")
        .when(is_member, "member")
        .when(is_lead, "lead")
        .otherwise("unknown")
    )
    return joined.select(
        "referral_id",
        "referee_id",
        referee_kind.alias("referee_kind"),
        "member_name",
        "member_homeclub",
        "member_is_deleted",
        "lead_category",
        "lead_status",
        (F.col("member_homeclub") == F.col("referrer_homeclub")).alias("same_club"),
    )


def derive_source_category() -> Column:
    """Map the referral source to a category. Lead referrals use the lead's own category."""
    source = F.col("referral_source")
    return (
        F.when(source == "User Sign Up", "Online")
        .when(source == "Draft Transaction", "Offline")
        .when(source == "Lead", F.col("lead_category"))
    )


def with_descriptive_columns(joined: DataFrame) -> DataFrame:
    """Add the source category and convert the referee's name and phone to title case."""
    return joined.withColumns(
        {
            "referral_source_category": derive_source_category(),
            "referee_name": title_case("referee_name"),
            "referee_phone": title_case("referee_phone"),
        }
    )
