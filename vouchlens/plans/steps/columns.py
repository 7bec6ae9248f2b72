"""Steps that conform, derive, fill, profile or export columns."""

from pyspark.sql import DataFrame, SparkSession

from vouchlens.operators.frames import conform_to_schema, prefix_columns
from vouchlens.operators.profiling import profile_tables
from vouchlens.plans.audit.enrichment import (
    derive_source_category,
    with_descriptive_columns,
)
from vouchlens.plans.audit.entities import get_current_members
from vouchlens.plans.audit.layout import FILL_VALUES
from vouchlens.plans.audit.lookups import (
    AUDIT_LOOKUPS,
    GRANT,
    LEAD,
    REWARD,
    referrals_with,
)
from vouchlens.sources.csv_folder import read_csv_table, write_csv_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder


def members_as_referrers(spark: SparkSession, source: Source) -> DataFrame:
    """Return current members with their columns renamed to ``referrer_*``."""
    members = get_current_members(open_tables(spark, source)).drop("id", "snapshots")
    return prefix_columns(members, "referrer_", rename={"user_id": "referrer_id"})


def conformed_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Conform the reward log to the latest export schema, adding missing columns as null."""
    schema = {
        "id": "bigint",
        "referral_id": "string",
        "created_at": "timestamp_ntz",
        "is_reward_granted": "boolean",
        "reward_granted_at": "timestamp_ntz",
    }
    aliases = {
        "referral_id": ["user_referral_id"],
        "is_reward_granted": ["reward_granted"],
    }
    return conform_to_schema(
        open_tables(spark, source)["user_referral_logs"], schema, aliases
    )


def source_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's source and derived source category."""
    return referrals_with(open_tables(spark, source), LEAD).select(
        "referral_id",
        "referral_source",
        derive_source_category().alias("referral_source_category"),
    )


def reward_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's reward amount, number of reward days and grant timestamp."""
    return referrals_with(open_tables(spark, source), GRANT, REWARD).select(
        "referral_id", "reward_value", "num_reward_days", "reward_granted_at"
    )


def filled_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the twelve report columns that have defaults, with nulls filled, for each referral."""
    joined = referrals_with(open_tables(spark, source), *AUDIT_LOOKUPS)
    return (
        with_descriptive_columns(joined)
        .select("referral_id", *FILL_VALUES)
        .fillna(FILL_VALUES)
    )


def profile_table(
    spark: SparkSession, source: Source, table: str = "user_referrals"
) -> DataFrame:
    """Return the data type and exact row, null and distinct counts for each column of a table."""
    return profile_tables({table: open_tables(spark, source)[table]}).drop("slot")


def export_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "user_logs",
) -> DataFrame:
    """Write one audit table as CSV with a header, then read it back and return the result."""
    folder = resolve_output_folder(spark, output, "export")
    write_csv_table(open_tables(spark, source)[table], folder, table)
    return read_csv_table(spark, folder, table)
