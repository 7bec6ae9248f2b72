"""Convert report timestamps to the time zone where each event happened."""

from pyspark.sql import DataFrame, SparkSession

from vouchlens.functions.zones import coalesce_zones, to_default_zone, to_local
from vouchlens.plans.audit.lookups import GRANT, LEAD, PAYMENT, REFERRER, referrals_with
from vouchlens.sources.tables import Source, open_tables


def localize_referral_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's four timestamps in local time, with the resolved time zones.

    A recorded zone that is not an IANA name is still returned, but its timestamp stays in UTC.
    """
    joined = referrals_with(open_tables(spark, source), GRANT, PAYMENT, REFERRER, LEAD)
    return with_local_times(joined).select(
        "referral_id",
        "referral_zone",
        "transaction_zone",
        "referral_at",
        "transaction_at",
        "updated_at",
        "reward_granted_at",
    )


def with_zones(enriched: DataFrame) -> DataFrame:
    """Add time zones for the referral (from the referrer's club, else the lead) and the payment."""
    return enriched.withColumns(
        {
            "referral_zone": coalesce_zones("timezone_homeclub", "timezone_location"),
            "transaction_zone": coalesce_zones("timezone_transaction"),
        }
    )


def with_local_times(enriched: DataFrame) -> DataFrame:
    """Add time zones and localize the timestamps. Updates and grants use the default zone."""
    return with_zones(enriched).withColumns(
        {
            "referral_at": to_local("referral_at", "referral_zone"),
            "transaction_at": to_local("transaction_at", "transaction_zone"),
            "updated_at": to_default_zone("updated_at"),
            "reward_granted_at": to_default_zone("reward_granted_at"),
        }
    )
