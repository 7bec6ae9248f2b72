"""What-if analysis of how verdicts change under alternative time-handling rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of
from vouchlens.functions.zones import to_local
from vouchlens.plans.audit.local_times import with_zones
from vouchlens.plans.audit.lookups import LEAD, RULE_LOOKUPS, referrals_with
from vouchlens.plans.audit.verdicts import reward_tests, verdict_reason
from vouchlens.sources.tables import Source, open_tables

# Only these checks of the main valid rule depend on calendar dates; no other rule does.
_DATE_CHECKS = ("same_month", "membership")


def clock_tolerance_impact(
    spark: SparkSession, source: Source, tolerances: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Count referrals by old and new verdict for each clock skew tolerance, in seconds.

    A payment that precedes its referral by at most the tolerance is moved to the referral time.
    """
    paid_at = F.col("transaction_at")
    referred_at = F.col("referral_at")
    earliest = referred_at - F.make_dt_interval(secs="tolerance_seconds")
    adjusted_at = F.when(paid_at.between(earliest, referred_at), referred_at).otherwise(
        paid_at
    )
    return (
        referrals_with(open_tables(spark, source), *RULE_LOOKUPS)
        .withColumn("old_reason", verdict_reason())
        .withColumn("tolerance_seconds", F.explode(F.lit(sorted(set(tolerances)))))
        .withColumn("forgiven_at", adjusted_at)
        .withColumn("new_reason", verdict_reason(paid_at="forgiven_at"))
        .groupBy("tolerance_seconds", "old_reason", "new_reason")
        .agg(F.count("*").alias("referrals"))
    )


def local_calendar_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals whose verdict changes when month and expiry checks use local time."""
    tables = open_tables(spark, source).referrals_where(
        "referral_reward_id IS NOT NULL"
    )
    utc_checks = reward_tests()
    local_checks = reward_tests(calendar=_to_referral_local_time)
    passes_in_utc = all_of(utc_checks[name] for name in _DATE_CHECKS)
    passes_locally = all_of(local_checks[name] for name in _DATE_CHECKS)
    passes_others = all_of(
        check for name, check in utc_checks.items() if name not in _DATE_CHECKS
    )
    return (
        with_zones(referrals_with(tables, *RULE_LOOKUPS, LEAD))
        .filter(passes_others & (passes_in_utc != passes_locally))
        .select(
            "referral_id",
            "referral_zone",
            verdict_reason().alias("utc_reason"),
            verdict_reason(calendar=_to_referral_local_time).alias("local_reason"),
        )
    )


def _to_referral_local_time(utc: str) -> Column:
    return to_local(utc, "referral_zone")
