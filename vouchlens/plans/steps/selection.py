"""Steps that deduplicate, number and select rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.joins import lookup_join
from vouchlens.operators.latest import latest_per_key
from vouchlens.operators.ranking import top_k
from vouchlens.plans.audit.entities import latest_log_per_referral
from vouchlens.plans.audit.lookups import PAYMENT, referrals_with
from vouchlens.plans.audit.priority import (
    REPORT_QUOTA,
    select_for_report,
    tiered_referrals,
)
from vouchlens.plans.audit.versions import content_hash, referral_numbers
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin


def newest_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reward log record for each referral, unchanged."""
    return latest_log_per_referral(open_tables(spark, source)["user_referral_logs"])


def dedupe_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate by referral ID, resolving conflicts by latest payment, then latest referral."""
    tables = open_tables(spark, source)
    df = tables["user_referrals"].distinct()
    payments = tables.payments.select("transaction_id", "transaction_at")
    joined = lookup_join(df, payments, ["transaction_id"], spread_by=df.columns)
    order = ["transaction_at", "referral_at", content_hash(df)]
    return latest_per_key(joined, ["referral_id"], order).select(
        *df.columns, "transaction_at"
    )


def numbered_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number assigned to each referral in reports."""
    return referral_numbers(open_tables(spark, source))


def most_recent_referrals(
    spark: SparkSession, source: Source, k: int = REPORT_QUOTA
) -> DataFrame:
    """Return the latest ``k`` referrals by payment time, breaking ties by referral time."""
    joined = referrals_with(open_tables(spark, source), PAYMENT)
    order = [
        F.desc_nulls_last("transaction_at"),
        F.desc_nulls_last("referral_at"),
        "referral_id",
    ]
    return top_k(
        joined.select("referral_id", "transaction_at", "referral_at"), order, k
    )


def report_tiers(
    spark: SparkSession, source: Source, quota: int = REPORT_QUOTA
) -> DataFrame:
    """Return the union of the referrals selected for the report from each priority tier."""
    return select_for_report(pin(tiered_referrals(open_tables(spark, source))), quota)


def referrals_left_out(
    spark: SparkSession, source: Source, quota: int = REPORT_QUOTA
) -> DataFrame:
    """Return the referrals excluded from the report by its quota."""
    ranked = pin(tiered_referrals(open_tables(spark, source)))
    return ranked.join(select_for_report(ranked, quota), "referral_id", "left_anti")
