"""Reconciliation of the reward log against the referrals and payments it references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true, names_where
from vouchlens.operators.joins import lookup_join
from vouchlens.plans.audit.entities import latest_log_per_referral
from vouchlens.plans.audit.lookups import PAYMENT, referrals_with
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin


def reward_grant_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned, duplicate or revoked grants, and those with no reward or the wrong payment."""
    tables = open_tables(spark, source)
    granted_payment_id = F.when(
        F.col("is_reward_granted"), F.col("source_transaction_id")
    )
    grant_summary = latest_log_per_referral(
        tables["user_referral_logs"],
        grants=F.count_if("is_reward_granted"),
        lowest_payment=F.min(granted_payment_id),
        highest_payment=F.max(granted_payment_id),
    ).filter("grants > 0")
    referrals = tables.referrals.withColumn("user_referral_id", F.col("referral_id"))

    has_referral = F.isnotnull("referral_id")
    # All grants reference the referral's payment if and only if the min and max ids both match it.
    payments_match = F.expr(
        "lowest_payment <=> transaction_id AND highest_payment <=> transaction_id"
    )
    findings = names_where(
        {
            "unknown_referral": ~has_referral,
            "granted_twice": F.col("grants") > 1,
            "taken_back": ~F.col("is_reward_granted"),
            "no_reward": has_referral & F.isnull("referral_reward_id"),
            "other_payment": has_referral
            & F.isnotnull("lowest_payment")
            & ~payments_match,
        }
    )
    return grant_summary.join(referrals, "user_referral_id", "left").select(
        "user_referral_id", F.explode(findings).alias("finding"), "grants"
    )


def grant_state_at_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paid referral's reward state as of payment time, to detect premature grants."""
    tables = open_tables(spark, source).referrals_where("transaction_id IS NOT NULL")
    paid_referrals = pin(
        referrals_with(tables, PAYMENT).select("referral_id", "transaction_at").dropna()
    )
    logs = (
        tables["user_referral_logs"]
        .filter("user_referral_id IS NOT NULL AND created_at IS NOT NULL")
        .withColumnRenamed("user_referral_id", "referral_id")
    )
    at_or_before_payment = F.col("created_at") <= F.col("transaction_at")
    granted_after_payment = ~at_or_before_payment & F.col("is_reward_granted")
    grant_states = (
        lookup_join(
            logs, paid_referrals, ["referral_id"], spread_by=["id"], how="inner"
        )
        .groupBy("referral_id")
        .agg(
            F.max(
                F.when(
                    at_or_before_payment,
                    F.struct("created_at", "id", "is_reward_granted"),
                )
            ).alias("log"),
            F.min(F.when(granted_after_payment, F.col("created_at"))).alias(
                "next_grant_at"
            ),
        )
    )
    return paid_referrals.join(grant_states, "referral_id", "left").select(
        "referral_id",
        "transaction_at",
        F.col("log.id").alias("log_id"),
        F.col("log.created_at").alias("log_at"),
        is_true("log.is_reward_granted").alias("already_granted"),
        "next_grant_at",
    )
