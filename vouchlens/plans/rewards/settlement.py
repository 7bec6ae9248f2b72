"""Post-audit reward reconciliation: clawbacks and rewards owed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of, is_true
from vouchlens.functions.text import fold
from vouchlens.plans.audit.entities import log_order
from vouchlens.plans.audit.lookups import (
    PAYMENT,
    REFERRER,
    REWARD,
    STAFF_LABEL,
    STATUS,
    referrals_with,
)
from vouchlens.plans.audit.verdicts import (
    classified_referrals,
    has_granted_days,
    is_invalid,
    reward_tests,
)
from vouchlens.sources.tables import Source, Tables, open_tables

# Statuses of reversed payments, normalized for comparison.
_REVERSED_STATUSES = ("refunded", "void")


def reward_clawbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Return granted rewards to claw back, each with its highest-priority cause.

    In priority order, the causes are ``confirmed_fraud``, ``payment_reversed`` and
    ``invalid_verdict``. A non-fraud staff label overrides an invalid verdict, but not a refunded
    or void payment.
    """
    tables = open_tables(spark, source).referrals_where(
        "referral_reward_id IS NOT NULL"
    )
    cause = (
        F.when(F.col("label"), "confirmed_fraud")
        .when(fold("transaction_status").isin(*_REVERSED_STATUSES), "payment_reversed")
        .when(is_invalid() & F.isnull("label"), "invalid_verdict")
    )
    return (
        classified_referrals(tables, STAFF_LABEL)
        .filter(has_granted_days() & cause.isNotNull())
        .select(
            "referral_id",
            "referrer_id",
            F.col("referrer_homeclub").alias("club"),
            "reward_granted_at",
            "num_reward_days",
            "business_logic_reason",
            cause.alias("cause"),
        )
    )


def rewards_owed(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals that are eligible for a reward but have no active grant.

    A referral is eligible if it passes every check of the main validity rule, other than those on
    the reward itself, and staff have not labelled it as fraud. Each payment earns one reward, which
    goes to the earliest eligible referral. Payments that already have an active grant on any
    referral, valid or not, are excluded.

    ``grant_state`` is ``never_granted``, or ``taken_back`` if all previous grants were revoked;
    staff should investigate those before paying out. ``promised_days`` is null if no reward was
    promised.
    """
    tables = open_tables(spark, source)
    candidates = tables.referrals_where(
        "referrer_id IS NOT NULL AND transaction_id IS NOT NULL"
    )
    checks = reward_tests()
    has_reward = checks.pop("rewarded")
    del checks["granted"]
    referral_struct = F.struct(
        "referral_id",
        "referrer_id",
        F.col("referrer_homeclub").alias("club"),
        F.col("transaction_at").alias("earned_at"),
        F.when(has_reward, F.col("num_reward_days")).alias("promised_days"),
    )
    return (
        referrals_with(candidates, STATUS, REWARD, PAYMENT, REFERRER, STAFF_LABEL)
        .filter(all_of(checks.values()) & ~is_true("label"))
        .groupBy("transaction_id")
        .agg(
            F.min_by(referral_struct, F.struct("referral_at", "referral_id")).alias(
                "earliest"
            )
        )
        .join(_granted_payments(tables), "transaction_id", "left")
        .filter(~is_true("stands"))
        .selectExpr(
            "earliest.*",
            "transaction_id",
            "if(stands IS NULL, 'never_granted', 'taken_back') AS grant_state",
        )
    )


def _granted_payments(tables: Tables) -> DataFrame:
    """Return payments referenced by a grant log entry or by a referral that ever had a grant.

    ``stands`` is true if any of the payment's grants is still active.
    """
    logs = (
        tables["user_referral_logs"]
        .filter("is_reward_granted IS NOT NULL")
        .withColumnRenamed("user_referral_id", "referral_id")
    )
    granted_referrals = (
        logs.groupBy("referral_id")
        .agg(
            F.bool_or("is_reward_granted").alias("ever"),
            F.max_by("is_reward_granted", F.struct(*log_order())).alias("stands"),
        )
        .filter("ever")
    )
    log_payments = logs.filter("is_reward_granted").select(
        "referral_id", "source_transaction_id"
    )
    referral_payments = tables["user_referrals"].select("referral_id", "transaction_id")
    return (
        referral_payments.union(log_payments)
        .dropna()
        .distinct()
        .join(granted_referrals, "referral_id")
        .groupBy("transaction_id")
        .agg(F.bool_or("stands").alias("stands"))
    )
