"""Steps that filter referrals by a single fraud rule, regardless of rule precedence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.verdicts import (
    FULLY_VALID,
    classified_referrals,
    fraud_rules,
)
from vouchlens.sources.tables import Source, open_tables

_EVIDENCE_COLUMNS = (
    "referral_id",
    "referral_at",
    "referral_status",
    "reward_value",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "business_logic_reason",
)


def rule_valid_rewarded(spark: SparkSession, source: Source) -> DataFrame:
    """Return rewarded referrals that pass every check."""
    return _filter_by_rule(spark, source, "valid_1")


def rule_valid_unrewarded(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending or failed referrals that have no reward."""
    return _filter_by_rule(spark, source, "valid_2")


def rule_reward_without_success(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals that have a reward but were not successful."""
    return _filter_by_rule(spark, source, "invalid_1")


def rule_reward_without_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals that have a reward but do not reference a payment."""
    return _filter_by_rule(spark, source, "invalid_2")


def rule_paid_without_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals that led to a payment but have no reward."""
    return _filter_by_rule(spark, source, "invalid_3")


def rule_success_without_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Return successful referrals that have no reward."""
    return _filter_by_rule(spark, source, "invalid_4")


def rule_transaction_before_referral(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals whose payment timestamp precedes the referral timestamp."""
    return _filter_by_rule(spark, source, "invalid_5")


def referrals_with_reason(
    spark: SparkSession, source: Source, reason: str = FULLY_VALID
) -> DataFrame:
    """Return referrals with the given verdict reason."""
    classified = classified_referrals(open_tables(spark, source))
    return classified.filter(F.col("business_logic_reason") == reason).select(
        *_EVIDENCE_COLUMNS
    )


def _filter_by_rule(spark: SparkSession, source: Source, rule_name: str) -> DataFrame:
    conditions = {rule.name: rule.condition for rule in fraud_rules()}
    classified = classified_referrals(open_tables(spark, source))
    return classified.filter(conditions[rule_name]).select(*_EVIDENCE_COLUMNS)
