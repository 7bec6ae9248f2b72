"""Masking, coverage and precision of the ordered fraud rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true, names_where
from vouchlens.plans.audit.lookups import STAFF_LABEL
from vouchlens.plans.audit.verdicts import (
    INVALID_REASONS,
    UNMATCHED,
    classified_referrals,
    fraud_rules,
    reward_tests,
)
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin


def masked_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations masked by a higher-priority rule, grouped by the reported reason."""
    reason = F.col("business_logic_reason")
    masked_rules = names_where(
        {
            rule.name: rule.condition & (reason != rule.reason)
            for rule in fraud_rules()
            if rule.reason in INVALID_REASONS
        }
    )
    # Append a null rule to every referral to get each reason's total in the same pass.
    masked_rule_or_null = F.explode(
        F.array_append(masked_rules, F.lit(None).cast("string"))
    )
    reason_total = F.max("referrals").over(Window.partitionBy(reason))
    return (
        classified_referrals(open_tables(spark, source))
        .select(reason, "referrer_id", masked_rule_or_null.alias("hidden_rule"))
        .groupBy(reason, "hidden_rule")
        .agg(
            F.count("*").alias("referrals"),
            F.count_distinct("referrer_id").alias("referrers"),
        )
        .withColumn("share", F.col("referrals") / reason_total)
        .filter(F.isnotnull("hidden_rule"))
    )


def explain_unmatched_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """List the failed checks of the main validity rule for each referral that matched no rule."""
    failures = names_where(
        {name: ~is_true(check) for name, check in reward_tests().items()}
    )
    return (
        classified_referrals(open_tables(spark, source))
        .filter(F.col("business_logic_reason") == UNMATCHED)
        .select("referral_id", failures.alias("failed"))
        .selectExpr(
            "referral_id",
            "explode(failed) AS failed_test",
            "size(failed) AS failed_tests",
        )
    )


def rule_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each verdict reason's fraud rate and share of all fraud, based on staff labels."""
    per_reason = pin(
        classified_referrals(open_tables(spark, source), STAFF_LABEL)
        .groupBy("business_logic_reason")
        .agg(
            F.count("*").alias("referrals"),
            F.count("label").alias("labelled"),
            F.count_if("label").alias("fraud"),
        )
    )
    total_fraud = per_reason.select(F.sum("fraud")).scalar()
    return per_reason.withColumns(
        {
            "fraud_rate": F.try_divide("fraud", "labelled"),
            "share_of_fraud": F.try_divide("fraud", total_fraud),
        }
    )
