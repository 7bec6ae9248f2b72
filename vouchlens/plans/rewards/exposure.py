"""Fraud exposure estimates for referrals without a staff label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_where
from vouchlens.plans.audit.lookups import STAFF_LABEL
from vouchlens.plans.audit.verdicts import classified_referrals, has_granted_days
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin

_OBSERVED_METRICS = ("referrals", "decided", "confirmed_fraud", "confirmed_days")


def fraud_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each club's confirmed and expected fraud, in referrals and granted reward days.

    Staff mostly review suspicious referrals, so the overall labelled fraud rate would overstate
    fraud among the rest. Each unlabelled referral is instead weighted by the rate for its verdict
    reason. Selection bias may remain within a reason, so treat the expected totals as an upper
    estimate.
    """
    granted_days = F.when(has_granted_days(), F.col("num_reward_days"))
    strata = pin(
        classified_referrals(open_tables(spark, source), STAFF_LABEL)
        .groupBy(F.col("referrer_homeclub").alias("club"), "business_logic_reason")
        .agg(
            F.count("*").alias("referrals"),
            F.count("label").alias("decided"),
            F.count_if("label").alias("confirmed_fraud"),
            sum_where(F.col("label"), granted_days).alias("confirmed_days"),
            sum_where(F.isnull("label"), granted_days).alias("undecided_days"),
        )
    )
    # The rates are safe to broadcast: at most one row for each of the eight reasons.
    return (
        strata.join(F.broadcast(_smoothed_fraud_rates(strata)), "business_logic_reason")
        .groupBy("club")
        .agg(
            *map(_sum_column, _OBSERVED_METRICS),
            F.expr(
                "sum(confirmed_fraud + rate * (referrals - decided)) AS expected_fraud"
            ),
            F.expr("sum(confirmed_days + rate * undecided_days) AS expected_days"),
        )
    )


def _smoothed_fraud_rates(strata: DataFrame) -> DataFrame:
    """Compute the fraud ``rate`` per reason, smoothed toward the overall rate.

    Adding one pseudo-observation at the overall rate handles reasons that have no labels.
    """
    prior_rate = strata.selectExpr(
        "coalesce(try_divide(sum(confirmed_fraud), sum(decided)), 0)"
    )
    rate = (F.col("confirmed_fraud") + prior_rate.scalar()) / (F.col("decided") + 1)
    per_reason = strata.groupBy("business_logic_reason").agg(
        *map(_sum_column, _OBSERVED_METRICS)
    )
    return per_reason.select("business_logic_reason", rate.alias("rate"))


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
