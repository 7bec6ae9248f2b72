"""Unsupervised anomaly detection for referrers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_columns
from vouchlens.operators.ordered import number_rows
from vouchlens.plans.learning.signals import referral_signals
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin

# SQL predicates for the behaviours counted per referrer, grouped by category.
_BEHAVIOURS = {
    "timing": {"bursts": "same_hour > 1", "early_payments": "paid_beforehand"},
    "phones": {
        "shared_phones": "phone_uses > 2",
        "repeated_referees": "referee_claims > 2",
        "self_referrals": "self_referral",
    },
    "payments": {
        "reused_payments": "payment_claims > 1",
        "unknown_payments": "unknown_payment",
        "distant_payments": "paid_elsewhere",
    },
    "rewards": {"frequent_rewards": "rewarded", "unearned_rewards": "unearned_reward"},
}


def referrer_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank referrers by anomaly score across timing, phone, payment and reward behaviours.

    A behaviour's score is the log-likelihood ratio of the referrer's rate against the global rate,
    or 0 if it is no higher. Scores are summed per category and then into ``anomaly_score``.
    ``top_habit`` is the highest-scoring behaviour, and ``anomaly_rank`` 1 is the most anomalous.
    Shared phones and payments are counted over all referrals, including those with no referrer.
    """
    behaviours = {
        name: expr for group in _BEHAVIOURS.values() for name, expr in group.items()
    }
    counts = (F.count_if(F.expr(expr)).alias(name) for name, expr in behaviours.items())
    referrers = pin(
        referral_signals(open_tables(spark, source))
        .filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id")
        .agg(F.count("*").alias("referrals"), *counts)
    )
    overall = referrers.agg(
        *(F.sum(name).alias(name) for name in ("referrals", *behaviours))
    )
    totals = overall.fillna(0).first()

    base_rates = {
        name: (totals[name] + 1) / (totals["referrals"] + 2) for name in behaviours
    }
    icc_exprs = (
        _intraclass_correlation(name, base_rates[name]).alias(name)
        for name in behaviours
    )
    correlations = referrers.filter("referrals > 1").agg(*icc_exprs).first()

    scores = {
        name: _weighted_divergence(name, base_rates[name], correlations[name])
        for name in behaviours
    }
    category_scores = {
        f"{category}_score": sum_columns(map(F.col, names))
        for category, names in _BEHAVIOURS.items()
    }
    named_scores = (
        F.expr(f"struct({name} AS score, '{name}' AS name)") for name in behaviours
    )
    top_behaviour = F.greatest(*named_scores)
    scored = referrers.withColumns(scores).select(
        "referrer_id",
        "referrals",
        *(score.alias(name) for name, score in category_scores.items()),
        sum_columns(category_scores.values()).alias("anomaly_score"),
        F.when(top_behaviour["score"] > 0, top_behaviour["name"]).alias("top_habit"),
    )
    return number_rows(scored, [F.desc("anomaly_score"), "referrer_id"], "anomaly_rank")


def _intraclass_correlation(behaviour: str, base_rate: float) -> Column:
    """Build an aggregate that estimates a behaviour's intraclass correlation within referrers.

    Referrers are weighted equally regardless of volume. One standard error is added so that a
    small sample is not taken as evidence that all referrers behave the same.
    """
    count = F.col(behaviour).cast("double")
    total = F.col("referrals").cast("double")
    joint_rate = count * (count - 1) / (total * (total - 1))
    covariance = F.avg(joint_rate - 2 * base_rate * count / total + base_rate**2)
    estimate = F.greatest(covariance / (base_rate * (1 - base_rate)), F.lit(0.0))
    return F.least(estimate + 1 / F.sqrt(F.count("*") + 1), F.lit(1.0))


def _weighted_divergence(
    behaviour: str, base_rate: float, correlation: float
) -> Column:
    """Return a referrer's KL divergence from the base rate, weighted by effective sample size.

    Rates vary between referrers, so each additional referral adds less information. Without this
    correction, the largest accounts would rank highest for small deviations from the average.
    """
    rate = F.col(behaviour) / F.col("referrals")
    effective_size = F.col("referrals") / (1 + (F.col("referrals") - 1) * correlation)
    positive_term = rate * (F.ln(rate) - math.log(base_rate))
    negative_term = F.when(
        rate < 1, (1 - rate) * (F.ln(1 - rate) - math.log1p(-base_rate))
    )
    divergence = positive_term + negative_term.otherwise(0.0)
    return F.when(rate > base_rate, effective_size * divergence).otherwise(0.0)
