"""Reliability of the staff decisions used as ground truth for rules and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.lookups import Lookup
from vouchlens.plans.audit.verdicts import classified_referrals
from vouchlens.sources.tables import Source, Tables, open_tables

# Transitions between the first and last fraud label of a referral reviewed more than once.
_DECISION_TRANSITIONS = {
    "stayed_fraud": "at_first AND at_last",
    "cleared_later": "at_first AND NOT at_last",
    "caught_later": "NOT at_first AND at_last",
    "stayed_clear": "NOT at_first AND NOT at_last",
}


def staff_decision_reversals(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often staff reversed their first decision on a referral, per verdict reason.

    Only referrals with multiple decisions are included. ``kappa`` is Cohen's kappa between the
    first and last decisions: 1 is perfect agreement, 0 is chance agreement, and it is null if all
    labels are the same.
    """
    decisions_lookup = Lookup("referral_reviews", "referral_id", _repeated_decisions)
    return (
        classified_referrals(open_tables(spark, source), decisions_lookup)
        .filter(F.isnotnull("at_first"))
        .groupBy("business_logic_reason")
        .agg(
            F.count("*").alias("decided_again"),
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in _DECISION_TRANSITIONS.items()
            ),
        )
        .withColumn(
            "reversal_rate", F.expr("(cleared_later + caught_later) / decided_again")
        )
        .withColumn(
            "kappa",
            _cohens_kappa(
                *(F.col(name).cast("double") for name in _DECISION_TRANSITIONS)
            ),
        )
    )


def _repeated_decisions(tables: Tables) -> DataFrame:
    sort_key = F.struct("reviewed_at", "review_id")
    return (
        tables["referral_reviews"]
        .filter(F.isnotnull("is_fraud"))
        .groupBy(*tables.scope, "referral_id")
        .agg(
            F.min_by("is_fraud", sort_key).alias("at_first"),
            F.max_by("is_fraud", sort_key).alias("at_last"),
            F.count("*").alias("decisions"),
        )
        .filter("decisions > 1")
    )


def _cohens_kappa(
    yes_yes: Column, yes_no: Column, no_yes: Column, no_no: Column
) -> Column:
    denominator = (yes_yes + yes_no) * (yes_no + no_no) + (yes_yes + no_yes) * (
        no_yes + no_no
    )
    return F.try_divide(2 * (yes_yes * no_no - yes_no * no_yes), denominator)
