"""Predict referral conversion from features available when the referral is created."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import fold
from vouchlens.functions.times import midnight, periods_between
from vouchlens.operators.joins import with_group_totals
from vouchlens.plans.audit.lookups import LEAD, REFERRER, STATUS, referrals_with
from vouchlens.plans.audit.verdicts import FAILED, SUCCESSFUL
from vouchlens.plans.learning.classifier import (
    TEST_START_DATE,
    split_by_time,
    train_and_score,
)
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder, pin

# Smoothing weight: a referrer's mean outcome is shrunk by half at this many labelled referrals.
_TARGET_ENCODING_WEIGHT = 10


def referral_conversion_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Predict each referral's conversion probability so that staff can follow up on pending ones.

    Features are the referral's source and time, the referrer and their club, and the lead's
    category and location. Rewards, payments and update times are excluded to avoid target leakage.
    """
    status = fold("referral_status")
    age_days = periods_between("referral_at", midnight(test_from), timedelta(days=1))
    categoricals = {
        "source": fold("referral_source"),
        "club": F.lower("referrer_homeclub"),
        "lead_category": fold("lead_category"),
        "lead_location": fold("lead_location"),
    }
    examples = pin(
        referrals_with(open_tables(spark, source), STATUS, REFERRER, LEAD)
        .withColumn(
            "label", F.when(status.isin(SUCCESSFUL, FAILED), status == SUCCESSFUL)
        )
        .select(
            "referral_id",
            "label",
            split_by_time(test_from).alias("split"),
            "referrer_id",
            F.isnotnull("referrer_id").alias("has_referrer"),
            # Bounded, so that a mistyped year cannot dominate the fit.
            F.round(F.tanh(age_days / 365), 1).alias("age"),
            *(
                F.coalesce(value, F.lit("")).alias(name)
                for name, value in categoricals.items()
            ),
        )
    )
    folder = resolve_output_folder(spark, output, "referral_conversion_model")
    return train_and_score(
        _target_encode_referrer(examples), "success_chance", folder, effect_size=0.3
    )


def _target_encode_referrer(examples: DataFrame) -> DataFrame:
    """Replace ``referrer_id`` with the referrer's smoothed mean training outcome, from -1 to 1.

    Leave-one-out encoding keeps a referral's own label from leaking into its feature.
    """
    outcomes = examples.withColumn(
        "vote", F.expr("if(split = 'train', if(label, 1, -1), 0)")
    )
    totals = with_group_totals(
        outcomes,
        ["referrer_id"],
        spread_by=["referral_id"],
        balance=F.sum("vote"),
        votes=F.sum(F.abs("vote")),
    )
    encoding = F.expr(
        f"round((balance - vote) / (votes - abs(vote) + {_TARGET_ENCODING_WEIGHT}), 1)"
    )
    return totals.withColumn("track_record", encoding).drop(
        "referrer_id", "vote", "balance", "votes"
    )
