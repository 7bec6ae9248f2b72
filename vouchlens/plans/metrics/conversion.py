"""Referral-to-payment and lead-to-member conversion metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import empty_to_null, fold
from vouchlens.functions.times import month_of, periods_between, seconds_between
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import PreviousValue, with_running_measures
from vouchlens.operators.quantiles import exact_median
from vouchlens.operators.skew import find_hot_keys
from vouchlens.plans.audit.enrichment import derive_source_category
from vouchlens.plans.audit.lookups import GRANT, LEAD, PAYMENT, STATUS, referrals_with
from vouchlens.plans.audit.verdicts import is_paid, is_successful
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin


def referral_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals at the payment, success and reward stages, by month and source category.

    Each stage is a subset of the previous one. The median time to pay is exact.
    """
    stages = {
        "with_transaction": F.isnotnull("transaction_id"),
        "paid": is_paid(),
        "successful": is_paid() & is_successful(),
        "granted": is_paid() & is_successful() & F.isnotnull("reward_granted_at"),
    }
    seconds_to_pay = seconds_between("referral_at", "transaction_at")
    referral_stages = pin(
        referrals_with(open_tables(spark, source), GRANT, STATUS, PAYMENT, LEAD).select(
            F.struct(
                month_of("referral_at").alias("referral_month"),
                derive_source_category().alias("referral_source_category"),
            ).alias("cohort"),
            *(condition.alias(stage) for stage, condition in stages.items()),
            F.when(is_paid() & (seconds_to_pay >= 0), seconds_to_pay).alias("wait"),
        )
    )
    counts = referral_stages.groupBy("cohort").agg(
        F.count("*").alias("referrals"),
        *(F.count_if(stage).alias(stage) for stage in stages),
    )
    medians = exact_median(referral_stages, ["cohort"], "wait", "median_seconds_to_pay")
    return counts.join(medians, "cohort", "left").select(
        "cohort.*", "referrals", *stages, "median_seconds_to_pay"
    )


def payment_survival_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier share of referrals still unpaid after each day, per source.

    Referrals without a payment are right-censored at the end of the observation period, which is
    the latest timestamp in the referral or transaction table.
    """
    tables = open_tables(spark, source).referrals_where("referral_at IS NOT NULL")
    timestamps = union_by_name(
        [
            tables["user_referrals"].selectExpr("referral_at AS at"),
            tables["paid_transactions"].selectExpr("transaction_at AS at"),
        ]
    )
    is_converted = is_true(
        is_paid() & (F.col("transaction_at") >= F.col("referral_at"))
    )
    ends_at = F.when(is_converted, F.col("transaction_at")).otherwise(
        timestamps.agg(F.max("at")).scalar()
    )
    age_days = periods_between("referral_at", "ends_at", timedelta(days=1)).cast("int")
    counts_by_age = (
        referrals_with(tables, PAYMENT)
        .withColumn("ends_at", ends_at)
        .groupBy("referral_source", age_days.alias("age_days"))
        .agg(F.count("*").alias("ended"), F.count_if(is_converted).alias("converted"))
    )
    # Window partitions stay small: one row per day of age, regardless of referral volume.
    by_source = Window.partitionBy("referral_source")
    survival_rate = 1 - F.col("converted") / F.col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("ended").over(by_source.orderBy(F.desc("age_days")))
        )
        .filter("converted > 0")
        .withColumn(
            "unpaid_share", F.product(survival_rate).over(by_source.orderBy("age_days"))
        )
        .select("referral_source", "age_days", "at_risk", "converted", "unpaid_share")
    )


def lead_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales status transition counts and shares for referred and non-referred leads."""
    tables = open_tables(spark, source)
    statuses = (
        tables["lead_logs"]
        .select(
            "lead_id", "id", empty_to_null(fold("current_status")).alias("to_status")
        )
        .filter("lead_id IS NOT NULL AND to_status IS NOT NULL")
    )
    lead_keys = ["lead_id"]
    transition_keys = ["from_status", "to_status"]
    hot_keys = find_hot_keys(statuses, lead_keys)
    transitions_per_lead = (
        with_running_measures(
            statuses,
            lead_keys,
            ["id"],
            {"from_status": PreviousValue("to_status")},
            hot=hot_keys,
        )
        .filter("from_status != to_status")
        .groupBy(*lead_keys, *transition_keys)
        .count()
    )
    referred = tables["user_referrals"].selectExpr(
        "referee_id AS lead_id", "true AS referred"
    )
    # Window partitions stay small: one row per destination status.
    total_transitions = F.sum("moves").over(
        Window.partitionBy("referred", "from_status")
    )
    return (
        lookup_join(
            transitions_per_lead,
            referred.distinct(),
            lead_keys,
            spread_by=transition_keys,
            hot=hot_keys,
        )
        .groupBy(is_true("referred").alias("referred"), *transition_keys)
        .agg(F.sum("count").alias("moves"), F.count("*").alias("leads"))
        .withColumn("share", F.col("moves") / total_transitions)
    )
