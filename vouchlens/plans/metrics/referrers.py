"""Referrer performance and retention metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_where
from vouchlens.functions.times import month_index, month_of, month_start
from vouchlens.operators.ranking import top_k_per_group
from vouchlens.plans.audit.verdicts import (
    FULLY_VALID,
    INVALID_REASONS,
    classified_referrals,
    fully_valid_referrals,
    is_invalid,
)
from vouchlens.sources.tables import Source, open_tables


def referrer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each referrer's volume, verdicts, reward days and most common violation."""
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    return (
        classified_referrals(tables)
        .groupBy("referrer_id", F.col("referrer_homeclub").alias("club"))
        .agg(
            F.count("*").alias("referrals"),
            F.count_distinct("referee_id").alias("referees"),
            F.count_if(F.col("business_logic_reason") == FULLY_VALID).alias("passed"),
            F.count_if(is_invalid()).alias("invalid"),
            (F.count_if(is_invalid()) / F.count("*")).alias("invalid_rate"),
            sum_where(F.col("num_reward_days") > 0, "num_reward_days").alias(
                "reward_days"
            ),
            _top_invalid_reason().alias("top_invalid_reason"),
            F.min("referral_at").alias("first_at"),
            F.max("referral_at").alias("last_at"),
        )
    )


def top_referrers_per_club(
    spark: SparkSession, source: Source, top_k: int = 3
) -> DataFrame:
    """Return the top referrers per club and month, ranked by fully valid referral count.

    Ties go to the referrer who reached that count first.
    """
    monthly_counts = (
        fully_valid_referrals(open_tables(spark, source))
        .filter(F.isnotnull("referrer_homeclub"))
        .groupBy(
            F.col("referrer_homeclub").alias("club"),
            month_of("referral_at").alias("referral_month"),
            "referrer_id",
        )
        .agg(F.count("*").alias("passed"), F.max("referral_at").alias("last_at"))
    )
    group_cols = ["club", "referral_month"]
    order_by = [F.desc("passed"), "last_at", "referrer_id"]
    top_referrers = top_k_per_group(
        monthly_counts, group_cols, order_by, top_k, "place"
    )
    return top_referrers.select(*group_cols, "place", "referrer_id", "passed")


def referrer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for referrer cohorts, defined by month of first referral."""
    tables = open_tables(spark, source)
    active_months = (
        tables.referral_columns(
            "referrer_id", month_start("referral_at").alias("month")
        )
        .filter("referrer_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("referrer_id", "month")
        .count()
    )
    # Both windows run on aggregated data, so each partition has at most one row per month.
    cohort_size = F.max("active_referrers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("referrer_id"))
        )
        .groupBy(
            month_of("cohort").alias("cohort_month"),
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(F.sum("count").alias("referrals"), F.count("*").alias("active_referrers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_referrers") / F.col("cohort_size"))
    )


def _top_invalid_reason() -> Column:
    """Build an aggregate for the most frequent invalid reason, or null if there is none.

    Ties are broken lexicographically.
    """
    reasons = sorted(INVALID_REASONS)
    counts = F.array(
        *(F.count_if(F.col("business_logic_reason") == name) for name in reasons)
    )
    max_position = F.array_position(counts, F.array_max(counts)).cast("int")
    return F.when(F.array_max(counts) > 0, F.element_at(F.lit(reasons), max_position))
