"""Verdict metrics: rollups, reward costs, distribution drift and invalid referral patterns."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_columns, all_of, sum_where
from vouchlens.functions.times import month_of, month_or_unknown, month_start
from vouchlens.functions.zones import to_default_zone, to_local
from vouchlens.plans.audit.enrichment import derive_source_category
from vouchlens.plans.audit.layout import FILL_VALUES
from vouchlens.plans.audit.local_times import with_zones
from vouchlens.plans.audit.lookups import LEAD
from vouchlens.plans.audit.verdicts import (
    ALL_REASONS,
    classified_referrals,
    has_granted_days,
    is_invalid,
)
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin

_PATTERN_ATTRIBUTES = (
    "referral_source",
    "referrer_homeclub",
    "transaction_location",
    "transaction_type",
    "referral_reward_id",
)


def verdict_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up verdicts by local month, club and source category, with subtotals per ``depth``."""
    dimensions = {
        "local_month": month_or_unknown(to_local("referral_at", "referral_zone")),
        "club": F.coalesce(
            "referrer_homeclub", F.lit(FILL_VALUES["referrer_homeclub"])
        ),
        "category": F.coalesce(
            derive_source_category(), F.lit(FILL_VALUES["referral_source_category"])
        ),
    }
    has_invalid_reward = is_invalid() & (F.col("num_reward_days") > 0)
    # Dimensions are non-null before the rollup, so a null always marks a subtotal.
    depth = sum_columns(F.isnotnull(dimension).cast("int") for dimension in dimensions)
    return (
        with_zones(classified_referrals(open_tables(spark, source), LEAD))
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            F.count("*").alias("referrals"),
            F.count_if(is_invalid()).alias("invalid"),
            F.count_distinct("referrer_id").alias("referrers"),
            sum_where(has_invalid_reward, "num_reward_days").alias(
                "invalid_reward_days"
            ),
        )
        .select(depth.alias("depth"), "*")
    )


def reward_days_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Sum granted reward days per club and month, with running totals.

    Days granted for invalid referrals are also reported separately.
    """
    # The window runs after aggregation, so each club has one row per month regardless of volume.
    running_window = Window.partitionBy("club").orderBy("grant_month")
    tables = open_tables(spark, source).referrals_where(
        "referral_reward_id IS NOT NULL"
    )
    return (
        classified_referrals(tables)
        .filter(has_granted_days())
        .groupBy(
            F.col("referrer_homeclub").alias("club"),
            month_of(to_default_zone("reward_granted_at")).alias("grant_month"),
        )
        .agg(
            F.count("*").alias("grants"),
            F.sum("num_reward_days").alias("reward_days"),
            sum_where(is_invalid(), "num_reward_days").alias("invalid_days"),
        )
        .withColumns(
            {
                "running_days": F.sum("reward_days").over(running_window),
                "running_invalid_days": F.sum("invalid_days").over(running_window),
            }
        )
    )


def verdict_mix_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of verdict reasons."""
    tables = open_tables(spark, source).referrals_where("referral_at IS NOT NULL")
    reason = F.col("business_logic_reason")
    # Laplace (add-one) smoothing keeps the logarithm finite when a reason is absent in a month.
    smoothed_total = F.count("*") + len(ALL_REASONS)
    shares = F.array(
        *((F.count_if(reason == name) + 1) / smoothed_total for name in ALL_REASONS)
    )
    monthly_shares = pin(
        classified_referrals(tables)
        .groupBy(month_start("referral_at").alias("month"))
        .agg(F.count("*").alias("referrals"), shares.alias("shares"))
    )
    previous_shares = monthly_shares.selectExpr(
        "add_months(month, 1) AS month",
        "referrals AS previous_referrals",
        "shares AS previous",
    )
    psi_terms = F.zip_with(
        "shares", "previous", lambda cur, prev: (cur - prev) * F.ln(cur / prev)
    )
    return monthly_shares.join(previous_shares, "month").select(
        month_of("month").alias("referral_month"),
        "referrals",
        "previous_referrals",
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias("drift"),
    )


def invalid_referral_patterns(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Find frequent combinations of source, clubs, payment type and reward in invalid referrals.

    A null attribute is a wildcard. ``lift`` is the pattern's invalid rate divided by the overall
    invalid rate. Referrals are pre-aggregated, so the cube's 32x fan-out applies only to distinct
    combinations.
    """
    combinations = pin(
        classified_referrals(open_tables(spark, source))
        .groupBy(*_PATTERN_ATTRIBUTES)
        .agg(F.count("*").alias("referrals"), F.count_if(is_invalid()).alias("invalid"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("referrals", "invalid")]
    totals = combinations.agg(*sum_exprs).fillna(0).first()
    min_support = max(
        1, math.ceil(totals["invalid"] * Fraction(str(min_percent)) / 100)
    )
    baseline_rate = F.try_divide(F.lit(totals["invalid"]), F.lit(totals["referrals"]))
    return (
        combinations.cube(*_PATTERN_ATTRIBUTES)
        .agg(*sum_exprs, _is_pattern().alias("is_pattern"))
        .filter(F.col("is_pattern") & (F.col("invalid") >= min_support))
        .withColumn("lift", F.col("invalid") / F.col("referrals") / baseline_rate)
        .drop("is_pattern")
    )


def _is_pattern() -> Column:
    """Check that a cube row groups by at least one attribute and no grouped value is null."""
    has_grouped_attribute = F.grouping_id() < 2 ** len(_PATTERN_ATTRIBUTES) - 1
    return has_grouped_attribute & all_of(
        (F.grouping(name) == 1) | F.isnotnull(name) for name in _PATTERN_ATTRIBUTES
    )
