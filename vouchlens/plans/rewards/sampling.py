"""Monetary-unit sampling of granted rewards for manual review, with reward days as the unit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.ordered import RunningSum, with_running_measures
from vouchlens.plans.audit.lookups import GRANT, REFERRER, REWARD, referrals_with
from vouchlens.plans.audit.verdicts import has_granted_days
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import pin


def reward_audit_sample(
    spark: SparkSession, source: Source, first_drawn: int = 37, interval: int = 100
) -> DataFrame:
    """Return a deterministic, systematic sample of granted rewards, weighted by reward days.

    Granted days are numbered from 1, ordered by club (nulls last), grant time and referral id, so
    each reward covers a contiguous range starting at ``first_day``. Day ``first_drawn`` and every
    ``interval``-th day after it are sampled. ``hits`` counts the sampled days in a reward's range,
    and ``represented_days`` is the number of population days they represent. Past the starting
    point, a reward of at least ``interval`` days is always selected.
    """
    if first_drawn < 1 or interval < 1:
        raise ValueError(
            "Days are numbered from 1, and the interval is at least one day."
        )

    def count_hits_through(day: Column) -> Column:
        full_intervals = F.call_function("div", day - first_drawn, F.lit(interval))
        return F.when(day < first_drawn, 0).otherwise(full_intervals + 1)

    tables = open_tables(spark, source).referrals_where(
        "referral_reward_id IS NOT NULL"
    )
    grants = (
        referrals_with(tables, GRANT, REWARD, REFERRER)
        .filter(has_granted_days())
        .withColumnRenamed("referrer_homeclub", "club")
        .select("referral_id", "club", "reward_granted_at", "num_reward_days")
    )
    order_by = [F.asc_nulls_last("club"), "reward_granted_at", "referral_id"]
    running_totals = with_running_measures(
        pin(grants), [], order_by, {"last_day": RunningSum("num_reward_days")}
    )
    days_before = F.col("last_day") - F.col("num_reward_days")
    hits = count_hits_through(F.col("last_day")) - count_hits_through(days_before)
    return running_totals.filter(hits > 0).select(
        *grants.columns,
        (days_before + 1).alias("first_day"),
        hits.alias("hits"),
        (hits * interval).alias("represented_days"),
    )
