"""Approximate metrics per club."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.text import strip
from vouchlens.functions.times import date_of, periods_between
from vouchlens.operators.profiling import SKETCH_PRECISION
from vouchlens.plans.audit.lookups import PAYMENT, REFERRER, referrals_with
from vouchlens.sources.tables import Source, open_tables

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_payment_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the referral-to-payment lag for each club, in milliseconds."""
    tables = open_tables(spark, source).referrals_where("transaction_id IS NOT NULL")
    lag = periods_between("referral_at", "transaction_at", timedelta(milliseconds=1))
    quantiles = F.percentile_approx(
        "lag", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        referrals_with(tables, PAYMENT)
        .filter("referral_at IS NOT NULL AND transaction_at IS NOT NULL")
        .select(strip("transaction_location").alias("club"), lag.alias("lag"))
        .groupBy("club")
        .agg(
            F.count("*").alias("referrals"),
            F.min("lag").alias("min_ms"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
    )


def approx_rolling_referees(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the rolling 30-day and cumulative distinct referee counts for each club.

    Builds one HyperLogLog sketch per club and day, then merges the sketches over each window.
    """
    tables = open_tables(spark, source).referrals_where(
        "referral_at IS NOT NULL AND referee_id IS NOT NULL"
    )
    daily_sketches = (
        referrals_with(tables, REFERRER)
        .withColumns(
            {
                "club": F.col("referrer_homeclub"),
                "referral_date": date_of("referral_at"),
            }
        )
        .groupBy("club", "referral_date")
        .agg(
            F.count("*").alias("referrals"),
            F.hll_sketch_agg(F.xxhash64("referee_id"), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )
    club_window = Window.partitionBy("club").orderBy(F.unix_date("referral_date"))

    def estimate_referees(start_offset: int) -> Column:
        frame = club_window.rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame))

    return daily_sketches.select(
        "club",
        "referral_date",
        "referrals",
        estimate_referees(-29).alias("referees_30_days"),
        estimate_referees(Window.unboundedPreceding).alias("referees_to_date"),
    )
