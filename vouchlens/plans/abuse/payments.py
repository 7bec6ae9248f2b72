"""Detection of payments claimed by multiple referrals, and claims with no matching payment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import empty_to_null, strip
from vouchlens.functions.times import interval
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    number_rows,
    with_running_measures,
)
from vouchlens.operators.skew import find_hot_keys
from vouchlens.plans.audit.lookups import PAYMENT, REFERRER, referrals_with
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import pin

# Tie-break order for events with the same timestamp on a club's timeline.
_COMES_IN_RANGE, _PAYMENT, _REFERRAL, _GOES_OUT_OF_RANGE = range(4)


def reused_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Find referrals that claim the same payment and number them chronologically."""
    tables = open_tables(spark, source).referrals_where("transaction_id IS NOT NULL")
    claims = pin(
        tables.referral_columns("transaction_id", "referrer_id", "referral_at")
    )
    order_by = [F.isnull("referral_at"), "referral_at", "referral_id"]
    keys = ["transaction_id"]
    reused_payments = (
        claims.groupBy(*keys)
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("referrer_id").alias("referrers"),
            F.min_by("referral_id", F.struct(*order_by)).alias("first_referral_id"),
        )
        .filter("claims > 1")
        .join(PAYMENT.rows(tables).select(*keys, "payment_found"), keys, "left")
    )
    hot_keys = find_hot_keys(claims, keys)
    duplicate_claims = lookup_join(
        claims,
        reused_payments,
        keys,
        spread_by=["referral_id"],
        how="inner",
        hot=hot_keys,
    )
    return number_rows(duplicate_claims, order_by, "claim_no", keys, hot_keys).select(
        "referral_id",
        "transaction_id",
        "claims",
        "referrers",
        "claim_no",
        "first_referral_id",
        is_true("payment_found").alias("payment_found"),
    )


def match_unlinked_payments(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Match each referral with an unknown payment to its club's nearest unclaimed payment in time.

    To avoid a range join, referrals and payments are unioned into one timeline per club. A running
    sum counts the payments in range, and the closer of the previous and next payment is selected.
    """
    tables = open_tables(spark, source).referrals_where("transaction_id IS NOT NULL")
    timeline = pin(
        union_by_name(
            [_unlinked_referrals(tables), _unclaimed_payment_events(tables, within)]
        )
    )
    measures = {
        "candidates": RunningSum("change"),
        "before": PreviousValue("payment"),
        "after": NextValue("payment"),
    }
    with_candidates = with_running_measures(
        timeline, ["club"], ["at", "event", "referral_id"], measures
    )
    is_next_closer = F.expr("before IS NULL OR after.at - at < at - before.at")
    nearest_payment = F.when(is_next_closer, F.col("after")).otherwise(F.col("before"))
    suggested_payment = F.when(F.col("candidates") > 0, nearest_payment)
    return with_candidates.filter(F.col("event") == _REFERRAL).select(
        "referral_id",
        suggested_payment["transaction_id"].alias("suggested_transaction_id"),
        suggested_payment["at"].alias("suggested_at"),
        "candidates",
    )


def _unlinked_referrals(tables: Tables) -> DataFrame:
    return (
        referrals_with(tables, PAYMENT, REFERRER)
        .filter(F.isnull("payment_found"))
        .selectExpr(
            "referrer_homeclub AS club",
            "referral_at AS at",
            f"{_REFERRAL} AS event",
            "0L AS change",
            "referral_id",
        )
    )


def _unclaimed_payment_events(tables: Tables, within: timedelta) -> DataFrame:
    claimed_ids = tables["user_referrals"].select("transaction_id").distinct()
    payments_by_time = (
        tables.payments.join(claimed_ids, "transaction_id", "left_anti")
        .withColumn("club", empty_to_null(strip("transaction_location")))
        .filter("club IS NOT NULL AND transaction_at IS NOT NULL")
        .groupBy("club", F.col("transaction_at").alias("at"))
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.count("*").alias("payments"),
        )
    )
    stack_expr = f"""stack(3,
        at - reach, {_COMES_IN_RANGE}, payments, NULL,
        at, {_PAYMENT}, 0L, struct(at, transaction_id),
        at + reach, {_GOES_OUT_OF_RANGE}, -payments, NULL
    ) AS (at, event, change, payment)"""
    return payments_by_time.withColumn("reach", interval(within)).selectExpr(
        "club", stack_expr
    )
