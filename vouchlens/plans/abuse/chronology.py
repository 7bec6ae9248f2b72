"""Detection of downstream events that are timestamped before their referral."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.times import seconds_between
from vouchlens.plans.audit.lookups import PAYMENT, Lookup, referrals_with
from vouchlens.sources.tables import Source, Tables, open_tables

# Maps each downstream event type to the column that holds its earliest timestamp.
_EVENTS = {
    "payment": "transaction_at",
    "update": "updated_at",
    "reward_check": "first_checked_at",
    "staff_review": "first_reviewed_at",
}


def events_before_referral(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments, updates, reward checks and staff reviews that predate their referral.

    Returns one row per referral and ``event`` type, for the earliest event of that type. A
    sub-second difference suggests clock skew; days suggest a referral entered retroactively.
    """
    enriched_referrals = referrals_with(
        open_tables(spark, source).referrals_where("referral_at IS NOT NULL"),
        _earliest_event_lookup(
            "user_referral_logs", "user_referral_id", "created_at", "first_checked_at"
        ),
        _earliest_event_lookup(
            "referral_reviews", "referral_id", "reviewed_at", "first_reviewed_at"
        ),
        PAYMENT,
    )
    event_times = [F.col(column).alias(event) for event, column in _EVENTS.items()]
    return (
        enriched_referrals.unpivot(
            ["referral_id", "referrer_id", "referral_at"],
            event_times,
            "event",
            "event_at",
        )
        .filter("event_at < referral_at")
        .withColumn(
            "seconds_early", seconds_between("event_at", "referral_at").cast("double")
        )
    )


def _earliest_event_lookup(
    table: str, key: str, timestamp_col: str, output_col: str
) -> Lookup:
    def get_earliest_events(tables: Tables) -> DataFrame:
        per_referral = tables[table].groupBy(
            *tables.scope, F.col(key).alias("referral_id")
        )
        return per_referral.agg(F.min(timestamp_col).alias(output_col))

    return Lookup(table, "referral_id", get_earliest_events)
