"""Detection of referral volume spikes per referrer and per club."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.text import normalize_phone
from vouchlens.functions.times import date_of, seconds_between
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.ordered import PreviousValue, RunningSum, with_running_measures
from vouchlens.operators.skew import find_hot_keys
from vouchlens.plans.audit.lookups import referrer_clubs
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import pin

BASELINE_DAYS = 28

_IS_ATTRIBUTED = "referrer_id IS NOT NULL AND referral_at IS NOT NULL"
_COUNTERS = ("last_hour", "last_day", "last_30_days", "phones_last_day")


def referrer_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """For each referral, count its referrer's referrals and distinct phones in trailing windows.

    Each sliding count is a running sum over +1 events (window entry) and -1 events (window exit).
    This is linear in a referrer's referral count, whereas a sliding window frame is quadratic. It
    also allows the timeline of the house account, a hot key, to be split into slices.
    """
    tables = open_tables(spark, source).referrals_where(_IS_ATTRIBUTED)
    phone = normalize_phone("referee_phone").alias("phone")
    referrals = pin(tables.referral_columns("referrer_id", "referral_at", phone))
    events = union_by_name(
        [_referral_events(referrals), _phone_events(referrals)]
    ).fillna(0, _COUNTERS)
    measures = {
        **{counter: RunningSum(counter) for counter in _COUNTERS},
        "previous_at": PreviousValue(F.when(F.col("is_reading"), F.col("at"))),
    }
    keys = ["referrer_id"]
    order_by = ["at", "is_reading", "subject"]
    running_totals = with_running_measures(
        events, keys, order_by, measures, hot=find_hot_keys(referrals, keys)
    )
    return running_totals.filter("is_reading").select(
        F.col("subject").alias("referral_id"),
        "referrer_id",
        *_COUNTERS,
        seconds_between("previous_at", "at")
        .cast("bigint")
        .alias("seconds_since_previous"),
    )


def club_volume_spikes(
    spark: SparkSession, source: Source, min_referrals: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when a club's referrals exceed ``factor`` times its prior 28-day daily mean."""
    volume_desc = F.struct(-F.col("referrals"), "referrer_id")
    daily_volume = (
        daily_referrer_volume(open_tables(spark, source))
        .groupBy("club", "referral_date")
        .agg(
            F.min_by("referrer_id", volume_desc).alias("top_referrer_id"),
            F.max("referrals").alias("top_referrals"),
            F.sum("referrals").alias("referrals"),
        )
    )
    # Window partitions stay small: each club has one row per day, regardless of referral volume.
    window = Window.partitionBy("club").orderBy(F.unix_date("referral_date"))
    baseline_total = F.sum("referrals").over(window.rangeBetween(-BASELINE_DAYS, -1))
    history_days = F.datediff("referral_date", F.first("referral_date").over(window))
    return (
        daily_volume.withColumns(
            {"earlier": F.coalesce(baseline_total, F.lit(0)), "age": history_days}
        )
        .filter((F.col("age") >= BASELINE_DAYS) & (F.col("referrals") >= min_referrals))
        .filter(F.col("referrals") * BASELINE_DAYS > F.col("earlier") * factor)
        .select(
            "club",
            "referral_date",
            "referrals",
            (F.col("earlier") / BASELINE_DAYS).alias("baseline"),
            "top_referrer_id",
            "top_referrals",
        )
    )


def daily_referrer_volume(tables: Tables) -> DataFrame:
    """Count referrals per referrer and UTC ``referral_date``, for referrers with a known ``club``.

    Aggregating before the join reduces even the highest-volume referrer to one row per day.
    """
    return (
        tables.referrals_where(_IS_ATTRIBUTED)
        .referral_columns("referrer_id", date_of("referral_at").alias("referral_date"))
        .groupBy("referrer_id", "referral_date")
        .agg(F.count("*").alias("referrals"))
        .join(referrer_clubs(tables).dropna(), "referrer_id")
    )


def _referral_events(referrals: DataFrame) -> DataFrame:
    """Expand each referral into an entry event, a counter read and one exit event per window."""
    stack_expr = """stack(5,
        referral_at, false, 1, 1, 1,
        referral_at, true, 0, 0, 0,
        referral_at + INTERVAL 1 HOUR, false, -1, 0, 0,
        referral_at + INTERVAL 24 HOURS, false, 0, -1, 0,
        referral_at + INTERVAL 720 HOURS, false, 0, 0, -1
    ) AS (at, is_reading, last_hour, last_day, last_30_days)"""
    return referrals.selectExpr("referrer_id", "referral_id AS subject", stack_expr)


def _phone_events(referrals: DataFrame) -> DataFrame:
    """Build entry and exit events that count a phone once until 24 hours after its last use.

    Uses on the same day always form a single interval. Each interval's start is clamped to the end
    of the previous one, so a phone is never double-counted.
    """
    intervals = (
        referrals.filter(F.isnotnull("phone"))
        .groupBy("referrer_id", "phone", date_of("referral_at"))
        .agg(
            F.min("referral_at").alias("enters"),
            F.expr("max(referral_at) + INTERVAL 24 HOURS AS leaves"),
        )
    )
    previous_end = F.lag("leaves").over(
        Window.partitionBy("referrer_id", "phone").orderBy("enters")
    )
    return intervals.withColumn(
        "enters", F.greatest("enters", previous_end)
    ).selectExpr(
        "referrer_id",
        "phone AS subject",
        "stack(2, enters, false, 1, leaves, false, -1) AS (at, is_reading, phones_last_day)",
    )
