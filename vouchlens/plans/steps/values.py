"""Steps that show the result of one cleaning or validation expression alongside its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.parsing import parse_date, parse_flag, parse_timestamp
from vouchlens.functions.text import fold, strip, title_case
from vouchlens.functions.times import not_expired, same_month_after
from vouchlens.functions.zones import coalesce_zones, to_local
from vouchlens.plans.audit.local_times import with_zones
from vouchlens.plans.audit.lookups import (
    LEAD,
    PAYMENT,
    REFERRER,
    REWARD,
    referrals_with,
)
from vouchlens.sources.tables import Source, open_tables


def lead_creation_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each lead snapshot's ``created_at`` as a timestamp and, if date-only, as a date."""
    return open_tables(spark, source)["lead_logs"].select(
        "id",
        "created_at",
        parse_timestamp("created_at").alias("as_timestamp"),
        parse_date("created_at").alias("as_date"),
    )


def lead_wall_clocks_in_utc(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead snapshot's creation time as wall-clock time (zone dropped) and in UTC."""
    utc = parse_timestamp("created_at")
    wall_clock = F.when(utc.isNotNull(), F.col("created_at").try_cast("timestamp_ntz"))
    leads = open_tables(spark, source)["lead_logs"]
    return leads.select(
        "id", wall_clock.alias("wall_clock"), utc.alias("created_at_utc")
    )


def title_cased_referees(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referee's raw and title-cased name."""
    referrals = open_tables(spark, source).referral_columns("referee_name")
    return referrals.withColumn("title_cased", title_case("referee_name"))


def normalized_payment_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's club, status and type, normalized for comparison."""
    return open_tables(spark, source).payments.select(
        "transaction_id",
        strip("transaction_location").alias("club"),
        fold("transaction_status").alias("status"),
        fold("transaction_type").alias("type"),
    )


def reward_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals by raw reward text and parsed amount."""
    joined = referrals_with(open_tables(spark, source), REWARD)
    return joined.groupBy("reward_text", "reward_value").agg(
        F.count("*").alias("referrals")
    )


def referral_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's source time zones and its resolved referral and transaction zones."""
    return with_zones(
        referrals_with(open_tables(spark, source), PAYMENT, REFERRER, LEAD)
    ).select(
        "referral_id",
        "timezone_homeclub",
        "timezone_location",
        "timezone_transaction",
        "referral_zone",
        "transaction_zone",
    )


def local_payment_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's timestamp in UTC and in its local time zone."""
    payments = open_tables(spark, source).payments.select(
        "transaction_id",
        "transaction_at",
        coalesce_zones("timezone_transaction").alias("zone"),
    )
    return payments.withColumn("local_at", to_local("transaction_at", "zone"))


def paid_in_referral_month(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each referral was followed by its payment within the same UTC month."""
    time_columns = ("referral_at", "transaction_at")
    return referrals_with(open_tables(spark, source), PAYMENT).select(
        "referral_id",
        *time_columns,
        is_true(same_month_after(*time_columns)).alias("same_month_after")
    )


def membership_at_referral(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each referrer's membership was active at the time of the referral."""
    date_columns = ("membership_expired_date", "referral_at")
    return referrals_with(open_tables(spark, source), REFERRER).select(
        "referral_id",
        *date_columns,
        is_true(not_expired(*date_columns)).alias("membership_current")
    )


def deletion_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member snapshot's raw and parsed deletion flag."""
    snapshots = open_tables(spark, source)["user_logs"]
    return snapshots.select(
        "id", "is_deleted", parse_flag("is_deleted").alias("counts_as_deleted")
    )
