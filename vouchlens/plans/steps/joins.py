"""Steps that join a single lookup table to the referrals."""

from pyspark.sql import DataFrame, SparkSession

from vouchlens.plans.audit import lookups
from vouchlens.sources.tables import Source, open_tables


def join_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its status description."""
    return _join_lookup(spark, source, lookups.STATUS)


def join_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its reward."""
    return _join_lookup(spark, source, lookups.REWARD)


def join_latest_log(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to the grant details from its latest reward log record."""
    return _join_lookup(spark, source, lookups.GRANT)


def join_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to the payment it references."""
    return _join_lookup(spark, source, lookups.PAYMENT)


def join_referrer(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its referrer's current member record."""
    return _join_lookup(spark, source, lookups.REFERRER)


def join_referee(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its referee's current member record."""
    return _join_lookup(spark, source, lookups.REFERRED_MEMBER)


def join_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its referee's current sales lead record."""
    return _join_lookup(spark, source, lookups.LEAD)


def _join_lookup(
    spark: SparkSession, source: Source, lookup: lookups.Lookup
) -> DataFrame:
    tables = open_tables(spark, source)
    output_columns = dict.fromkeys(["referral_id", *lookup.rows(tables).columns])
    return lookups.referrals_with(tables, lookup).select(*output_columns)
