"""Referee identity checks: shared phones, self-referrals, competing claims and similar names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import normalize_name, normalize_phone
from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.operators.similarity import one_edit_pairs
from vouchlens.plans.audit.lookups import REFERRER_IDENTITY, REWARD, referrals_with
from vouchlens.sources.tables import Source, Tables, open_tables


def shared_referee_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Find phones used on multiple referrals, with their identity, referrer and member counts."""
    tables = open_tables(spark, source).referrals_where("referee_phone != ''")
    shared_phones = (
        _with_recurring_phone(tables)
        .groupBy("phone")
        .agg(
            F.count("*").alias("referrals"),
            F.count_distinct("referee_id").alias("referees"),
            F.count_distinct("referrer_id").alias("referrers"),
            F.count_distinct(normalize_name("referee_name")).alias("names"),
            F.min("referral_at").alias("first_at"),
            F.max("referral_at").alias("last_at"),
        )
        .filter("referrals > 1")
    )
    member_counts = (
        REFERRER_IDENTITY.rows(tables)
        .groupBy(F.col("referrer_phone_key").alias("phone"))
        .agg(F.count("*").alias("members"))
    )
    return shared_phones.join(member_counts, "phone", "left").fillna({"members": 0})


def self_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Find referrals where the referee's id, phone or name matches the referrer's."""
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    return (
        with_self_referral_flags(referrals_with(tables, REFERRER_IDENTITY))
        .select("referral_id", "referrer_id", "same_id", "same_phone", "same_name")
        .filter("same_id OR same_phone OR same_name")
    )


def first_referrer_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each referee to their first referrer and count the rewards on later claims."""
    tables = open_tables(spark, source).referrals_where("referrer_id != referee_id")
    has_reward = is_true(F.col("reward_value") > 0)
    claims = referrals_with(tables, REWARD).withColumn(
        "rewards", has_reward.cast("int")
    )
    claim = F.expr(
        "struct(referral_at IS NULL, referral_at, referral_id, referrer_id, rewards)"
    )
    return (
        claims.groupBy("referee_id")
        .agg(
            F.min(claim).alias("winner"),
            F.count("*").alias("claims"),
            F.count_distinct("referrer_id").alias("referrers"),
            F.sum("rewards").alias("rewards"),
        )
        .selectExpr(
            "referee_id",
            "winner.referral_id",
            "winner.referrer_id",
            "winner.referral_at",
            "claims",
            "referrers - 1 AS rival_referrers",
            "rewards - winner.rewards AS surplus_rewards",
        )
    )


def similar_referee_names(spark: SparkSession, source: Source) -> DataFrame:
    """For each referrer, find all pairs of referee names at edit distance 1."""
    tables = open_tables(spark, source).referrals_where("referrer_id IS NOT NULL")
    name_counts = (
        tables.referral_columns(
            "referrer_id", normalize_name("referee_name").alias("name")
        )
        .filter(F.isnotnull("name"))
        .groupBy("referrer_id", "name")
        .agg(F.count("*").alias("referrals"))
    )
    return one_edit_pairs(name_counts, ["referrer_id"], "name").selectExpr(
        "a.referrer_id",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.referrals AS referrals_a",
        "b.referrals AS referrals_b",
    )


def with_self_referral_flags(enriched_referrals: DataFrame) -> DataFrame:
    """Add non-null ``same_id``, ``same_phone`` and ``same_name`` flags.

    The input must already include the referrer's phone and name match keys.
    """
    return enriched_referrals.withColumns(
        {
            "same_id": is_true(F.col("referee_id") == F.col("referrer_id")),
            "same_phone": is_true(
                normalize_phone("referee_phone") == F.col("referrer_phone_key")
            ),
            "same_name": is_true(
                normalize_name("referee_name") == F.col("referrer_name_key")
            ),
        }
    )


def _with_recurring_phone(tables: Tables) -> DataFrame:
    """Filter to referrals with a duplicated ``phone``, so most rows skip the distinct counts."""
    phone = normalize_phone("referee_phone").alias("phone")
    phones = tables["user_referrals"].select(phone)
    duplicate_phones = (
        phones.groupBy("phone").count().filter("count > 1").select("phone")
    )
    return lookup_join(
        tables.referrals.select("*", phone),
        duplicate_phones,
        ["phone"],
        spread_by=["referral_id"],
        how="left_semi",
        hot=find_hot_keys_for_join(phones, duplicate_phones, ["phone"]),
    )
