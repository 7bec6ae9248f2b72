"""Per-referral features computed across the full dataset. No labels are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import empty_to_null, fold, normalize_phone
from vouchlens.functions.times import hour_start, seconds_between
from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.plans.abuse.people import with_self_referral_flags
from vouchlens.plans.audit.lookups import REFERRER_IDENTITY
from vouchlens.plans.audit.verdicts import (
    classified_referrals,
    fraud_rules,
    reward_tests,
)
from vouchlens.sources.tables import Tables
from vouchlens.workspace import pin

# A payment this soon after its referral was probably agreed before the referral was entered.
_RUSHED_SECONDS = 15 * 60


def referral_signals(tables: Tables) -> DataFrame:
    """Return each referral with its verdict, non-null warning flags and frequency features.

    ``phone_uses``, ``payment_claims``, ``referee_claims``, ``referrer_volume`` and ``same_hour``
    count the referrals that share the corresponding key, and are 0 where the key is null.
    """
    count_keys = {
        "phone_uses": normalize_phone("referee_phone"),
        "payment_claims": empty_to_null("transaction_id"),
        "referee_claims": F.col("referee_id"),
        "referrer_volume": F.col("referrer_id"),
        "same_hour": F.concat("referrer_id", hour_start("referral_at").cast("string")),
    }
    # Each count column initially holds its hashed join key, which keeps the five joins narrow.
    hashes = {name: _hash_if_not_null(value) for name, value in count_keys.items()}
    derived = {**_warning_flags(), **hashes}
    referrals = pin(
        with_self_referral_flags(classified_referrals(tables, REFERRER_IDENTITY))
        .withColumns(derived)
        .select(
            "referral_id",
            "referral_at",
            "referrer_id",
            "business_logic_reason",
            *derived
        )
    )
    signals = referrals
    for name in count_keys:
        # Most keys occur only once; filtering them out keeps the lookup table small.
        key_counts = (
            referrals.dropna(subset=name).groupBy(name).count().filter("count > 1")
        )
        hot_keys = find_hot_keys_for_join(referrals, key_counts, [name])
        joined = lookup_join(
            signals, key_counts, [name], spread_by=["referral_id"], hot=hot_keys
        )
        count = F.coalesce("count", F.isnotnull(name).cast("bigint"))
        signals = joined.withColumn(name, count).drop("count")
    return signals


def _hash_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _warning_flags() -> dict[str, Column]:
    checks = reward_tests()
    rules = {rule.name: rule.condition for rule in fraud_rules()}
    seconds_to_pay = seconds_between("referral_at", "transaction_at")
    flags = {
        "rewarded": checks["rewarded"],
        "granted": checks["granted"],
        "unearned_reward": rules["invalid_1"] | rules["invalid_2"],
        "paid_beforehand": rules["invalid_5"],
        "rushed_payment": seconds_to_pay.between(1, _RUSHED_SECONDS),
        "paid_another_month": ~checks["same_month"],
        "paid_elsewhere": fold("transaction_location") != F.lower("referrer_homeclub"),
        "unknown_payment": F.isnotnull("transaction_id") & F.isnull("payment_found"),
        "lapsed_referrer": ~(checks["membership"] & checks["not_deleted"]),
        "self_referral": F.expr("same_id OR same_phone OR same_name"),
    }
    return {name: is_true(flag) for name, flag in flags.items()}
