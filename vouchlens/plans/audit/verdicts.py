"""Fraud rules and referral classification.

The rules are evaluated on enriched referrals with UTC timestamps. Comparing local times could make
a payment in one time zone appear earlier than its referral in another.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName, all_of, as_column, is_true
from vouchlens.functions.text import fold
from vouchlens.functions.times import not_expired, same_month
from vouchlens.operators.rules import Rule, match_flags, first_match
from vouchlens.plans.audit.lookups import (
    RULE_LOOKUPS,
    Lookup,
    referrals_with,
    whole_referrals_with,
)
from vouchlens.sources.tables import Source, Tables, open_tables

# Reason codes used in reports, keyed by rule name, in evaluation order.
REASONS = {
    "valid_1": "valid_cond_1_all_checks_passed",
    "valid_2": "valid_cond_2_pending_or_failed_no_reward",
    "invalid_1": "invalid_cond_1_reward_positive_status_not_berhasil",
    "invalid_2": "invalid_cond_2_reward_positive_no_transaction",
    "invalid_3": "invalid_cond_3_no_reward_but_paid_transaction",
    "invalid_4": "invalid_cond_4_berhasil_but_no_reward",
    "invalid_5": "invalid_cond_5_transaction_before_referral",
}
UNMATCHED = "unknown_invalid_or_unmatched_rules"

FULLY_VALID = REASONS["valid_1"]
VALID_WITHOUT_REWARD = REASONS["valid_2"]
VALID_REASONS = (FULLY_VALID, VALID_WITHOUT_REWARD)
ALL_REASONS = (*REASONS.values(), UNMATCHED)
INVALID_REASONS = tuple(reason for reason in ALL_REASONS if reason not in VALID_REASONS)

# The referral program's Indonesian status labels, normalized for comparison.
PENDING = "menunggu"
SUCCESSFUL = "berhasil"
FAILED = "tidak berhasil"

Calendar = Callable[[str], Column]
"""Maps a UTC timestamp column name to the wall-clock time used for month and day comparisons."""


def rule_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each of the seven fraud rules independently for every referral."""
    joined = referrals_with(open_tables(spark, source), *RULE_LOOKUPS)
    return joined.select("referral_id", *match_flags(fraud_rules()))


def classify_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each referral as valid or invalid by its first matching rule, with the reason."""
    return classified_referrals(open_tables(spark, source)).select(
        "referral_id", "is_business_logic_valid", "business_logic_reason"
    )


def classified_referrals(
    tables: Tables, *extra_lookups: Lookup, whole: bool = False
) -> DataFrame:
    """Join referrals to the rule lookups and ``extra_lookups``, and add the verdict.

    Set ``whole`` to join with :func:`whole_referrals_with`, for jobs that keep all columns.
    """
    join_fn = whole_referrals_with if whole else referrals_with
    return with_verdict(join_fn(tables, *RULE_LOOKUPS, *extra_lookups))


def fully_valid_referrals(tables: Tables, *extra_lookups: Lookup) -> DataFrame:
    """Return the subset of :func:`classified_referrals` that matches the first rule.

    Filtering on the rule's predicates instead of its reason allows predicate pushdown below joins.
    """
    candidate_filter = "referral_reward_id IS NOT NULL AND transaction_id IS NOT NULL"
    joined = referrals_with(
        tables.referrals_where(candidate_filter), *RULE_LOOKUPS, *extra_lookups
    )
    return joined.filter(all_of(reward_tests().values())).withColumns(
        {
            "business_logic_reason": F.lit(FULLY_VALID),
            "is_business_logic_valid": F.lit(True),
        }
    )


def with_verdict(enriched: DataFrame) -> DataFrame:
    """Add ``business_logic_reason`` and ``is_business_logic_valid``, neither ever null."""
    classified = enriched.withColumn("business_logic_reason", verdict_reason())
    return classified.withColumn(
        "is_business_logic_valid", is_valid("business_logic_reason")
    )


def verdict_reason(
    paid_at: str = "transaction_at", calendar: Calendar = F.col
) -> Column:
    """Return the reason code of the first matching rule in :func:`fraud_rules`."""
    return first_match(fraud_rules(paid_at, calendar), otherwise=UNMATCHED)


def is_valid(reason: ColumnOrName) -> Column:
    """Check whether ``reason`` is one of the two codes that mark a referral as valid."""
    return as_column(reason).isin(*VALID_REASONS)


def is_invalid() -> Column:
    """Check whether a classified referral failed the audit."""
    return ~F.col("is_business_logic_valid")


def is_successful() -> Column:
    """Check whether the referral status is successful."""
    return fold("referral_status") == SUCCESSFUL


def is_paid() -> Column:
    """Check whether the transaction status is paid."""
    return fold("transaction_status") == "paid"


def is_new_membership() -> Column:
    """Check whether the payment is for a new membership rather than a renewal or an upgrade."""
    return fold("transaction_type") == "new"


def has_granted_days() -> Column:
    """Check whether free membership days were granted for the referral."""
    return F.isnotnull("reward_granted_at") & (F.col("num_reward_days") > 0)


def reward_tests(
    paid_at: str = "transaction_at", calendar: Calendar = F.col
) -> dict[str, Column]:
    """Return the named checks that a rewarded referral must all pass. Null counts as a failure."""
    referral_time = calendar("referral_at")
    return {
        "rewarded": F.col("reward_value") > 0,
        "successful": is_successful(),
        "paid": is_paid(),
        "new_type": is_new_membership(),
        "time_order": F.col(paid_at) >= F.col("referral_at"),
        "same_month": same_month(referral_time, calendar(paid_at)),
        "membership": not_expired("membership_expired_date", referral_time),
        "not_deleted": ~is_true("is_deleted"),
        "granted": F.isnotnull("reward_granted_at"),
    }


def fraud_rules(
    paid_at: str = "transaction_at", calendar: Calendar = F.col
) -> list[Rule]:
    """Return the seven rules in evaluation order. The arguments support what-if analysis.

    The order is part of the policy: a pending referral without a reward is valid even if the
    payment predates it. A negative reward counts as neither rewarded nor unrewarded.
    """
    checks = reward_tests(paid_at, calendar)
    unrewarded = F.coalesce("reward_value", F.lit(0)) == 0
    conditions = {
        "valid_1": all_of(checks.values()),
        "valid_2": unrewarded & fold("referral_status").isin(PENDING, FAILED),
        "invalid_1": checks["rewarded"] & ~is_true(checks["successful"]),
        "invalid_2": checks["rewarded"] & F.isnull("transaction_id"),
        "invalid_3": unrewarded & checks["time_order"] & checks["paid"],
        "invalid_4": unrewarded & checks["successful"],
        "invalid_5": ~checks["time_order"],
    }
    return [Rule(name, reason, conditions[name]) for name, reason in REASONS.items()]
