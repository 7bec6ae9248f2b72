"""Lookup tables that can be joined to referrals. Each job reads only the lookups it requests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.parsing import extract_number
from vouchlens.functions.text import normalize_name, normalize_phone
from vouchlens.operators.frames import prefix_columns
from vouchlens.operators.joins import (
    find_hot_keys_for_joins,
    lookup_join,
    lookup_joins,
    prune_to_keys,
)
from vouchlens.operators.sizing import fits_broadcast
from vouchlens.plans.audit.entities import (
    grants_of,
    get_latest_snapshots,
    get_current_leads,
    get_current_members,
    staff_labels_of,
)
from vouchlens.sources.tables import Tables
from vouchlens.workspace import pin


@dataclass(frozen=True)
class Lookup:
    """A lookup on ``table`` with one row per join ``key``, named as in the referrals table."""

    table: str
    key: str
    rows: Callable[[Tables], DataFrame]


def referrals_with(tables: Tables, *lookups: Lookup) -> DataFrame:
    """Left-join the deduplicated referrals to ``lookups``.

    For all lookups too large to broadcast, key skew is measured in a single scan of the stored
    referrals' join keys. Hot keys (such as a house account or a "no payment" value) are salted.
    """
    joined, lookups_by_key = tables.referrals, {}
    for lookup in lookups:
        lookup_df = _prepare_lookup(tables, lookup)
        if tables.joined is not None and lookup in AUDIT_LOOKUPS:
            joined = tables.joined.select(
                *dict.fromkeys([*joined.columns, *lookup_df.columns])
            )
        else:
            lookups_by_key.setdefault((*tables.scope, lookup.key), []).append(lookup_df)

    # Join on referral id first to reuse the partitioning from deduplication.
    id_columns = (*tables.scope, "referral_id")
    for lookup_df in lookups_by_key.pop(id_columns, []):
        joined = joined.join(lookup_df, list(id_columns), "left")
    return _join_salted(joined, tables, lookups_by_key, spread_by=["referral_id"])


def whole_referrals_with(tables: Tables, *lookups: Lookup) -> DataFrame:
    """Join like :func:`referrals_with`, shuffling full rows once for jobs that keep all columns.

    Only the referral id and join key are shuffled for each large lookup, and the matches are joined
    back by id. Every referral must therefore have an id, shared only by exact duplicate rows.
    """
    if tables.joined is not None:
        return referrals_with(tables, *lookups)
    fk_lookups = {
        lookup: _prepare_lookup(tables, lookup)
        for lookup in lookups
        if lookup.key != "referral_id"
    }
    large_lookups = {
        lookup: df for lookup, df in fk_lookups.items() if not fits_broadcast(df)
    }
    joined = referrals_with(
        tables, *(lookup for lookup in lookups if lookup not in large_lookups)
    )
    id_columns = [*tables.scope, "referral_id"]
    for lookup, df in large_lookups.items():
        referral_keys = (
            tables["user_referrals"]
            .select(*id_columns, lookup.key)
            .filter(F.isnotnull(lookup.key))
        )
        join_key = [*tables.scope, lookup.key]
        matches = lookup_join(
            referral_keys, df, join_key, spread_by=["referral_id"], how="inner"
        )
        joined = joined.join(
            matches.drop(lookup.key).dropDuplicates(id_columns), id_columns, "left"
        )
    return _with_existing_category(joined)


def versions_with(tables: Tables, *lookups: Lookup) -> DataFrame:
    """Join like :func:`referrals_with`, but keep every stored row, including duplicate ids."""
    versions = tables["user_referrals"]
    lookups_by_key = {}
    for lookup in lookups:
        lookups_by_key.setdefault((*tables.scope, lookup.key), []).append(
            _prepare_lookup(tables, lookup)
        )
    return _join_salted(versions, tables, lookups_by_key, spread_by=versions.columns)


def materialize_joins(tables: Tables) -> Tables:
    """Return ``tables`` with the audit joins materialized for reuse across jobs.

    Each job then scans only the columns it needs from the result instead of repeating the joins.
    """
    return tables.with_joined(pin(referrals_with(tables, *AUDIT_LOOKUPS)))


def tables_for_batch(tables: Tables, batch: DataFrame) -> Tables:
    """Replace the referrals with a materialized batch and prune the rule lookups to its keys.

    For a small batch, those lookups are still scanned, but very little data is shuffled.
    """
    pruned = {
        name: prune_to_keys(tables[name], keys)
        for name, keys in get_referenced_keys(batch).items()
    }
    return tables.replacing(user_referrals=batch, **pruned)


def get_referenced_keys(referrals: DataFrame) -> dict[str, DataFrame]:
    """Return the keys that ``referrals`` reference in each large table used by the rules."""
    return {
        "user_referral_logs": referrals.selectExpr("referral_id AS user_referral_id"),
        "paid_transactions": referrals.select("transaction_id"),
        "user_logs": referrals.selectExpr("referrer_id AS user_id"),
    }


def _prepare_lookup(tables: Tables, lookup: Lookup) -> DataFrame:
    """Build a lookup, dropping columns that some exports already provide on the referrals."""
    provided_columns = {"num_reward_days", "reward_granted_at"}.intersection(
        tables["user_referrals"].columns
    )
    return lookup.rows(tables).drop(*provided_columns)


def _join_salted(
    df: DataFrame,
    tables: Tables,
    lookups_by_key: Mapping[tuple[str, ...], Sequence[DataFrame]],
    spread_by: Sequence[str],
) -> DataFrame:
    for join_key, hot_keys in find_hot_keys_for_joins(
        tables["user_referrals"], lookups_by_key
    ).items():
        df = lookup_joins(
            df, lookups_by_key[join_key], join_key, spread_by=spread_by, hot=hot_keys
        )
    return _with_existing_category(df)


def _with_existing_category(df: DataFrame) -> DataFrame:
    if {"lead_category", "source_category"}.issubset(df.columns):
        return df.withColumn(
            "lead_category", F.coalesce("lead_category", "source_category")
        )
    return df


def _select_statuses(tables: Tables) -> DataFrame:
    return tables["user_referral_statuses"].selectExpr(
        *tables.scope, "id AS user_referral_status_id", "description AS referral_status"
    )


def _select_rewards(tables: Tables) -> DataFrame:
    rewards = tables["referral_rewards"]
    amount = extract_number("reward_value")
    days = F.col("num_reward_days") if "num_reward_days" in rewards.columns else amount
    return rewards.select(
        *tables.scope,
        F.col("id").alias("referral_reward_id"),
        F.col("reward_value").alias("reward_text"),
        amount.alias("reward_value"),
        days.try_cast("int").alias("num_reward_days"),
    )


def _select_payments(tables: Tables) -> DataFrame:
    return tables.payments.selectExpr("*", "true AS payment_found")


def _select_referrers(tables: Tables) -> DataFrame:
    return get_current_members(tables).selectExpr(
        *tables.scope,
        "user_id AS referrer_id",
        "name AS referrer_name",
        "phone_number AS referrer_phone_number",
        "homeclub AS referrer_homeclub",
        "timezone_homeclub",
        "membership_expired_date",
        "is_deleted",
    )


def _select_referrer_identities(tables: Tables) -> DataFrame:
    return get_latest_snapshots(tables, "user_logs", "user_id").select(
        *tables.scope,
        F.col("user_id").alias("referrer_id"),
        normalize_name("name").alias("referrer_name_key"),
        normalize_phone("phone_number").alias("referrer_phone_key"),
    )


def _select_referred_members(tables: Tables) -> DataFrame:
    members = get_current_members(tables).select(
        *tables.scope, "user_id", "name", "homeclub", "is_deleted"
    )
    unprefixed = {name: name for name in tables.scope}
    return prefix_columns(
        members, "member_", rename={**unprefixed, "user_id": "referee_id"}
    )


def _select_referred_leads(tables: Tables) -> DataFrame:
    return get_current_leads(tables).selectExpr(
        *tables.scope,
        "lead_id AS referee_id",
        "source_category AS lead_category",
        "preferred_location AS lead_location",
        "current_status AS lead_status",
        "timezone_location",
    )


STATUS = Lookup("user_referral_statuses", "user_referral_status_id", _select_statuses)
REWARD = Lookup("referral_rewards", "referral_reward_id", _select_rewards)
GRANT = Lookup("user_referral_logs", "referral_id", grants_of)
PAYMENT = Lookup("paid_transactions", "transaction_id", _select_payments)
REFERRER = Lookup("user_logs", "referrer_id", _select_referrers)
REFERRER_IDENTITY = Lookup("user_logs", "referrer_id", _select_referrer_identities)
REFERRED_MEMBER = Lookup("user_logs", "referee_id", _select_referred_members)
LEAD = Lookup("lead_logs", "referee_id", _select_referred_leads)
STAFF_LABEL = Lookup("referral_reviews", "referral_id", staff_labels_of)

# Lookups required by the fraud rules.
RULE_LOOKUPS = (GRANT, STATUS, REWARD, PAYMENT, REFERRER)
# Lookups required by the report.
AUDIT_LOOKUPS = (*RULE_LOOKUPS, LEAD)


def referrer_clubs(tables: Tables) -> DataFrame:
    """Return each member's current ``club``, keyed by ``referrer_id``."""
    return get_current_members(tables).selectExpr(
        "user_id AS referrer_id", "homeclub AS club"
    )
