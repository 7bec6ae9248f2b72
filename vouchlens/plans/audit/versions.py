"""Assign referral numbers and resolve conflicting versions of a referral within an export."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.filesystem import exists
from vouchlens.operators.joins import split_by_bloom_filter
from vouchlens.operators.latest import latest_per_key
from vouchlens.operators.ordered import number_rows
from vouchlens.operators.sizing import fits_broadcast
from vouchlens.plans.audit.lookups import (
    RULE_LOOKUPS,
    Lookup,
    get_referenced_keys,
    tables_for_batch,
    versions_with,
)
from vouchlens.plans.audit.priority import with_tier
from vouchlens.plans.audit.verdicts import with_verdict
from vouchlens.schemas import quoted
from vouchlens.sources.csv_files import write_csv
from vouchlens.sources.tables import Tables
from vouchlens.workspace import pin, pin_and_count

logger = logging.getLogger(__name__)

UNIDENTIFIED_OUTPUT = "unidentified_referrals"
# No rule reads these columns, so they are dropped before versions are classified.
_DESCRIPTIVE_COLUMNS = (
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_source",
    "updated_at",
)


def referral_numbers(tables: Tables) -> DataFrame:
    """Assign each referral a ``referral_details_id`` in ascending UTC time order, nulls last.

    Only ids and timestamps are sorted, not full rows.
    """
    return _number_referrals(tables.referral_columns("referral_at"), tables)


REFERRAL_NUMBER = Lookup("user_referrals", "referral_id", referral_numbers)


def resolve_and_number_referrals(
    tables: Tables, output_dir: str
) -> tuple[Tables, Lookup]:
    """Return the :func:`resolve_version_conflicts` tables and a :func:`referral_numbers` lookup.

    Both share one shuffle of a few columns by id; numbers are recomputed only if versions conflict.
    Input with an ``update_id`` is expected to have conflicts, so it is numbered after resolution.
    """
    if "update_id" in tables["user_referrals"].columns:
        return resolve_version_conflicts(tables, output_dir), REFERRAL_NUMBER
    numbered_ids = _number_referrals(_flag_conflicting_ids(tables), tables)
    is_conflict_free = numbered_ids.filter("is_disputed").isEmpty()
    if not is_conflict_free or exists(
        numbered_ids.sparkSession, f"{output_dir}/{UNIDENTIFIED_OUTPUT}"
    ):
        tables = _resolve_conflicts(tables, numbered_ids, output_dir)
    precomputed_lookup = replace(
        REFERRAL_NUMBER, rows=lambda _: numbered_ids.drop("is_disputed")
    )
    return tables, precomputed_lookup if is_conflict_free else REFERRAL_NUMBER


def resolve_version_conflicts(tables: Tables, output_dir: str) -> Tables:
    """Return the tables with one version per referral id. Exact duplicates may remain.

    Conflicting versions are ranked by the best tier of their own verdict, then latest payment,
    latest referral time, and highest ``update_id`` if that column exists. If there are conflicts,
    every referral gets a ``versions`` count. Rows with a null id cannot be audited; they are
    quarantined as CSV under ``output_dir`` and their count is logged as a warning.
    """
    return _resolve_conflicts(tables, _flag_conflicting_ids(tables), output_dir)


def content_hash(df: DataFrame) -> Column:
    """Hash all columns along with their null flags, since Spark's built-in hash skips nulls."""
    columns = list(map(quoted, df.columns))
    return F.expr(
        f"xxhash64({', '.join([*columns, *(f'isnull({name})' for name in columns)])})"
    )


def _flag_conflicting_ids(tables: Tables) -> DataFrame:
    """Return each referral id and timestamp, flagging null or conflicting ids as ``is_disputed``."""
    referrals = tables["user_referrals"]
    row_hash = content_hash(referrals)
    is_disputed = (F.min(row_hash) != F.max(row_hash)) | F.isnull("referral_id")
    return referrals.groupBy(*tables.scope, "referral_id").agg(
        F.min("referral_at").alias("referral_at"), is_disputed.alias("is_disputed")
    )


def _number_referrals(referral_times: DataFrame, tables: Tables) -> DataFrame:
    order_by = [F.asc_nulls_last("referral_at"), "referral_id"]
    return number_rows(
        referral_times, order_by, "referral_details_id", tables.scope
    ).drop("referral_at")


def _resolve_conflicts(
    tables: Tables, flagged_ids: DataFrame, output_dir: str
) -> Tables:
    referrals = tables["user_referrals"]
    key_columns = [*tables.scope, "referral_id"]
    conflicting_keys, conflict_count = pin_and_count(
        flagged_ids.filter("is_disputed").select(*key_columns)
    )
    quarantine_path = f"{output_dir}/{UNIDENTIFIED_OUTPUT}"
    if conflict_count or exists(referrals.sparkSession, quarantine_path):
        _quarantine_unidentified(
            referrals.filter("referral_id IS NULL"), quarantine_path
        )
    if not conflict_count:
        return tables

    # Bloom filter false positives are harmless: they have a single version, which is always selected.
    candidates, conflict_free = split_by_bloom_filter(
        referrals.filter("referral_id IS NOT NULL"), conflicting_keys
    )
    candidates = candidates.withColumn("_content", content_hash(referrals))
    best_versions = _select_best_versions(
        tables, pin(candidates.drop(*_DESCRIPTIVE_COLUMNS).distinct(), compact=True)
    )
    version_key = F.struct(*key_columns, "_content").alias("_version")
    selected = candidates.select("*", version_key).join(
        best_versions.select(version_key, "versions"), "_version"
    )
    resolved = conflict_free.withColumn("versions", F.lit(1)).unionByName(
        pin(selected.drop("_version", "_content"), compact=True)
    )
    return tables.replacing(user_referrals=resolved)


def _select_best_versions(tables: Tables, versions: DataFrame) -> DataFrame:
    """Return the version count and top-ranked ``_content`` hash per id in the pinned ``versions``."""
    pruned_tables = {
        name: split_by_bloom_filter(tables[name], keys)[0]
        for name, keys in get_referenced_keys(versions).items()
        if not fits_broadcast(keys)
    }
    batch_tables = tables_for_batch(tables.replacing(**pruned_tables), versions)
    classified = with_tier(with_verdict(versions_with(batch_tables, *RULE_LOOKUPS)))
    key_columns = [*tables.scope, "referral_id"]
    recency_columns = [
        "transaction_at",
        "referral_at",
        *({"update_id"} & set(versions.columns)),
    ]
    return latest_per_key(
        classified.select(*key_columns, "tier", *recency_columns, "_content"),
        key_columns,
        [-F.col("tier"), *recency_columns, "_content"],
        versions=F.count("*"),
    )


def _quarantine_unidentified(null_id_rows: DataFrame, path: str) -> None:
    pinned_rows, row_count = pin_and_count(null_id_rows)
    write_csv(pinned_rows, path)
    if row_count:
        logger.warning(
            "%d referral rows have no id and were set aside in %s.", row_count, path
        )
