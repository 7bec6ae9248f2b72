"""Merge daily extracts into the stored referral and verdict tables.

The version with the latest ``updated_at`` is kept, with nulls treated as oldest. Ties are broken
by the highest ``update_id``, and any update takes precedence over the original row. This total order
makes merges idempotent and independent of how extracts are batched or ordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.joins import prune_to_keys
from vouchlens.operators.latest import latest_per_key
from vouchlens.plans.audit.lookups import tables_for_batch
from vouchlens.plans.audit.verdicts import classified_referrals, is_valid
from vouchlens.schemas import REFERRAL_SCHEMA, Schema
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.sources.versioned import VersionedTable
from vouchlens.workspace import resolve_output_folder, pin

_PRECEDENCE = ("updated_at", "update_id")
_STORED_REFERRAL_SCHEMA: Schema = {**REFERRAL_SCHEMA, "update_id": "bigint"}
_STORED_VERDICT_SCHEMA: Schema = {
    "referral_id": "string",
    "updated_at": "timestamp_ntz",
    "update_id": "bigint",
    "is_business_logic_valid": "boolean",
    "business_logic_reason": "string",
    "initial_reason": "string",
}


def merge_referral_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the extracts into the stored referral table and return that table.

    The table is created on the first run. Later runs on the same ``output`` write only new
    referrals and newer versions, so replaying an extract is a no-op.
    """
    tables = open_tables(spark, source)
    target_table = stored_referrals(
        spark, tables, resolve_output_folder(spark, output, "merge")
    )
    updates = tables["referral_updates"]
    target_table.upsert(superseding_versions(target_table.look_up(updates), updates))
    return target_table.read()


def refresh_changed_verdicts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reclassify the referrals updated by extracts and return the verdicts that changed.

    The ``verdicts`` table retains each referral's initial reason from before any extract.
    ``verdict_changes`` is derived from that table, so an interrupted run loses no changes.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_folder(spark, output, "refresh")
    verdicts = VersionedTable(
        spark, f"{output_dir}/verdicts", _STORED_VERDICT_SCHEMA, ["referral_id"]
    )
    if verdicts.latest_version() is None:
        verdicts.append(
            classified_referrals(tables).selectExpr(
                "*", "NULL AS update_id", "business_logic_reason AS initial_reason"
            )
        )
    updated_referrals = pin(
        superseding_versions(verdicts.read(), tables["referral_updates"])
    )
    reclassified = classified_referrals(tables_for_batch(tables, updated_referrals))
    verdicts.upsert(reclassified.select("*", "superseded.initial_reason"))
    return replace_table(
        _select_verdict_changes(verdicts.read()), f"{output_dir}/verdict_changes"
    )


def stored_referrals(
    spark: SparkSession, tables: Tables, output_dir: str
) -> VersionedTable:
    """Return the referral table under ``output_dir``, with the original referrals as version 0."""
    path = f"{output_dir}/referrals"
    referral_table = VersionedTable(
        spark, path, _STORED_REFERRAL_SCHEMA, ["referral_id"], bucketed=True
    )
    referral_table.append(
        tables.referrals.selectExpr("*", "NULL AS update_id"), version=0
    )
    return referral_table


def superseding_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates to apply, with each replaced row in ``superseded`` (null for inserts)."""
    latest_updates = latest_per_key(
        updates.select(*_STORED_REFERRAL_SCHEMA), ["referral_id"], _PRECEDENCE
    )
    affected = prune_to_keys(existing, updates.select("referral_id")).select(
        "referral_id",
        F.struct(*_PRECEDENCE).alias("_to_beat"),
        F.struct(*existing.columns).alias("superseded"),
    )
    should_upsert = F.isnull("_to_beat") | (F.struct(*_PRECEDENCE) > F.col("_to_beat"))
    return (
        latest_updates.join(affected, "referral_id", "left")
        .filter(should_upsert)
        .drop("_to_beat")
    )


def _select_verdict_changes(verdicts: DataFrame) -> DataFrame:
    was_valid = is_valid("initial_reason")
    now_valid = F.col("is_business_logic_valid")
    change_type = (
        F.when(F.isnull("initial_reason"), "new")
        .when(was_valid == now_valid, "reason_only")
        .when(now_valid, "now_valid")
        .otherwise("now_invalid")
    )
    has_changed = (
        "update_id IS NOT NULL AND NOT (initial_reason <=> business_logic_reason)"
    )
    return verdicts.filter(has_changed).select(
        "referral_id",
        F.col("initial_reason").alias("old_reason"),
        F.col("business_logic_reason").alias("new_reason"),
        change_type.alias("change"),
        "update_id",
    )
