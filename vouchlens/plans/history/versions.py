"""Deduplicate referral versions and build member and referral change histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import strip
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.operators.latest import latest_per_key
from vouchlens.operators.ordered import collapse_runs
from vouchlens.operators.skew import find_hot_keys
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder


def dedupe_referral_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate referrals across exports, keeping the version with the latest payment."""
    tables = open_tables(spark, source)
    versions = _union_referral_versions(
        tables, "referral_at", "transaction_id", "user_referral_status_id"
    )
    payments = tables.payments.select("transaction_id", "transaction_at")
    versions_with_payment = lookup_join(
        versions.distinct(),
        payments,
        ["transaction_id"],
        spread_by=["referral_id", "update_id"],
        hot=find_hot_keys_for_join(versions, payments, ["transaction_id"]),
    )
    order_by = ["transaction_at", "referral_at", "update_id"]
    return latest_per_key(
        versions_with_payment, ["referral_id"], order_by, versions=F.count("*")
    ).select(
        "referral_id",
        "update_id",
        "referral_at",
        "transaction_id",
        "transaction_at",
        "user_referral_status_id",
        "versions",
    )


def member_history(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse member snapshots into an SCD Type 2 history of club, expiry and deletion status."""
    snapshots = (
        open_tables(spark, source)["user_logs"]
        .filter(F.isnotnull("user_id"))
        .withColumns(
            {"homeclub": strip("homeclub"), "is_deleted": is_true("is_deleted")}
        )
    )
    tracked_columns = ["homeclub", "membership_expired_date", "is_deleted"]
    return collapse_runs(snapshots, ["user_id"], "id", tracked_columns).selectExpr(
        "user_id",
        "version",
        *tracked_columns,
        "run_start AS first_id",
        "run_end AS last_id",
        "run_rows AS snapshots",
        "next_start IS NULL AS is_current",
    )


def referral_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each referral's status periods, without gaps or overlaps.

    Versions are ordered by ``updated_at`` rather than arrival, to handle late-arriving updates.
    """
    versions = _union_referral_versions(
        open_tables(spark, source), "updated_at", "user_referral_status_id"
    )
    timestamped_versions = versions.filter(F.isnotnull("updated_at"))
    runs = collapse_runs(
        latest_per_key(
            timestamped_versions, ["referral_id", "updated_at"], ["update_id"]
        ),
        ["referral_id"],
        "updated_at",
        ["user_referral_status_id"],
        hot=find_hot_keys(timestamped_versions, ["referral_id"]),
    )
    periods = runs.selectExpr(
        "referral_id",
        "version",
        "user_referral_status_id",
        "run_start AS valid_from",
        "next_start AS valid_to",
    )
    return replace_table(
        periods, f"{resolve_output_folder(spark, output, 'history')}/status_history"
    )


def _union_referral_versions(tables: Tables, *columns: str) -> DataFrame:
    """Union the original referrals (null ``update_id``) with all updates, keeping duplicates."""
    all_versions = union_by_name([tables["user_referrals"], tables["referral_updates"]])
    return all_versions.select("referral_id", "update_id", *columns)
