"""The current state of members, leads, reward logs and staff reviews.

The source tables are logs with many rows per entity. Deduplicating them before joining prevents
fan-out and keeps the audit at one row per referral.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.text import strip, title_case
from vouchlens.operators.latest import latest_per_key
from vouchlens.sources.tables import Source, Tables, open_tables


def current_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per member, from the snapshot with the highest id."""
    return get_current_members(open_tables(spark, source))


def current_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per sales lead, from the snapshot with the highest id."""
    return get_current_leads(open_tables(spark, source))


def latest_referral_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reward log for each referral, with its grant timestamp.

    Only the latest log is used, so a revoked grant leaves ``reward_granted_at`` null.
    """
    return get_latest_logs(open_tables(spark, source))


def get_latest_snapshots(tables: Tables, table: str, key: str) -> DataFrame:
    """Return the latest raw row for each non-null key, with its ``snapshots`` count."""
    keyed_rows = tables[table].filter(F.isnotnull(key))
    return latest_per_key(
        keyed_rows, [*tables.scope, key], ["id"], snapshots=F.count("*")
    )


def get_current_members(tables: Tables) -> DataFrame:
    """Return current members, with names and phones in title case and club names trimmed."""
    return get_latest_snapshots(tables, "user_logs", "user_id").withColumns(
        {
            "name": title_case("name"),
            "phone_number": title_case("phone_number"),
            "homeclub": strip("homeclub"),
            "is_deleted": is_true("is_deleted"),
        }
    )


def get_current_leads(tables: Tables) -> DataFrame:
    """Return current leads, with their location and status in title case."""
    cleaned = {
        name: title_case(name) for name in ("preferred_location", "current_status")
    }
    return (
        get_latest_snapshots(tables, "lead_logs", "lead_id")
        .drop("created_at")
        .withColumns(cleaned)
    )


def latest_log_per_referral(
    logs: DataFrame, scope: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return each referral's latest log. Null timestamps rank latest; ties use the highest id."""
    keyed_logs = logs.filter(F.isnotnull("user_referral_id"))
    return latest_per_key(
        keyed_logs, [*scope, "user_referral_id"], log_order(), **aggregates
    )


def grant_time() -> Column:
    """Derive the grant timestamp for logs that have no ``reward_granted_at`` column."""
    return F.when(F.col("is_reward_granted"), F.col("created_at"))


def get_latest_logs(tables: Tables) -> DataFrame:
    """Return each referral's latest log, with ``reward_granted_at`` and its ``logs`` count."""
    return latest_log_per_referral(
        _logs_with_grant_time(tables), tables.scope, logs=F.count("*")
    )


def grants_of(tables: Tables) -> DataFrame:
    """Return only ``reward_granted_at``, shuffling far less than :func:`get_latest_logs`."""
    latest_log = F.max(F.struct(*log_order(), "reward_granted_at"))
    return (
        _logs_with_grant_time(tables)
        .filter(F.isnotnull("user_referral_id"))
        .groupBy(*tables.scope, F.col("user_referral_id").alias("referral_id"))
        .agg(latest_log["reward_granted_at"].alias("reward_granted_at"))
    )


def staff_labels_of(tables: Tables) -> DataFrame:
    """Return each reviewed referral's latest non-null ``is_fraud`` decision as ``label``."""
    labeled = tables["referral_reviews"].filter(F.isnotnull("is_fraud"))
    latest = latest_per_key(
        labeled, [*tables.scope, "referral_id"], ["reviewed_at", "review_id"]
    )
    return latest.select(*tables.scope, "referral_id", F.col("is_fraud").alias("label"))


def log_order() -> list[Column]:
    """Return the sort keys for reward logs: oldest first, null timestamps last."""
    return [F.isnull("created_at"), F.col("created_at"), F.col("id")]


def _logs_with_grant_time(tables: Tables) -> DataFrame:
    logs = tables["user_referral_logs"]
    if "reward_granted_at" in logs.columns:
        return logs
    return logs.withColumn("reward_granted_at", grant_time())
