"""Ingest export files into typed tables.

Each job maintains two :class:`~vouchlens.sources.versioned.VersionedTable` folders under ``output``:
``<table>`` and ``<table>_quarantine``. Re-ingesting a drop's file replaces that drop's rows in
both tables and leaves other drops unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.exports.lines import (
    QUARANTINE_SCHEMA,
    check_lines,
    rejected_lines,
    drop_accepted_text,
)
from vouchlens.plans.exports.records import parse_records
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS, Schema
from vouchlens.sources.tables import Source, open_tables
from vouchlens.sources.versioned import VersionedTable
from vouchlens.workspace import resolve_output_folder, pin


def ingest_referral_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest referral files, tolerating schema drift and counting unparseable fields per row."""
    return _ingest(spark, source, output, "user_referrals", {"unreadable": "int"})


def ingest_member_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest member files, parsing expiry dates and inconsistently formatted deletion flags."""
    return _ingest(spark, source, output, "user_logs", {})


def ingest_reward_log_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest reward log files, normalizing the grant flag and timestamp across schema versions."""
    extra_columns = {"reward_granted_at": "timestamp_ntz"}
    return _ingest(spark, source, output, "user_referral_logs", extra_columns)


def _ingest(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: str,
    extra_columns: Schema,
) -> DataFrame:
    all_lines = open_tables(spark, source)["export_lines"]
    lines = all_lines.filter(F.col("file_name") == AUDIT_FILES[table])
    checked_lines = pin(drop_accepted_text(check_lines(lines)))
    drop_ids = lines.select("drop_id").distinct()

    path = f"{resolve_output_folder(spark, output, 'ingest')}/{table}"
    schema = {
        "drop_id": "bigint",
        "line_no": "bigint",
        **TABLE_SCHEMAS[table],
        **extra_columns,
    }
    quarantine_table = VersionedTable(
        spark, f"{path}_quarantine", QUARANTINE_SCHEMA, ["drop_id"]
    )
    target_table = VersionedTable(spark, path, schema, ["drop_id"])
    quarantine_table.replace(drop_ids, rejected_lines(checked_lines))
    target_table.replace(drop_ids, parse_records(checked_lines, table))
    return target_table.read()
