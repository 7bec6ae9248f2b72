"""Run the full audit on multiple franchise drops in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.latest import latest_per_key
from vouchlens.plans.audit.priority import REPORT_QUOTA
from vouchlens.plans.audit.report import write_report
from vouchlens.plans.exports.lines import (
    check_lines,
    rejected_lines,
    drop_accepted_text,
)
from vouchlens.plans.exports.records import parse_records
from vouchlens.schemas import AUDIT_FILES, RECORD_KEYS
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin


def franchise_drop_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
) -> DataFrame:
    """Audit each drop independently and write its report as CSV.

    Instead of looping over drops, ``drop_id`` is added to every key of the standard audit. The
    output contains ``reports``, ``quarantine`` and ``drops_without_referrals``.
    """
    lines = open_tables(spark, source)["export_lines"]
    output_dir = resolve_output_folder(spark, output, "franchise_drop_reports")
    # Partition by file kind so that each of the seven tables scans only its own lines.
    file_kind = F.when(
        F.col("file_name").isin(*AUDIT_FILES.values()), F.col("file_name")
    )
    checked_lines = pin(
        drop_accepted_text(check_lines(lines)).withColumn("file_kind", file_kind),
        partition_by=["file_kind"],
    )
    tables = Tables(
        lambda table: _deduplicate_records(checked_lines, table), scope=["drop_id"]
    )
    referrals = pin(tables["user_referrals"])

    replace_table(rejected_lines(checked_lines), f"{output_dir}/quarantine")
    drops_without_referrals = (
        lines.select("drop_id")
        .distinct()
        .exceptAll(referrals.select("drop_id").distinct())
    )
    replace_table(drops_without_referrals, f"{output_dir}/drops_without_referrals")

    return write_report(
        tables.replacing(user_referrals=referrals), f"{output_dir}/reports", quota
    )


def _deduplicate_records(checked_lines: DataFrame, table: str) -> DataFrame:
    """Parse one table across all drops, keeping the last line per drop and non-null record key."""
    record_key = RECORD_KEYS[table]
    records = parse_records(
        checked_lines.filter(F.col("file_kind") == AUDIT_FILES[table]), table
    )
    keyed_records = records.drop("unreadable").filter(F.isnotnull(record_key))
    return latest_per_key(keyed_records, ["drop_id", record_key], ["line_no"]).drop(
        "line_no"
    )
