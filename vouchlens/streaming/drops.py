"""Streaming validation and ingestion of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join, prune_to_keys
from vouchlens.plans.exports.lines import (
    FILE_KEY,
    QUARANTINE_SCHEMA,
    check_lines,
    is_accepted,
    rejected_lines,
)
from vouchlens.schemas import TABLE_SCHEMAS, Schema
from vouchlens.streaming.job import Pace, StreamJob
from vouchlens.workspace import RollingCheckpoint

_ACCEPTED_SCHEMA: Schema = {**TABLE_SCHEMAS["export_lines"], "header": "array<string>"}
_LEDGER_SCHEMA: Schema = {
    "drop_id": "bigint",
    "file_name": "string",
    "data_lines": "bigint",
    "accepted": "bigint",
    "quarantined": "bigint",
}


def stream_export_drops(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Route each incoming line to ``accepted`` or ``quarantine``, and record files in a ledger.

    Each file must arrive in a single micro-batch. Files already in the ledger are skipped.
    """
    job = StreamJob(spark, "stream_export_drops", source, output, pace)
    accepted = job.table("accepted", _ACCEPTED_SCHEMA)
    quarantine = job.table("quarantine", QUARANTINE_SCHEMA)
    ledger = job.table("ledger", _LEDGER_SCHEMA)
    checkpoint = RollingCheckpoint()

    def load_batch(batch: DataFrame, version: int) -> None:
        loaded_files = prune_to_keys(
            ledger.read(before=version), batch.select(*FILE_KEY)
        )
        new_lines = lookup_join(
            batch, loaded_files, FILE_KEY, spread_by=["line_no"], how="left_anti"
        )
        lines = new_lines.dropDuplicates([*FILE_KEY, "line_no"])
        checked_lines = checkpoint.pin(check_lines(lines).drop("fields"))
        accepted.append(checked_lines.filter(is_accepted()), version)
        quarantine.append(rejected_lines(checked_lines), version)
        ledger.append(_entries(checked_lines, lines.filter("line_no = 1")), version)

    job.run(job.read("export_lines"), load_batch)
    return ledger.read()


def _entries(checked_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count lines per file. Headers are not counted, but give header-only files a ledger entry."""
    return (
        union_by_name(
            [checked_lines.select(*FILE_KEY, "outcome"), headers.select(*FILE_KEY)]
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.count("outcome").alias("data_lines"),
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("quarantined"),
        )
    )
