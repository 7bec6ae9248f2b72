"""Streaming referral classification and alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.entities import get_latest_snapshots, latest_log_per_referral
from vouchlens.plans.audit.lookups import get_referenced_keys
from vouchlens.plans.audit.verdicts import classified_referrals, is_invalid
from vouchlens.schemas import Schema
from vouchlens.sources.tables import open_tables
from vouchlens.streaming.job import Pace, StreamJob, deduplicate_stream
from vouchlens.workspace import RollingCheckpoint

_VERDICT_SCHEMA: Schema = {
    "referral_id": "string",
    "referrer_id": "string",
    "referral_at": "timestamp_ntz",
    "is_business_logic_valid": "boolean",
    "business_logic_reason": "string",
}


def stream_classify_referrals(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Classify each incoming referral once, and copy the invalid ones to an ``alerts`` table.

    Logs, payments and members are snapshotted when the job starts. They are deduplicated once and
    bucketed by key, so each micro-batch reads only the buckets it references.
    """
    job = StreamJob(spark, "stream_classify_referrals", source, output, pace)
    verdicts = job.table("verdicts", _VERDICT_SCHEMA)
    alerts = job.table("alerts", _VERDICT_SCHEMA)
    source_tables = open_tables(spark, source)
    lookup_specs = [
        (
            "user_referral_logs",
            latest_log_per_referral(source_tables["user_referral_logs"]),
            "user_referral_id",
        ),
        ("paid_transactions", source_tables.payments, "transaction_id"),
        (
            "user_logs",
            get_latest_snapshots(source_tables, "user_logs", "user_id").drop(
                "snapshots"
            ),
            "user_id",
        ),
    ]
    lookup_tables = {name: job.indexed(name, df, key) for name, df, key in lookup_specs}
    checkpoint = RollingCheckpoint()

    def classify_batch(batch: DataFrame, version: int) -> None:
        batch_lookups = {
            name: lookup_tables[name].look_up(keys)
            for name, keys in get_referenced_keys(batch).items()
        }
        tables = source_tables.replacing(user_referrals=batch, **batch_lookups)
        classified = checkpoint.pin(
            classified_referrals(tables).select(*_VERDICT_SCHEMA)
        )
        verdicts.append(classified, version)
        alerts.append(classified.filter(is_invalid()), version)

    referral_stream = job.read("user_referrals").drop("referee_name", "referee_phone")
    job.run(deduplicate_stream(referral_stream, ["referral_id"]), classify_batch)
    return verdicts.read()


def stream_velocity_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    threshold: int = 5,
) -> DataFrame:
    """Alert on each referrer and one-hour sliding window with at least ``threshold`` referrals."""
    job = StreamJob(spark, "stream_velocity_alerts", source, output, pace)
    referral_stream = job.read("user_referrals").select(
        "referral_id", "referrer_id", "referral_at"
    )
    window_counts = (
        deduplicate_stream(referral_stream.dropna(), ["referral_id"])
        .withColumn(
            "window_start", F.window("referral_at", "1 hour", "15 minutes")["start"]
        )
        .groupBy("referrer_id", "window_start")
        .agg(
            F.count("*").alias("referrals"),
            F.min("referral_at").alias("first_at"),
            F.max("referral_at").alias("last_at"),
        )
    )
    # Counts only increase, so an alert may be updated but is never retracted.
    alerts = window_counts.filter(F.col("referrals") >= threshold)
    return job.keep_current(alerts, "alerts", ["referrer_id", "window_start"])
