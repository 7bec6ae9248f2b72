"""Streaming jobs over reward logs: latest state, retry sessions and overdue grant alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import is_true
from vouchlens.functions.times import interval
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.sessions import merge_sessions, build_session_fragments
from vouchlens.plans.audit.entities import grant_time, latest_log_per_referral
from vouchlens.plans.audit.lookups import STATUS
from vouchlens.plans.audit.verdicts import is_successful
from vouchlens.schemas import Schema
from vouchlens.sources.tables import open_tables
from vouchlens.streaming.job import Pace, StreamJob

_SESSION_SCHEMA: Schema = {
    "user_referral_id": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "logs": "bigint",
    "grants": "bigint",
}
_REWARD_DUE_SCHEMA: Schema = {
    "referral_id": "string",
    "referrer_id": "string",
    "due_at": "timestamp_ntz",
}


def stream_latest_log(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest reward log for each referral, along with its log and grant counts."""
    job = StreamJob(spark, "stream_latest_log", source, output, pace)
    states = latest_log_per_referral(
        job.read("user_referral_logs").drop("source_transaction_id"),
        logs=F.count("*"),
        grants=F.count_if("is_reward_granted"),
    )
    return job.keep_current(states, "reward_states", ["user_referral_id"])


def stream_log_retry_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each referral's reward logs to reveal retry storms.

    Without a watermark, Spark's session windows only support complete output mode. This job
    merges each micro-batch with the stored sessions of its referrals instead, so a late log can
    still merge two existing sessions.
    """
    job = StreamJob(spark, "stream_log_retry_sessions", source, output, pace)
    key_cols = ["user_referral_id"]
    sessions = job.table("sessions", _SESSION_SCHEMA, key_cols, bucketed=True)
    count_aggs = {"logs": F.count("*"), "grants": F.count_if("is_reward_granted")}

    def to_fragments(batch: DataFrame) -> DataFrame:
        return build_session_fragments(batch, key_cols, "created_at", gap, **count_aggs)

    def update_sessions(fragments: DataFrame, version: int) -> None:
        affected_keys = fragments.select(*key_cols).distinct()
        stored = sessions.look_up(affected_keys, before=version)
        merged = merge_sessions(
            union_by_name([fragments, stored]), key_cols, gap, summed=list(count_aggs)
        )
        sessions.replace(affected_keys, merged, version)

    logs = job.read("user_referral_logs").select(
        *key_cols, "created_at", "is_reward_granted"
    )
    job.run(
        logs.dropna(subset=[*key_cols, "created_at"]),
        update_sessions,
        condense=to_fragments,
    )
    return sessions.read()


def stream_overdue_grants(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    deadline: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Alert on successful referrals whose reward was not granted by the deadline.

    Deadlines are checked against the maximum event time in the reward log. Rewards without an
    on-time grant are tracked in a state table and raise an alert once event time passes their
    due time. An alert is retracted if the log of an on-time grant arrives late.
    """
    job = StreamJob(spark, "stream_overdue_grants", source, output, pace)
    pending_rewards = job.table("unserved", _REWARD_DUE_SCHEMA, ["referral_id"])
    alerts = job.table("alerts", _REWARD_DUE_SCHEMA, ["referral_id"])
    max_event_times = job.table("clock", {"logged_at": "timestamp_ntz"})
    success_statuses = STATUS.rows(open_tables(spark, source)).filter(is_successful())

    def update_alerts(batch: DataFrame, version: int) -> None:
        with_deadline = batch.filter(F.isnotnull("due_at"))
        eligible = lookup_join(
            with_deadline,
            success_statuses,
            [STATUS.key],
            spread_by=["referral_id"],
            how="left_semi",
        )
        still_pending = eligible.filter(
            ~is_true(F.col("granted_at") <= F.col("due_at"))
        )
        pending_rewards.replace(eligible, still_pending, version)
        max_event_times.append(
            batch.agg(F.max("logged_at").alias("logged_at")), version
        )

        was_overdue, is_overdue = (
            is_true(
                F.col("due_at")
                < max_event_times.read(before).agg(F.max("logged_at")).scalar()
            )
            for before in (version, version + 1)
        )
        newly_overdue = pending_rewards.read().filter(is_overdue & ~was_overdue)
        alerts.replace(
            eligible,
            union_by_name([newly_overdue, still_pending.filter(was_overdue)]),
            version,
        )

    job.run(_merge_due_rewards_and_grants(job, deadline), update_alerts)
    return alerts.read()


def _merge_due_rewards_and_grants(job: StreamJob, deadline: timedelta) -> DataFrame:
    """Aggregate referrals and reward logs by referral ID, unaffected by duplicates or arrival order."""
    due_rewards = (
        job.read("user_referrals")
        .filter("referral_at IS NOT NULL AND referral_reward_id IS NOT NULL")
        .withColumn("due_at", F.col("referral_at") + interval(deadline))
        .select(*_REWARD_DUE_SCHEMA, STATUS.key)
    )
    reward_logs = job.read("user_referral_logs").select(
        F.col("user_referral_id").alias("referral_id"),
        F.col("created_at").alias("logged_at"),
        grant_time().alias("granted_at"),
    )
    value_cols = ("referrer_id", "due_at", STATUS.key, "logged_at")
    return (
        union_by_name([due_rewards, reward_logs])
        .groupBy("referral_id")
        .agg(
            F.min("granted_at").alias("granted_at"),
            *(F.max(name).alias(name) for name in value_cols)
        )
    )
