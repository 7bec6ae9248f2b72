"""Build each referral's verdict history from its payment and reward log events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of, is_true
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import collapse_runs
from vouchlens.plans.audit.lookups import (
    PAYMENT,
    REFERRER,
    REWARD,
    STATUS,
    referrals_with,
)
from vouchlens.plans.audit.verdicts import (
    FULLY_VALID,
    is_valid,
    reward_tests,
    verdict_reason,
)
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin


def verdict_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a history table with one row per referral and contiguous period with the same verdict.

    A point-in-time verdict uses only payments and logs timestamped at or before that time, or with
    a null timestamp. ``from_at`` is inclusive; ``to_at`` is exclusive and null for the last period.
    A referral without a timestamp has a single period with null bounds.
    """
    tables = open_tables(spark, source)
    referral_reasons = pin(_possible_reasons(tables))
    events = union_by_name(
        [
            referral_reasons.filter("paid_from > referral_at").selectExpr(
                "referral_id", "referral_at AS at", "unpaid_reason AS reason"
            ),
            referral_reasons.selectExpr(
                "referral_id", "paid_from AS at", "ungranted_reason AS reason"
            ),
            _grant_events(tables["user_referral_logs"], referral_reasons),
        ]
    )
    latest_reason = F.max_by("reason", F.struct("created_at", "id")).alias("reason")
    deduplicated_events = pin(events.groupBy("referral_id", "at").agg(latest_reason))
    periods = collapse_runs(
        deduplicated_events, ["referral_id"], "at", ["reason"]
    ).select(
        "referral_id",
        F.col("version").cast("int").alias("period_no"),
        F.col("run_start").alias("from_at"),
        F.col("next_start").alias("to_at"),
        is_valid("reason").alias("is_business_logic_valid"),
        F.col("reason").alias("business_logic_reason"),
    )
    return replace_table(
        periods, f"{resolve_output_folder(spark, output, 'history')}/verdict_history"
    )


def _possible_reasons(tables: Tables) -> DataFrame:
    """Compute each referral's verdict reasons before and after payment, assuming no reward grant.

    A grant affects only the first rule, so the rules run twice per referral instead of per log.
    """
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    non_grant_checks = (
        check for name, check in reward_tests().items() if name != "granted"
    )
    paid_from = F.when(
        F.isnotnull("referral_at"), F.greatest("referral_at", "transaction_at")
    )
    return (
        referrals_with(tables, STATUS, REWARD, PAYMENT, REFERRER)
        .withColumns({"reward_granted_at": null_timestamp, "never": null_timestamp})
        .select(
            "referral_id",
            "referral_at",
            paid_from.alias("paid_from"),
            verdict_reason(paid_at="never").alias("unpaid_reason"),
            verdict_reason().alias("ungranted_reason"),
            is_true(all_of(non_grant_checks)).alias("lacks_only_a_grant"),
        )
    )


def _grant_events(reward_logs: DataFrame, referral_reasons: DataFrame) -> DataFrame:
    """Return one verdict event per reward log, for referrals whose logs can change the verdict."""
    logs = reward_logs.withColumnRenamed("user_referral_id", "referral_id")
    # A log with a null timestamp always ranks as the latest and has no grant time.
    excluded_ids = logs.filter("created_at IS NULL").select("referral_id").distinct()
    eligible = referral_reasons.filter("lacks_only_a_grant").join(
        excluded_ids, "referral_id", "left_anti"
    )
    return lookup_join(
        logs, eligible, ["referral_id"], spread_by=["id"], how="inner"
    ).selectExpr(
        "referral_id",
        "greatest(created_at, paid_from) AS at",
        f"if(is_reward_granted, '{FULLY_VALID}', ungranted_reason) AS reason",
        "created_at",
        "id",
    )
