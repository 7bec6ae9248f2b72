"""Streaming jobs that aggregate payments and join them to referrals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import strip
from vouchlens.functions.times import date_of, hour_start, interval
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.joins import lookup_join, prune_to_keys
from vouchlens.plans.audit.verdicts import is_new_membership, is_paid
from vouchlens.schemas import Schema
from vouchlens.streaming.job import Pace, StreamJob, deduplicate_stream

_CLAIM_SCHEMA: Schema = {
    "referral_id": "string",
    "transaction_id": "string",
    "referral_at": "timestamp_ntz",
}
_PAYMENT_SCHEMA: Schema = {
    "transaction_id": "string",
    "transaction_at": "timestamp_ntz",
}
_OUTCOME_SCHEMA: Schema = {
    **_CLAIM_SCHEMA,
    "transaction_at": "timestamp_ntz",
    "outcome": "string",
}
# Stored alongside each row's timestamp, because Parquet scans can skip files by date.
_DAY_SCHEMA: Schema = {"day": "date"}


def stream_hourly_payments(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count deduplicated payments per club and UTC hour."""
    job = StreamJob(spark, "stream_hourly_payments", source, output, pace)
    payment_stream = job.read("paid_transactions").filter(F.isnotnull("transaction_at"))
    payments = payment_stream.select(
        "transaction_id",
        hour_start("transaction_at").alias("hour_start"),
        strip("transaction_location").alias("club"),
        is_paid().alias("paid"),
        (is_paid() & is_new_membership()).alias("paid_new"),
    )
    hourly_counts = (
        deduplicate_stream(payments, ["transaction_id"])
        .groupBy("hour_start", "club")
        .agg(
            F.count("*").alias("payments"),
            F.count_if("paid").alias("paid"),
            F.count_if("paid_new").alias("paid_new"),
        )
    )
    return job.keep_current(hourly_counts, "hourly_payments", ["hour_start", "club"])


def stream_referral_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    before: timedelta = timedelta(hours=24),
    after: timedelta = timedelta(days=31),
) -> DataFrame:
    """Match each referral to its payment regardless of arrival order, or mark it as unpaid.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, new
    claims are joined to stored payments, and new payments update stored claims that are still
    unpaid. Both joins scan only the date range that the batch can match.
    """
    job = StreamJob(spark, "stream_referral_payments", source, output, pace)
    payments = job.table("payments", {**_PAYMENT_SCHEMA, **_DAY_SCHEMA})
    outcomes = job.table(
        "outcomes", {**_OUTCOME_SCHEMA, **_DAY_SCHEMA}, ["referral_id"]
    )

    def match_batch(batch: DataFrame, version: int) -> None:
        new_claims = batch.filter(F.isnotnull("referral_id"))
        new_payments = batch.filter(F.isnull("referral_id"))
        payments.append(new_payments, version)
        candidate_payments = payments.read().filter(
            _within_date_range(new_claims, before, after)
        )
        unpaid_claims = outcomes.read(before=version).filter(
            (F.col("outcome") == "no_payment")
            & _within_date_range(new_payments, after, before)
        )
        updates = _match_claims_to_payments(
            unpaid_claims, new_payments, before, after
        ).filter("outcome != 'no_payment'")
        outcomes.upsert(
            union_by_name(
                [
                    _match_claims_to_payments(
                        new_claims, candidate_payments, before, after
                    ),
                    updates,
                ]
            ),
            version,
        )

    claim_stream = job.read("user_referrals").select(
        *_CLAIM_SCHEMA, date_of("referral_at").alias("day")
    )
    payment_stream = job.read("paid_transactions").select(
        *_PAYMENT_SCHEMA, date_of("transaction_at").alias("day")
    )
    events = union_by_name([claim_stream.dropna(), payment_stream.dropna()])
    job.run(deduplicate_stream(events, ["referral_id", "transaction_id"]), match_batch)
    return outcomes.read().select(*_OUTCOME_SCHEMA)


def _within_date_range(
    df: DataFrame, lookback: timedelta, lookahead: timedelta
) -> Column:
    """Check whether ``day`` is within the date range of ``df``, extended by both margins."""
    start_date = df.agg(F.date_sub(F.min("day"), lookback.days + 1)).scalar()
    end_date = df.agg(F.date_add(F.max("day"), lookahead.days + 1)).scalar()
    return F.col("day").between(start_date, end_date)


def _match_claims_to_payments(
    claims: DataFrame, payments: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    referenced_payments = prune_to_keys(
        payments.select(*_PAYMENT_SCHEMA), claims.select("transaction_id")
    )
    joined = lookup_join(
        claims.select(*_CLAIM_SCHEMA, *_DAY_SCHEMA),
        referenced_payments,
        ["transaction_id"],
        spread_by=["referral_id"],
    )
    paid_at = F.col("transaction_at")
    referred_at = F.col("referral_at")
    in_window = paid_at.between(
        referred_at - interval(before), referred_at + interval(after)
    )
    timing = F.when(paid_at < referred_at, "paid_before").otherwise("paid_after")
    return joined.withColumns(
        {
            "transaction_at": F.when(in_window, paid_at),
            "outcome": F.when(in_window, timing).otherwise("no_payment"),
        }
    )
