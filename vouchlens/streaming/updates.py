"""Streaming jobs that upsert referral updates and monitor late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.times import date_of
from vouchlens.operators.frames import union_by_name
from vouchlens.plans.history.merge import stored_referrals, superseding_versions
from vouchlens.schemas import TABLE_SCHEMAS, Schema
from vouchlens.sources.tables import open_tables
from vouchlens.streaming.job import Pace, StreamJob, deduplicate_stream
from vouchlens.workspace import RollingCheckpoint

_STATUS_GROUP_SCHEMA: Schema = {
    "referral_source": "string",
    "user_referral_status_id": "bigint",
}
_STATUS_TOTALS_SCHEMA: Schema = {
    **_STATUS_GROUP_SCHEMA,
    "referrals": "bigint",
    "from_updates": "bigint",
}
_FEED_COUNTS_SCHEMA: Schema = dict.fromkeys(
    ("delivered", "updates", "undated", "late"), "bigint"
)
_FEED_DAY_SCHEMA: Schema = {
    "extracted_on": "date",
    **_FEED_COUNTS_SCHEMA,
    "max_delay_days": "int",
}


def stream_merge_updates(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert incoming versions into the stored referrals and maintain totals by source and status.

    Totals are updated incrementally by adding each upserted version and subtracting the one it
    supersedes.
    """
    job = StreamJob(spark, "stream_merge_updates", source, output, pace)
    referrals = stored_referrals(spark, open_tables(spark, source), job.folder)
    totals = job.table(
        "status_totals", _STATUS_TOTALS_SCHEMA, list(_STATUS_GROUP_SCHEMA)
    )
    totals.append(
        _sum_status_totals([_compute_status_deltas(referrals.read(before=1), 1)]),
        version=0,
    )
    checkpoint = RollingCheckpoint()

    def merge_batch(batch: DataFrame, version: int) -> None:
        upserts = checkpoint.pin(
            superseding_versions(referrals.look_up(batch, before=version), batch)
        )
        referrals.upsert(upserts, version)
        superseded = upserts.filter(F.isnotnull("superseded")).select("superseded.*")
        deltas = [
            _compute_status_deltas(upserts, 1),
            _compute_status_deltas(superseded, -1),
        ]
        new_totals = _sum_status_totals([totals.read(before=version), *deltas])
        totals.replace(new_totals, new_totals.filter("referrals > 0"), version)

    job.run(job.read("referral_updates"), merge_batch)
    return totals.read()


def stream_late_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    allowed_days: int = 1,
) -> DataFrame:
    """Track redelivered, undated and late rows per extract date, writing late rows to a side table."""
    job = StreamJob(spark, "stream_late_updates", source, output, pace)
    daily_stats = job.table("feed_days", _FEED_DAY_SCHEMA, ["extracted_on"])
    late_updates = job.table(
        "late_updates", {**TABLE_SCHEMAS["referral_updates"], "delay_days": "int"}
    )
    is_late = F.col("delay_days") > allowed_days

    def process_batch(batch: DataFrame, version: int) -> None:
        late_updates.append(batch.filter(is_late), version)
        batch_stats = batch.groupBy("extracted_on").agg(
            F.count_if(F.isnull("update_id")).alias("delivered"),
            F.count("update_id").alias("updates"),
            (F.count("update_id") - F.count("updated_at")).alias("undated"),
            F.count_if(is_late).alias("late"),
            F.max("delay_days").alias("max_delay_days"),
        )
        sums = (F.sum(name).alias(name) for name in _FEED_COUNTS_SCHEMA)
        by_day = union_by_name([daily_stats.read(before=version), batch_stats]).groupBy(
            "extracted_on"
        )
        daily_stats.upsert(
            by_day.agg(*sums, F.max("max_delay_days").alias("max_delay_days")), version
        )

    # Each batch has a date-only row per delivery, plus a full row per deduplicated update.
    deliveries = job.read("referral_updates")
    delay = F.datediff("extracted_on", date_of("updated_at"))
    updates = deduplicate_stream(deliveries, ["update_id"]).withColumn(
        "delay_days", delay
    )
    job.run(union_by_name([updates, deliveries.select("extracted_on")]), process_batch)
    return daily_stats.read()


def _compute_status_deltas(referrals: DataFrame, sign: int) -> DataFrame:
    """Return each referral's signed contribution to the totals for its source and status."""
    return referrals.selectExpr(
        *_STATUS_GROUP_SCHEMA,
        f"{sign} AS referrals",
        f"if(update_id IS NULL, 0, {sign}) AS from_updates",
    )


def _sum_status_totals(partial_totals: list[DataFrame]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("referrals", "from_updates"))
    return union_by_name(partial_totals).groupBy(*_STATUS_GROUP_SCHEMA).agg(*sums)
