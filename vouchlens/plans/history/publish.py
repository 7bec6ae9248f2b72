"""Publish the verdict table, partitioned by month so each month can be rebuilt independently."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import check_safe_to_overwrite, escape_glob, exists
from vouchlens.functions.times import UNKNOWN_MONTH, month_or_unknown
from vouchlens.operators.frames import empty_frame
from vouchlens.plans.audit.lookups import tables_for_batch
from vouchlens.plans.audit.verdicts import classified_referrals
from vouchlens.schemas import Schema, to_ddl
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin

logger = logging.getLogger(__name__)

_SCHEMA: Schema = {
    "referral_id": "string",
    "referral_at": "timestamp_ntz",
    "is_business_logic_valid": "boolean",
    "business_logic_reason": "string",
    "referral_month": "string",
}


def publish_monthly_verdicts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish verdicts by UTC month and return each month's totals from the written table.

    A partition is complete when its row count matches that month's referral count. Each run builds
    only incomplete partitions, which resumes an interrupted backfill, then rebuilds the latest
    dated month to pick up late-arriving payments and grants.
    """
    tables = open_tables(spark, source)
    path = f"{resolve_output_folder(spark, output, 'publish')}/monthly_verdicts"
    referral_month = month_or_unknown("referral_at").alias("referral_month")
    expected_counts = _count_rows_per_month(tables.referrals.select(referral_month))

    actual_counts = _count_rows_per_month(read_published(spark, path))
    publish_months(
        tables,
        path,
        [
            month
            for month in expected_counts
            if actual_counts.get(month) != expected_counts[month]
        ],
    )
    publish_months(tables, path, sorted(expected_counts.keys() - {UNKNOWN_MONTH})[-1:])

    published = read_published(spark, path)
    actual_counts = _count_rows_per_month(published)
    if actual_counts != expected_counts:
        mismatched_months = sorted(
            {month for month, _ in actual_counts.items() ^ expected_counts.items()}
        )
        raise RuntimeError(
            f"{path} does not hold each referral once in these months: {mismatched_months}"
        )
    return published.groupBy("referral_month").agg(
        F.count("*").alias("referrals"),
        F.count_if("is_business_logic_valid").alias("valid"),
        F.count_if(~F.col("is_business_logic_valid")).alias("invalid"),
        F.min("referral_at").alias("first_at"),
        F.max("referral_at").alias("last_at"),
    )


def publish_months(tables: Tables, path: str, months: Collection[str]) -> None:
    """Classify the referrals in ``months`` and overwrite only those partitions."""
    if not months:
        return
    for month in months:
        check_safe_to_overwrite(
            tables["user_referrals"].sparkSession, f"{path}/referral_month={month}"
        )
    logger.info("Publishing %s to %s.", sorted(months), path)
    # Pinning gives the batch a known size, so lookups can be pruned to its keys when it is small.
    batch = pin(
        filter_referrals_by_month(tables, months).drop("referee_name", "referee_phone")
    )
    classified = classified_referrals(tables_for_batch(tables, batch))
    with_month = classified.withColumn(
        "referral_month", month_or_unknown("referral_at")
    )
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    verdicts = with_month.select(*_SCHEMA).hint("rebalance", "referral_month")
    verdicts.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="referral_month"
    )


def filter_referrals_by_month(tables: Tables, months: Collection[str]) -> DataFrame:
    """Filter stored referrals to ``months``, using timestamp bounds to allow predicate pushdown."""
    referral_at = F.col("referral_at")
    is_in_range = referral_at.isNull() & F.lit(UNKNOWN_MONTH in months)
    if known_months := sorted(set(months) - {UNKNOWN_MONTH}):
        first_month, last_month = (
            F.lit(f"{known_months[index]}-01").cast("timestamp_ntz")
            for index in (0, -1)
        )
        is_in_range |= (referral_at >= first_month) & (
            referral_at < last_month + F.expr("INTERVAL 1 MONTH")
        )
    return tables["user_referrals"].filter(
        is_in_range & month_or_unknown(referral_at).isin(*months)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the published verdicts, or return an empty DataFrame if the table does not exist yet."""
    if not exists(spark, path):
        return empty_frame(spark, _SCHEMA)
    return spark.read.schema(to_ddl(_SCHEMA)).parquet(escape_glob(path))


def _count_rows_per_month(df: DataFrame) -> dict[str, int]:
    """Return row counts by month. Collects only one row per month, regardless of table size."""
    return dict(df.groupBy("referral_month").count().collect())
