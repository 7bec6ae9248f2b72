"""Approximate column statistics. Only sketches are shuffled, never the raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_by_name
from vouchlens.operators.profiling import profile_tables
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources.tables import Source, open_tables

_MONITORED_KEYS = (
    ("user_referrals", "referrer_id"),
    ("user_referrals", "referee_phone"),
    ("user_referral_logs", "user_referral_id"),
    ("user_logs", "user_id"),
)
# At this sketch size, the error in a value's count is at most 0.03% of the total row count.
_MAX_TRACKED_VALUES = 10_000
# Midpoint between the share that must be reported (0.5%) and the share that must not be (0.4%).
_MIN_REPORTED_SHARE = 0.0045


def approx_profile_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every audit column: exact row and null counts, distinct counts within about 1%."""
    tables = open_tables(spark, source)
    return profile_tables(
        {name: tables[name] for name in AUDIT_FILES}, exact=False
    ).selectExpr(
        "`table`",
        "`column`",
        "num_rows",
        "null_count",
        "distinct_count AS approx_distinct",
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: monitored key values in about 0.5% or more of their table's rows."""
    tables = open_tables(spark, source)
    values = union_by_name(
        tables[table].selectExpr(
            f"'{table}.{column}' AS key_column", f"{column} AS value"
        )
        for table, column in _MONITORED_KEYS
    )
    max_results = int(1 / _MIN_REPORTED_SHARE) + 1
    top_values = F.expr(f"approx_top_k(value, {max_results}, {_MAX_TRACKED_VALUES})")
    return (
        values.filter(F.isnotnull("value"))
        .groupBy("key_column")
        .agg(top_values.alias("frequent"), F.count("*").alias("total_rows"))
        .selectExpr(
            "key_column", "inline(frequent) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * _MIN_REPORTED_SHARE)
    )
