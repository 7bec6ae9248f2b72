"""Sessionization: group consecutive events that are at most an inactivity gap apart.

Events are pre-aggregated into time buckets as wide as the gap, so all events in a bucket belong to
the same session. The subsequent window sees at most one row per bucket, so its partition size is
bounded by the time range rather than the number of events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.times import interval, period_index


def build_session_fragments(
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    gap: timedelta,
    /,
    **measures: Column,
) -> DataFrame:
    """Build partial sessions, each with ``first_at``, ``last_at`` and the additive ``measures``."""
    if gap <= timedelta(0):
        raise ValueError(f"The gap between sessions must be positive, not {gap}.")
    buckets = events.groupBy(*keys, period_index(at, gap).alias("_cell"))
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return buckets.agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), *agg_exprs
    ).drop("_cell")


def merge_sessions(
    fragments: DataFrame, keys: Sequence[str], gap: timedelta, summed: Sequence[str]
) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "_after_pause", F.col("first_at") > max_previous_end + interval(gap)
        )
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in summed),
        )
        .drop("_session")
    )
