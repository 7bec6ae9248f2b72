"""Broadcast and partitioning helpers based on Spark's size estimates. None triggers a job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Below this size, the overhead of repartitioning outweighs the gain in parallelism.
_TRIVIAL_BYTES = 2 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return threshold >= 0 and _estimated_bytes(rows) <= threshold


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan too small to give every core a split, before expensive per-row work.

    Larger tables already have enough input splits and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    return (
        rows.repartition(cores)
        if _TRIVIAL_BYTES < _estimated_bytes(rows) < threshold_bytes
        else rows
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return _get_sql_conf(rows).numShufflePartitions()


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()
