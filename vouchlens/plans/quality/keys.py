"""Validation of the record keys that the audit relies on for deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_where
from vouchlens.operators.frames import constant_frame, union_by_name
from vouchlens.schemas import RECORD_KEYS
from vouchlens.sources.tables import Source, open_tables


def conflicting_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, duplicate and conflicting keys in each audit table.

    The audit treats rows with the same key as duplicates and keeps an arbitrary one, so run this
    check first on a new source. ``is_sound`` is true if a table has no null keys and all rows that
    share a key are identical.
    """
    tables = open_tables(spark, source)
    has_key = F.isnotnull("key")
    totals = (
        union_by_name(
            _hash_rows(tables[table_name], table_name) for table_name in RECORD_KEYS
        )
        .groupBy("table", "key")
        .agg(
            F.count("*").alias("rows"),
            F.expr("min(fingerprint) != max(fingerprint) AS differs"),
        )
        .groupBy("table")
        .agg(
            F.sum("rows").alias("num_rows"),
            sum_where(~has_key, "rows").alias("rows_without_key"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("differs")).alias("conflicting_keys"),
        )
    )
    names = constant_frame(
        spark, RECORD_KEYS.items(), {"table": "string", "key_column": "string"}
    )
    has_valid_keys = F.expr("rows_without_key = 0 AND conflicting_keys = 0")
    return (
        names.join(totals, "table", "left")
        .fillna(0)
        .withColumn("is_sound", has_valid_keys)
    )


def _hash_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Reduce each row to its table name, key and hash to avoid shuffling full rows.

    ``xxhash64`` skips nulls, so the hash also includes a null flag for each column.
    """
    return df.select(
        F.lit(table_name).alias("table"),
        F.col(RECORD_KEYS[table_name]).cast("string").alias("key"),
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("fingerprint"),
    )
