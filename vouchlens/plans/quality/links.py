"""Referential integrity and join fan-out checks for the seven input tables.

Both jobs count rows per key on each side of a relationship instead of running the join, so a
skewed key that would fan out to billions of rows costs only one aggregated row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.basic import sum_where
from vouchlens.operators.frames import constant_frame, union_by_name
from vouchlens.sources.tables import Source, open_tables


def referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, resolved and dangling values for each of the seven foreign key columns."""
    tables = open_tables(spark, source)
    referral_fks = (
        "user_referral_status_id",
        "referral_reward_id",
        "transaction_id",
        "referrer_id",
        "referee_id",
    )
    log_fks = ("user_referral_id", "source_transaction_id")
    payment_keys = dict.fromkeys(
        ("transaction_id", "source_transaction_id"), "transaction_id"
    )
    key_dfs = [
        _select_foreign_keys(tables.referrals, {name: name for name in referral_fks}),
        _select_foreign_keys(
            tables["user_referral_logs"], {name: name for name in log_fks}
        ),
        _select_referenced_keys(
            tables["user_referral_statuses"], {"user_referral_status_id": "id"}
        ),
        _select_referenced_keys(
            tables["referral_rewards"], {"referral_reward_id": "id"}
        ),
        _select_referenced_keys(tables["paid_transactions"], payment_keys),
        _select_referenced_keys(
            tables["user_logs"], {"referrer_id": "user_id", "referee_id": "user_id"}
        ),
        _select_referenced_keys(tables["lead_logs"], {"referee_id": "lead_id"}),
        _select_referenced_keys(
            tables["user_referrals"], {"user_referral_id": "referral_id"}
        ),
    ]
    is_dangling = F.isnotnull("key") & (F.col("targets") == 0)
    return _aggregate_by_relationship(
        key_dfs,
        [*referral_fks, *log_fks],
        num_rows=F.sum("referring"),
        null_rows=sum_where(F.isnull("key"), "referring"),
        resolved_rows=sum_where(F.col("targets") > 0, "referring"),
        dangling_rows=sum_where(is_dangling, "referring"),
        dangling_keys=F.count_if(is_dangling),
    )


def lookup_key_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Count each lookup's duplicate keys and the rows a join would yield without deduplication."""
    tables = open_tables(spark, source)
    join_keys = {
        "log": "referral_id",
        "payment": "transaction_id",
        "referrer": "referrer_id",
        "referee": "referee_id",
        "lead": "referee_id",
    }
    key_dfs = [
        _select_foreign_keys(tables.referrals, join_keys),
        _select_referenced_keys(
            tables["user_referral_logs"], {"log": "user_referral_id"}
        ),
        _select_referenced_keys(
            tables["paid_transactions"], {"payment": "transaction_id"}
        ),
        _select_referenced_keys(
            tables["user_logs"], {"referrer": "user_id", "referee": "user_id"}
        ),
        _select_referenced_keys(tables["lead_logs"], {"lead": "lead_id"}),
    ]
    is_duplicate_key = F.col("targets") > 1
    return _aggregate_by_relationship(
        key_dfs,
        list(join_keys),
        lookup_keys=F.count_if(F.col("targets") > 0),
        repeated_keys=F.count_if(is_duplicate_key),
        max_rows_per_key=F.max("targets"),
        multiplied_referrals=sum_where(is_duplicate_key, "referring"),
        joined_rows=F.sum(F.col("referring") * F.greatest("targets", F.lit(1))),
    )


def _select_relationship_keys(
    df: DataFrame, columns: Mapping[str, str], is_target: bool
) -> DataFrame:
    pairs = ", ".join(
        f"'{name}', CAST({column} AS string)" for name, column in columns.items()
    )
    stack_expr = f"stack({len(columns)}, {pairs}) AS (link, key)"
    return df.selectExpr(stack_expr, f"{is_target} AS is_target")


def _select_foreign_keys(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the foreign key of each relationship, given as ``{relationship: column}``."""
    return _select_relationship_keys(df, columns, is_target=False)


def _select_referenced_keys(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the referenced key of each relationship, dropping nulls since they never match."""
    return _select_relationship_keys(df, columns, is_target=True).filter(
        F.isnotnull("key")
    )


def _aggregate_by_relationship(
    key_dfs: list[DataFrame], relationships: list[str], **metrics: Column
) -> DataFrame:
    """Aggregate per-key ``referring`` and ``targets`` counts, zero-filling empty relationships."""
    key_counts = (
        union_by_name(key_dfs)
        .groupBy("link", "key")
        .agg(
            F.count_if(~F.col("is_target")).alias("referring"),
            F.count_if("is_target").alias("targets"),
        )
    )
    totals = key_counts.groupBy("link").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    names = constant_frame(
        totals.sparkSession, [(name,) for name in relationships], {"link": "string"}
    )
    return names.join(totals, "link", "left").fillna(0)
