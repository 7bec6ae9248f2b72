"""Global and per-group top-k selection, and quota-based selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName
from vouchlens.operators.ordered import number_rows


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. A per-task top-k avoids a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``k`` rows, numbered from 1 in the ``int`` column ``rank_col``.

    For a small ``k``, Spark limits every group to ``k`` rows per task before the shuffle, so a hot
    key never overloads one partition. For a larger ``k``, hot groups are numbered in slices.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked = number_rows(df, order_by, rank_col, keys)
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def fill_quota(
    df: DataFrame,
    is_required: Column,
    order_by: Sequence[ColumnOrName],
    quota: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep all required rows, then add others by ``order_by`` until each group has ``quota`` rows.

    Required rows rank first, so the optional rows in the top ``quota`` fill the remaining places
    exactly and no count is needed. ``is_required`` must never be null. ``df`` is scanned twice.
    """
    sort_order = [is_required.desc(), *order_by]
    if keys:
        top_rows = top_k_per_group(df, keys, sort_order, quota, "_position").drop(
            "_position"
        )
    else:
        top_rows = top_k(df, sort_order, quota)
    return df.filter(is_required).unionByName(top_rows.filter(~is_required))
