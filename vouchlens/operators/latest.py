"""Reducing logs and stacked versions to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.basic import ColumnOrName
from vouchlens.schemas import quoted

_MIN_BIGINT = -(2**63)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **measures: Column,
) -> DataFrame:
    """Keep each key's greatest row by ``order``, and add the aggregates in ``measures``.

    A null loses at each step of ``order``; put ``isNull()`` ahead of a column to let its nulls
    win. Only exact copies may tie. This is an aggregation rather than a window, so every task
    reduces its rows before the shuffle, a hot key costs nothing extra, and it works on streams.
    """
    values = [quoted(name) for name in rows.columns if name not in keys]
    extras = [measure.alias(name) for name, measure in measures.items()]
    grouped = rows.groupBy(*keys)
    if (
        len(order) == 1
        and isinstance(order[0], str)
        and (order[0], "bigint") in rows.dtypes
    ):
        # A plain number is cheap to repeat, and with one aggregate per column the scan can skip
        # the columns that nobody reads afterwards.
        rank = f"coalesce({quoted(order[0])}, {_MIN_BIGINT}L)"
        return grouped.agg(
            *(F.expr(f"max_by({name}, {rank}) {name}") for name in values), *extras
        )
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_winner")
    return grouped.agg(winner, *extras).select(*keys, "_winner.*", *measures)
