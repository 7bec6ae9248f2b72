"""Group aggregates added to each row, optimized for data where most groups are small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of
from vouchlens.operators.skew import find_hot_keys


def with_small_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Add each group's aggregates to its rows in one shuffle. Rows with a null key get nulls.

    Aggregating small groups barely reduces the data, so a window is used instead of a join. Only
    the few hot groups are aggregated separately and broadcast-joined back. ``rows`` is scanned
    more than once.
    """
    has_key = all_of(F.isnotnull(key) for key in keys)
    hot_keys = find_hot_keys(rows.filter(has_key), keys)
    is_small_group = has_key & ~hot_keys.is_hot()
    window = Window.partitionBy(*keys)
    small_group_rows = rows.filter(is_small_group).withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )
    hot_or_null_rows = rows.filter(~is_small_group)
    if hot_keys:
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        hot_totals = rows.filter(hot_keys.is_hot()).groupBy(*keys).agg(*agg_exprs)
        hot_or_null_rows = hot_or_null_rows.join(
            F.broadcast(hot_totals), list(keys), "left"
        )
    return small_group_rows.unionByName(hot_or_null_rows, allowMissingColumns=True)
