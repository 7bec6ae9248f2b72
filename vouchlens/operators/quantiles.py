"""Exact medians that, unlike Spark's ``median``, never buffer a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import RunningSum, with_running_measures
from vouchlens.operators.skew import find_hot_keys


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values as a ``double``.

    Groups with only nulls are omitted. For an even count, the two middle values are averaged.
    ``df`` is scanned more than once.
    """
    # Wrap the keys in a struct to make the join below null-safe.
    values = df.filter(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("_group"), value_col
    )
    hot_keys = find_hot_keys(values, ["_group"])
    value_counts = values.groupBy("_group", value_col).agg(F.count("*").alias("_ties"))
    ranked = with_running_measures(
        value_counts,
        ["_group"],
        [value_col],
        {"_up_to": RunningSum("_ties")},
        hot=hot_keys,
    )
    group_sizes = values.groupBy("_group").agg(F.count("*").alias("_size"))
    return (
        lookup_join(
            ranked,
            group_sizes,
            ["_group"],
            spread_by=[value_col],
            how="inner",
            hot=hot_keys,
        )
        .filter("2 * (_up_to - _ties) <= _size AND 2 * _up_to >= _size")
        .groupBy("_group")
        .agg(F.avg(value_col).cast("double").alias(output_col))
        .select("_group.*", output_col)
    )
