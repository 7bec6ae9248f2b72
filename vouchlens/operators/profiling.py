"""Column profiling: row counts, null counts and distinct counts.

Tables are unpivoted to one row per cell, with its value and a ``slot`` index that identifies the
table and column. Any number of tables and columns can then be profiled with one scan per table
and one shared aggregation.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.basic import all_of, sum_where
from vouchlens.operators.frames import constant_frame, union_by_name
from vouchlens.schemas import quoted

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8 percent.
SKETCH_PRECISION = 14

_NAME_SCHEMA = {"slot": "int", "table": "string", "column": "string", "dtype": "string"}
# Each cell uses one of these fields. Casting numbers and timestamps to strings would cost more
# than the aggregation itself.
_VALUE_SCHEMA = {"_number": "bigint", "_time": "timestamp_ntz", "_text": "string"}


def profile_columns(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Return one profile row per column of each table, including empty tables.

    Each row has ``slot`` (the column's index in input order), ``table``, ``column``, ``dtype``,
    ``num_rows``, ``null_count`` and ``distinct_count``, which excludes nulls. With ``exact=False``
    the distinct count is approximate, and only small sketches are shuffled.
    """
    slots, unpivoted_dfs = [], []
    for table, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, df.dtypes, first_slot=len(slots)))
        for column, dtype in df.dtypes:
            slots.append((len(slots), table, column, dtype))
    counts = (
        _exact_counts(union_by_name(unpivoted_dfs))
        if exact
        else _estimated_counts(union_by_name(unpivoted_dfs))
    )
    metadata = constant_frame(counts.sparkSession, slots, _NAME_SCHEMA)
    # Safe to broadcast: the counts have at most one row per column.
    return metadata.join(F.broadcast(counts), "slot", "left").fillna(0)


def profile_tables(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Like :func:`profile_columns`, but an empty table yields one row with a null ``column``."""
    has_rows = F.col("num_rows") > 0
    first_slots = accumulate((len(df.columns) for df in tables.values()), initial=0)
    return (
        profile_columns(tables, exact)
        .filter(has_rows | F.col("slot").isin(*first_slots))
        .withColumns(
            {name: F.when(has_rows, F.col(name)) for name in ("column", "dtype")}
        )
    )


def profile_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact row, null and distinct counts for each non-key column, grouped by ``keys``."""
    value_columns = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
    counts = _exact_counts(_unpivot_columns(df, value_columns, keys), keys)
    column = F.get(F.lit([name for name, _ in value_columns]), "slot").alias("column")
    return counts.select(*keys, column, "num_rows", "null_count", "distinct_count")


def _unpivot_columns(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    keys: Sequence[str] = (),
    first_slot: int = 0,
) -> DataFrame:
    fields = []
    for slot, (name, dtype) in enumerate(columns, first_slot):
        value = _value_field(quoted(name), dtype)
        fields.append(str(slot))
        fields += (
            f"CAST({value.get(key, 'NULL')} AS {sql_type})"
            for key, sql_type in _VALUE_SCHEMA.items()
        )
    stack_expr = f"stack({len(columns)}, {', '.join(fields)}) AS (slot, {', '.join(_VALUE_SCHEMA)})"
    return df.selectExpr(*map(quoted, keys), stack_expr)


def _value_field(column: str, dtype: str) -> dict[str, str]:
    match dtype:
        case "boolean" | "tinyint" | "smallint" | "int" | "bigint":
            return {"_number": column}
        case "date":
            return {"_number": f"unix_date({column})"}
        case "timestamp_ntz":
            return {"_time": column}
        case "float" | "double":
            # Adding zero normalizes -0.0 to 0.0, the only equal values that differ as strings.
            return {"_text": f"{column} + 0"}
        case _:
            return {"_text": column}


def _is_null() -> Column:
    return all_of(map(F.isnull, _VALUE_SCHEMA))


def _exact_counts(unpivoted_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    value_counts = unpivoted_df.groupBy(*keys, "slot", *_VALUE_SCHEMA).count()
    return value_counts.groupBy(*keys, "slot").agg(
        F.sum("count").alias("num_rows"),
        sum_where(_is_null(), "count").alias("null_count"),
        F.count_if(~_is_null()).alias("distinct_count"),
    )


def _estimated_counts(unpivoted_df: DataFrame) -> DataFrame:
    # Hash the values first, because HLL sketches ignore empty strings.
    value_hash = F.when(~_is_null(), F.xxhash64(*_VALUE_SCHEMA))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_PRECISION))
    return unpivoted_df.groupBy("slot").agg(
        F.count("*").alias("num_rows"),
        F.count_if(_is_null()).alias("null_count"),
        F.least(estimate, F.count_if(~_is_null())).alias("distinct_count"),
    )
