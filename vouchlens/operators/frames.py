"""DataFrame helpers for literal rows, unions, column prefixes and conforming to a schema."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.schemas import Schema, to_ddl, quoted

Aliases = Mapping[str, Sequence[str]]
Parsers = Mapping[str, Callable[[Column], Column]]


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with ``schema``. The optimizer eliminates joins against it."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def constant_rows(rows: Iterable[Sequence], schema: Schema) -> Column:
    """Return a generator expression that cross joins each input row with a few literal rows."""
    records = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return F.inline(F.from_json(F.lit(records), f"array<struct<{to_ddl(schema)}>>"))


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(constant_rows(rows, schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(
    df: DataFrame, prefix: str, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``prefix`` to each column name; columns in ``rename`` get the mapped name instead.

    Raises ``ValueError`` if the result would have duplicate column names.
    """
    names = [(rename or {}).get(name, prefix + name) for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Renaming would repeat these column names: {duplicates}")
    return df.toDF(*names)


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    aliases: Aliases | None = None,
    parsers: Parsers | None = None,
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema`` exactly.

    Each column is resolved by name, then by the first of its ``aliases`` that exists, and is null
    otherwise. ``parsers``, keyed by target type, convert values where a cast is not enough.
    """
    return df.select(*conformed_columns(df.columns, schema, aliases, parsers))


def conformed_columns(
    source_columns: Sequence[str],
    schema: Schema,
    aliases: Aliases | None,
    parsers: Parsers | None,
) -> list[Column]:
    """Build the expressions that :func:`conform_to_schema` selects, given ``source_columns``."""

    def resolve_column(name: str, dtype: str) -> Column:
        matches = [
            alias
            for alias in (name, *(aliases or {}).get(name, ()))
            if alias in source_columns
        ]
        if not matches:
            return F.lit(None)
        column = F.col(quoted(matches[0]))
        return parsers[dtype](column) if parsers and dtype in parsers else column

    return [
        resolve_column(name, dtype).cast(dtype).alias(name)
        for name, dtype in schema.items()
    ]
