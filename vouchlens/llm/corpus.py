"""Extract text from a document DataFrame and join operator results back to its rows."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.sizing import ensure_parallelism
from vouchlens.workspace import pin

_MAX_RANK = 2**63 - 1
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process this much text at a time. Larger batches would just sit in JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_TEXT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Corpus:
    """Documents with a ``key`` column that uniquely identifies each row.

    Operators shuffle keys and small results rather than full rows. They never see the caller's
    other columns, which prevents column name collisions.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Corpus":
        """Key by ``doc_id``, or materialize a surrogate key if any ID is null or duplicated."""
        row_count, distinct_id_count = docs_df.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            return cls(docs_df, "doc_id")
        key = unique_column_name(docs_df, "key")
        return cls(pin(docs_df.withColumn(key, F.monotonically_increasing_id())), key)

    def texts(self, *extra: Column) -> DataFrame:
        """Select non-null ``key``, ``rank`` (ID sort order) and ``text`` columns, plus ``extra``."""
        return ensure_parallelism(self.rows).select(
            F.col(self.key).cast("long").alias("key"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank"),
            text_or_empty().alias("text"),
            *extra,
        )

    def shares(self, target_bytes: int) -> int:
        """Return the number of partitions needed for about ``target_bytes`` of text in each."""
        return max(1, math.ceil(self._text_bytes / target_bytes))

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join ``results_df`` onto the documents. It must have at most one row per ``key``."""
        temp_col = unique_column_name(self.rows, "findings")
        result_struct = F.struct(
            *(column for column in results_df.columns if column != "key")
        )
        packed_df = results_df.select(
            F.col("key").alias(self.key), result_struct.alias(temp_col)
        )
        # Hash join: results are small relative to the texts, which a sort-merge join would sort.
        joined_df = self.rows.join(packed_df.hint("shuffle_hash"), self.key, "left")
        enriched_df = with_struct_fields(
            joined_df.select(self.rows["*"], temp_col), F.col(temp_col)
        ).drop(temp_col)
        return self._without_own_key(enriched_df)

    def without(self, keys: DataFrame) -> DataFrame:
        """Anti join the documents with ``keys``. Avoids a shuffle if ``keys`` can be broadcast."""
        remaining_df = self.rows.join(
            keys.select(F.col("key").alias(self.key)), self.key, "left_anti"
        )
        return self._without_own_key(remaining_df.select(self.rows["*"]))

    def _without_own_key(self, rows: DataFrame) -> DataFrame:
        return rows if self.key == "doc_id" else rows.drop(self.key)

    @cached_property
    def _text_bytes(self) -> int:
        # Add a per-row overhead so the number of empty texts per partition stays bounded.
        return (
            self.rows.agg(F.sum(F.octet_length(text_or_empty()) + 16)).first()[0] or 0
        )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so tasks can decode it."""
    return F.make_valid_utf8(text_or_empty())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(temp_col, fields)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in names}
    ).drop(temp_col)


def settle(rows: DataFrame, has_texts: bool = False) -> DataFrame:
    """Materialize ``rows`` and clean up upstream shuffle files before the next step adds more.

    The config overrides apply only to this step, even with concurrent threads, and values set on
    the session take precedence. Set ``has_texts`` to use stronger compression for text data.
    """
    conf = rows.sparkSession.conf
    defaults = _STEP_SETTINGS | (_TEXT_SETTINGS if has_texts else {})
    overrides = {
        name: value for name, value in defaults.items() if conf.get(name, None) is None
    }
    return pin(rows, settings=overrides)
