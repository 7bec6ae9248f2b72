"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.sizing import shuffle_partitions
from vouchlens.schemas import quoted

SALT = "_salt"

# A key below this fraction of the rows is never hot, regardless of the shuffle partition count.
_MIN_HOT_KEY_FRACTION = 1 / 4096
# Salting a key with fewer rows than this costs more than it saves.
_MIN_HOT_KEY_ROWS = 100
# Salt buckets hash to arbitrary partitions, so many small ones balance better than a few large.
_SPLITS_PER_PARTITION = 16
# Maximum number of frequency sketches built per pass, and merged per task.
_MOST_SKETCHES, _MOST_MERGED = 4096, 64


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task.

    Each exceeds a minimum fraction of the rows, so there are at most a few thousand. They affect
    only partitioning: results are the same whichever values are listed. Null counts as a value.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int] = field(default_factory=dict)
    """Maps the hash of each hot key to its number of salt buckets."""

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        return (
            F.expr(f"{_hash_expr(self.columns)} IN ({hashes})")
            if hashes
            else F.lit(False)
        )

    def spread(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a salt that distributes each hot key's rows by the hash of the ``by`` columns."""
        salt = F.pmod(F.xxhash64(*map(quoted, by)), self._piece_count())
        return df.withColumn(SALT, salt.cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value that :meth:`spread` can assign."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        if not self.pieces:
            return F.lit(1)
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        num_buckets = F.expr(f"element_at(map({entries}), {_hash_expr(self.columns)})")
        # Map lookups in Spark are linear scans, so skip the lookup for rows without a hot key.
        return F.when(self.is_hot(), num_buckets).otherwise(1)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find the values of one key that have more rows than the average shuffle partition."""
    return find_hot_keys_per_key(df, [columns], fraction=1)[0]


def find_hot_keys_per_key(
    df: DataFrame, keys: Sequence[Sequence[str]], fraction: float
) -> list[HotKeys]:
    """For each key, find the values exceeding ``fraction`` of the average shuffle partition size.

    Runs in a single pass with fixed-size frequency sketches and reads only the key columns.
    """
    if not keys:
        return []
    hot_fraction = max(fraction / shuffle_partitions(df), _MIN_HOT_KEY_FRACTION)
    max_hot_keys = math.ceil(1 / hot_fraction)
    total_rows, *frequent_hashes = _sketch_frequent_hashes(df, keys, max_hot_keys)
    total_buckets = _SPLITS_PER_PARTITION * shuffle_partitions(df)

    def allocate_buckets(hash_counts: Sequence[tuple[int, int]]) -> dict[int, int]:
        return {
            key_hash: math.ceil(total_buckets * count / total_rows)
            for key_hash, count in hash_counts
            if count > max(hot_fraction * total_rows, _MIN_HOT_KEY_ROWS)
        }

    return [
        HotKeys(tuple(key), allocate_buckets(counts))
        for key, counts in zip(keys, frequent_hashes, strict=True)
    ]


def _sketch_frequent_hashes(
    df: DataFrame, keys: Sequence[Sequence[str]], k: int
) -> tuple:
    """Return the row count and each key's top ``k`` hashes, merging sketches in two stages."""
    max_items_tracked = max(8 * k, 256)
    sketch_cols = [f"sketch_{index}" for index in range(len(keys))]
    sketch_exprs = (
        F.expr(
            f"approx_top_k_accumulate({_hash_expr(key)}, {max_items_tracked}) AS {name}"
        )
        for key, name in zip(keys, sketch_cols)
    )
    merge_exprs = (
        f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {k})"
        for name in sketch_cols
    )
    partial_aggs = (
        df.coalesce(_MOST_SKETCHES)
        .withColumn("_merger", F.spark_partition_id() % _MOST_MERGED)
        .groupBy("_merger")
        .agg(F.count("*").alias("rows"), *sketch_exprs)
        .coalesce(min(_MOST_MERGED, df.sparkSession.sparkContext.defaultParallelism))
    )
    # Spark cannot merge zero sketches. Group by a constant so that empty input yields no group.
    merged = (
        partial_aggs.repartition(1)
        .groupBy(F.lit(True))
        .agg(F.sum("rows"), *map(F.expr, merge_exprs))
    )
    return next((row[1:] for row in merged.collect()), (0, *([] for _ in keys)))


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
