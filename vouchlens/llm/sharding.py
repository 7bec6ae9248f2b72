"""Stable sharding using jump consistent hashing (Lamping and Veach, 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import Corpus
from vouchlens.operators.ordered import number_rows
from vouchlens.workspace import pin

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757


def assign_shards(docs: DataFrame, num_shards: int, by: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    The shard depends only on the ``by`` column and the shard count, so rows with equal values,
    including nulls, are co-located. Slots are ordered by the value's hash and then by id, which
    gives a deterministic shuffle within each shard. Duplicate rows get distinct slots.
    Text length does not affect the assignment, and a text is never split across shards.
    """
    corpus = Corpus.of(docs)
    assignments = corpus.rows.select(
        F.col(corpus.key).alias("key"),
        compute_shard_id(F.col(by), num_shards).alias("shard"),
        F.xxhash64(by).alias("order"),
    )
    numbered = number_rows(pin(assignments), ["order", "key"], "number", keys=["shard"])
    return corpus.attach(numbered.selectExpr("key", "shard", "number - 1 AS slot"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files by name gives slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key of any type. Adding a shard only moves keys to the new one."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}."
        )

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard: the last value in its jump sequence below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids
