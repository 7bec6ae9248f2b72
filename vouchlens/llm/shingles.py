"""Hash word shingles (n-grams) and identify the most frequent ones in a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.arrays import mix64

COUNT_SCHEMA = "shingle long, count long"

# An odd multiplier that makes a shingle's hash depend on word order.
_HASH_BASE = 0x2545F4914F6CDD1D
# Shingles with fewer occurrences in a chunk of a few megabytes are too rare to cause task skew.
_MIN_COUNT_IN_CHUNK = 4
# At 16 bytes per entry, at most 4 MiB is sent to the tasks regardless of corpus size.
_MAX_FREQUENT_SHINGLES = 1 << 18


def shingle_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash the window of ``width`` hashes, spaced ``stride`` apart, starting at each position."""
    combined = np.zeros(len(hashes), np.int64)
    for step in range(width):
        shifted = hashes[step * stride :]
        combined *= _HASH_BASE
        combined[: len(shifted)] += shifted
    return mix64(combined)


def count_repeated_shingles(shingles: np.ndarray) -> pa.RecordBatch:
    """Return :data:`COUNT_SCHEMA` rows for shingles that meet the minimum per-chunk count."""
    distinct, counts = np.unique(shingles, return_counts=True)
    is_frequent = counts >= _MIN_COUNT_IN_CHUNK
    return pa.record_batch(
        {"shingle": distinct[is_frequent], "count": counts[is_frequent]}
    )


@dataclass(frozen=True)
class FrequentShingles:
    """The most frequent shingles. The selection affects only partitioning, never results."""

    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def top_of(cls, chunk_counts: DataFrame) -> "FrequentShingles":
        """Sum the per-chunk counts from :func:`count_repeated_shingles` and keep the highest."""
        totals = chunk_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        top = (
            totals.orderBy(F.desc("count"), "shingle")
            .limit(_MAX_FREQUENT_SHINGLES)
            .toArrow()
        )
        return cls(top["shingle"].to_numpy(), top["count"].to_numpy())

    def counts_of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up each shingle's count, returning 0 for shingles that are not frequent."""
        indices = pc.index_in(shingles, value_set=pa.array(self.shingles))
        return np.append(self.counts, 0)[indices.fill_null(-1).to_numpy()]
