"""Array utilities shared by operator tasks. Lists are stored as flat values plus ``offsets``."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def window_ranks(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the lexicographic rank of the ``width``-symbol window starting at each position.

    No hashing is used, so equal ranks guarantee equal windows. Each pass ranks tuples of the
    previous pass's ranks, so the ranked width grows geometrically.
    """
    ranks = symbols.astype(np.int64) + 1
    ranked_width = 1
    while ranked_width < width and len(ranks):
        bits = int(ranks.max()).bit_length()
        next_width = min(width, ranked_width * (63 // bits))
        packed_ranks = ranks.copy()
        for offset in range(ranked_width, next_width, ranked_width):
            shifted_ranks = ranks[min(offset, next_width - ranked_width) :]
            packed_ranks <<= bits
            packed_ranks[: len(shifted_ranks)] |= shifted_ranks
        ranks = np.unique(packed_ranks, return_inverse=True)[1] + 1
        ranked_width = next_width
    return ranks


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of roughly ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, length in zip(
        *find_runs(lengths_to_offsets(sizes)[:-1] // target_bytes)
    ):
        yield slice(int(start), int(start + length))


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound memory use per batch."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by ``keys`` to group boundaries, yielding each with its group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts, sizes = find_runs(
            *(rows[key].dictionary_encode().indices.to_numpy() for key in keys)
        )
        pending = [rows[starts[-1] :]]
        if len(sizes) > 1:
            yield rows[: starts[-1]], sizes[:-1]
    for rows in pending:
        yield rows, np.array([len(rows)])
