"""Pack small fixed-size records into one row per bucket to avoid per-row shuffle overhead.

Each parcel is a byte-transposed binary payload: the first byte of every record, then the second,
and so on. Low-entropy bytes, such as the high bytes of nearby ids, then compress well in a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchlens.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from vouchlens.llm.words import from_utf8_buffers, to_utf8_buffers

PARCEL_SCHEMA = "bucket long, parcel binary"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize the records into one :data:`PARCEL_SCHEMA` row per bucket."""
    order = np.argsort(buckets, kind="stable")
    starts, lengths = find_runs(buckets[order])
    length_order = np.argsort(lengths)
    starts = starts[length_order]
    lengths = lengths[length_order]
    record_size = records.itemsize
    record_bytes = np.asarray(records).view(np.uint8).reshape(-1, record_size)
    data = record_bytes.take(order[concat_ranges(starts, lengths)], axis=0).ravel()
    offsets = lengths_to_offsets(lengths * record_size)
    _transpose_in_place(data, offsets, (-1, record_size))
    payloads = from_utf8_buffers(data, offsets).view(pa.binary())
    return pa.record_batch({"bucket": buckets[order[starts]], "parcel": payloads})


def unpack_records(table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in the ``parcel`` column. Record order is not preserved."""
    length_order = pc.sort_indices(pc.binary_length(table["parcel"]))
    data, offsets = map(
        np.copy, to_utf8_buffers(table["parcel"].combine_chunks().take(length_order))
    )
    # Release the memory that Arrow pools from its temporary copies; the remaining work is in NumPy.
    pa.default_memory_pool().release_unused()
    _transpose_in_place(data, offsets, (record_dtype.itemsize, -1))
    return data.view(record_dtype)


def _transpose_in_place(
    data: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> None:
    """Transpose each payload in place, batching by length because there may be millions."""
    for first, count in zip(*find_runs(np.diff(offsets))):
        batch = data[offsets[first] : offsets[first + count]]
        batch[:] = batch.reshape(count, *shape).mT.ravel()
