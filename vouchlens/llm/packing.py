"""Packing tokenized documents into training sequences by best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned into groups of bounded size, which shuffles the corpus and makes the
result independent of the input partitioning. Each group is tokenized and packed separately. Groups
contain thousands of documents, so global packing would save only about one sequence per group.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vouchlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from vouchlens.llm.byte_bpe import encode_texts
from vouchlens.llm.corpus import Corpus, valid_utf8_text

_GROUP_BYTES = 16 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    Each text is tokenized and ``end_id`` is appended, so a null or empty text has just that token.
    Only documents longer than ``capacity`` are split, into full sequences and a remainder.

    The columns are ``doc_id``, the piece's ``start`` in its document and its ``length``, the
    document's ``doc_tokens``, a ``sequence_id`` (unique but not consecutive), the ``offset`` in
    that sequence, and the ``ids`` as little-endian unsigned 32-bit integers. Every row is packed,
    even if its id is null or duplicated. Other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one id, not {capacity}.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        rows = pa.concat_batches(list(batches)).sort_by("key")
        encoded = encode_texts(rows["text"], tokenizer)
        pieces = _pieces(
            rows["doc_id"], encoded, end_id, capacity, group_key[0].as_py() << 32
        )
        yield from pieces.to_batches(max_chunksize=1024)

    corpus = Corpus.of(docs)
    key = F.col(corpus.key)
    bucketed = corpus.rows.select(
        F.pmod(F.xxhash64(key), corpus.shares(_GROUP_BYTES)).alias("group"),
        key.alias("key"),
        F.col("doc_id").cast("long"),
        valid_utf8_text().alias("text"),
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``length``, and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (
        padded_length(F.col("length"), capacity) * _TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    padded = F.rpad(
        token_bytes, num_bytes, F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "length", offsets)


def padded_length(length: Column, capacity: int) -> Column:
    """Return the padded token count: ``length`` if it is a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(length) == 1, length).otherwise(capacity)


class OpenSequences:
    """Partially filled sequences, stored in a segment tree indexed by free space."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence: int, free_space: int) -> None:
        self._with_room[free_space].append(sequence)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` tokens as (sequence, free space), or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence = self._with_room[free_space].pop()
        self._refresh(free_space)
        return sequence, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset. Equal lengths keep input order."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, free_space = open_sequences.take_tightest(lengths[piece]) or (
            next_id,
            capacity,
        )
        next_id += sequence == next_id
        sequences[piece], offsets[piece] = sequence, capacity - free_space
        if free_space > lengths[piece]:
            open_sequences.add(sequence, free_space - lengths[piece])
    return sequences, offsets


def _pieces(
    doc_ids: pa.Array,
    encoded: pa.ListArray,
    end_id: int,
    capacity: int,
    first_sequence_id: int,
) -> pa.Table:
    ends = encoded.offsets.to_numpy()[1:]
    token_ids = np.insert(
        encoded.flatten().to_numpy().view(_TOKEN_ID_DTYPE), ends, end_id
    )
    doc_tokens = np.diff(ends, prepend=0).astype(np.int64) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = parent_indices(piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
    sequences, offsets = best_fit_decreasing(lengths.tolist(), capacity)
    byte_offsets = (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence_id + sequences,
            "offset": offsets,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
