"""Per-document shingle sets, pruned to shingles that occur in more than one document.

A corpus has about as many shingles as words, so they are not shuffled as individual rows. Each task
sends one packed batch of records per bucket, and each bucket returns only its repeated shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    chunk_text_batches,
)
from vouchlens.llm.corpus import Corpus, settle
from vouchlens.llm.parcels import PARCEL_SCHEMA, pack_records, unpack_records
from vouchlens.llm.shingles import (
    COUNT_SCHEMA,
    FrequentShingles,
    count_repeated_shingles,
    shingle_hashes,
)
from vouchlens.llm.words import Words

_TEXT_BYTES_PER_BUCKET = 8 << 20
_POSTING = np.dtype([("shingle", "<i8"), ("key", "<i8")])
_REPLY = np.dtype([("shingle", "<i8"), ("key", "<i8"), ("level", "i1")])
_SUMMARY_SCHEMA = (
    "documents array<struct<key long, rank long, doc_id long, size long, fingerprint binary, "
    f"bucket long>>, repeated array<struct<{COUNT_SCHEMA}>>"
)
_SET_SCHEMA = "key long, size long, shingles array<long>, levels array<byte>"


class ShingleSets:
    """Shingle sets of a corpus. The constructor and :meth:`linkable` each scan the texts once."""

    documents: DataFrame
    """Each row's ``key``, ``rank``, ``doc_id``, and its set's ``size`` and ``fingerprint``."""
    originals: DataFrame
    """The first ``documents`` row for each distinct non-empty set, with its number of ``copies``."""

    def __init__(self, corpus: Corpus, width: int) -> None:
        num_buckets = corpus.shares(_TEXT_BYTES_PER_BUCKET)

        def summarize_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _summarize_chunk(chunk, width, num_buckets)
                for chunk in chunk_text_batches(batches)
            )

        self._texts = corpus.texts(F.col("doc_id").cast("long"))
        self._width, self._buckets = width, num_buckets
        summaries = settle(self._texts.mapInArrow(summarize_sets, _SUMMARY_SCHEMA))
        self._frequent = FrequentShingles.top_of(summaries.select(F.inline("repeated")))
        self.documents = summaries.select(F.inline("documents"))
        first_doc = F.min(F.struct("rank", "key", "doc_id", "size", "bucket")).alias(
            "first"
        )
        by_fingerprint = self.documents.filter("size > 0").groupBy("fingerprint")
        deduplicated = by_fingerprint.agg(first_doc, F.count("*").alias("copies"))
        self.originals = settle(deduplicated.select("fingerprint", "first.*", "copies"))

    def linkable(self, threshold: Fraction) -> DataFrame:
        """Return the originals with enough shared shingles to reach the similarity ``threshold``.

        Each row has the ``key``, the full set ``size``, the shared ``shingles`` (rarest first), and
        their ``levels``: the bit length of each shingle's document frequency.
        """
        width = self._width
        num_buckets = self._buckets
        frequent = self._frequent

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_postings(chunk, width, num_buckets, frequent)
                for chunk in chunk_text_batches(batches)
            )

        def count_doc_frequencies(packed_postings: pa.Table) -> pa.Table:
            return pa.table(
                _build_replies(
                    unpack_records(packed_postings, _POSTING), num_buckets, frequent
                )
            )

        def assemble_sets(packed_replies: pa.Table, originals: pa.Table) -> pa.Table:
            return _build_candidate_sets(
                unpack_records(packed_replies, _REPLY), originals, threshold
            )

        postings = self._texts.select("key", "text").mapInArrow(
            emit_postings, PARCEL_SCHEMA
        )
        replies = postings.groupBy("bucket").applyInArrow(
            count_doc_frequencies, PARCEL_SCHEMA
        )
        originals = self.originals.select("bucket", "key", "size").groupBy("bucket")
        cogrouped = replies.groupBy("bucket").cogroup(originals)
        return settle(cogrouped.applyInArrow(assemble_sets, _SET_SCHEMA))


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, and the count per text."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.int64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = shingle_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]
    for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    doc_indices = parent_indices(counts)
    run_starts, _ = find_runs(shingles, doc_indices)
    return shingles[run_starts], np.bincount(
        doc_indices[run_starts], minlength=len(texts)
    )


def _summarize_chunk(
    chunk: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    shingles, sizes = distinct_shingles(chunk["text"], width)
    shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    documents = pa.record_batch(
        {
            **{name: chunk[name] for name in ("key", "rank", "doc_id")},
            "size": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(members.tobytes()) for members in shingle_sets
            ],
            "bucket": mix64(chunk["key"].to_numpy()) % num_buckets,
        }
    )
    fields = {"documents": documents, "repeated": count_repeated_shingles(shingles)}
    return pa.record_batch(
        {
            name: to_list_array(rows.to_struct_array(), [len(rows)])
            for name, rows in fields.items()
        }
    )


def _build_postings(
    chunk: pa.RecordBatch, width: int, num_buckets: int, frequent: FrequentShingles
) -> pa.RecordBatch:
    shingles, sizes = distinct_shingles(chunk["text"], width)
    keys = np.repeat(chunk["key"].to_numpy(), sizes)
    # Salt frequent shingles to avoid skew. Their counts are known, so they need not be co-located.
    salts = np.where(frequent.counts_of(shingles) > 0, mix64(keys), 0)
    return pack_records(
        np.rec.fromarrays([shingles, keys], _POSTING), (shingles ^ salts) % num_buckets
    )


def _build_replies(
    postings: np.ndarray, num_buckets: int, frequent: FrequentShingles
) -> pa.RecordBatch:
    shingles = np.ascontiguousarray(postings["shingle"])
    ordered = np.sort(shingles)
    repeated, repeat_counts = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    # A bucket sees only some postings of a salted shingle, so its precomputed count takes precedence.
    lookup_shingles = pa.array(np.concatenate([frequent.shingles, repeated]))
    counts = np.concatenate([frequent.counts, repeat_counts + 1, [1]])
    lookup_indices = (
        pc.index_in(shingles, value_set=lookup_shingles).fill_null(-1).to_numpy()
    )
    levels = np.frexp(counts)[1].astype(np.int8)[lookup_indices]
    shared = postings[levels > 1]
    levels = levels[levels > 1]
    replies = np.rec.fromarrays([shared["shingle"], shared["key"], levels], _REPLY)
    return pack_records(replies, mix64(shared["key"]) % num_buckets)


def _build_candidate_sets(
    replies: np.ndarray, originals: pa.Table, threshold: Fraction
) -> pa.Table:
    keys = originals["key"].to_numpy()
    sizes = originals["size"].to_numpy()
    key_order = np.argsort(replies["key"])
    sorted_keys = replies["key"][key_order]
    starts = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, side="right") - starts
    is_candidate = counts * threshold.denominator >= sizes * threshold.numerator
    counts = counts[is_candidate]
    shared = replies[key_order[concat_ranges(starts[is_candidate], counts)]]
    order = np.lexsort((shared["shingle"], shared["level"], parent_indices(counts)))
    return pa.table(
        {
            "key": keys[is_candidate],
            "size": sizes[is_candidate],
            "shingles": to_list_array(shared["shingle"][order], counts),
            "levels": to_list_array(shared["level"][order], counts),
        }
    )
