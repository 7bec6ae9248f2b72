"""Exact substring deduplication across documents, using super-k-mer partitioning.

The minimiser of a word window is its smallest shingle hash. Identical windows share a minimiser,
as do most adjacent windows. Each run of windows with the same minimiser (a super-k-mer) is shuffled
as one string, partitioned by minimiser, so the shuffle is about 3x the input size instead of 50x.
Within a partition, windows are ranked by sorting their words, so hashes only affect partitioning
and collisions cannot cause false matches.

Partition skew from frequent content is mitigated in three ways. Frequent shingles are excluded as
minimisers. Windows with only frequent shingles fall back to a minimiser over much longer shingles.
Among identical super-k-mers in a chunk, only the earliest is shuffled with its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    window_ranks,
)
from vouchlens.llm.corpus import Corpus, settle
from vouchlens.llm.expressions import merge_spans, slices_outside_spans
from vouchlens.llm.shingles import (
    COUNT_SCHEMA,
    FrequentShingles,
    count_repeated_shingles,
    shingle_hashes,
)
from vouchlens.llm.words import Words, to_utf8_buffers

_MINIMISER_WORDS = 5
_UNUSABLE = np.iinfo(np.int64).max
# A null text marks a super-k-mer that is already known to be a duplicate.
_SUPER_KMER_SCHEMA = (
    "minimiser long, key long, rank long, start int, end int, text string"
)
_SPAN_SCHEMA = "key long, start int, end int"


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the
    original input, and repeats within a single document are kept. Each word is removed together
    with its leading whitespace; all other whitespace is preserved. Texts shorter than ``window``
    are unchanged, and every window is checked regardless of text length.

    Adds ``removed_spans`` (word offsets with a zero-based ``start`` and an exclusive ``end``) and
    ``n_removed`` (the number of words removed).
    """
    if window < 1:
        raise ValueError(f"A window must have at least one word, not {window}.")
    corpus = Corpus.of(docs)
    spans_df = (
        _find_duplicate_spans(corpus.texts(), window)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select("key", merge_spans(F.col("spans")).alias("removed_spans"))
    )
    spans = F.coalesce("removed_spans", F.array())
    spaced_words = F.split("text", r"(?<=\S)(?=\s)")
    deduped_text = F.array_join(
        F.flatten(slices_outside_spans(spaced_words, spans)), ""
    )
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return corpus.attach(settle(spans_df)).withColumns(
        {
            "text": F.when(F.size(spans) > 0, deduped_text).otherwise(F.col("text")),
            "removed_spans": spans,
            "n_removed": n_removed.cast("long"),
        }
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    width = min(_MINIMISER_WORDS, window)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            yield count_repeated_shingles(
                shingle_hashes(Words.split(chunk["text"]).hashes(), width)
            )

    frequent = FrequentShingles.top_of(texts.mapInArrow(count_shingles, COUNT_SCHEMA))

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            originals, duplicates = _split_duplicates(
                _build_super_kmers(chunk, window, width, frequent)
            )
            yield originals
            yield _strip_text(duplicates)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_spans_in_partition(batches, window)

    # The first sort makes chunking deterministic, so a retried task emits the same rows.
    return (
        texts.sortWithinPartitions("key")
        .mapInArrow(extract_super_kmers, _SUPER_KMER_SCHEMA)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(find_spans, _SPAN_SCHEMA)
    )


def _build_super_kmers(
    chunk: pa.RecordBatch, window: int, width: int, frequent: FrequentShingles
) -> pa.RecordBatch:
    words = Words.split(chunk["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    positions = concat_ranges(words.offsets[:-1], window_counts)
    window_docs = parent_indices(window_counts)
    minimisers = _compute_minimisers(words.hashes(), window, width, frequent)[positions]
    run_starts, run_lengths = find_runs(minimisers, window_docs)
    run_docs = window_docs[run_starts]
    starts = positions[run_starts]
    ends = starts + run_lengths + window - 1
    return pa.record_batch(
        {
            "minimiser": minimisers[run_starts],
            "key": chunk["key"].take(run_docs),
            "rank": chunk["rank"].take(run_docs),
            "start": (starts - words.offsets[run_docs]).astype(np.int32),
            "end": (ends - words.offsets[run_docs]).astype(np.int32),
            "text": _spell(words, starts, ends),
        }
    )


def _compute_minimisers(
    hashes: np.ndarray, window: int, width: int, frequent: FrequentShingles
) -> np.ndarray:
    """Return the minimiser of the window starting at each word."""
    shingles = shingle_hashes(hashes, width)
    candidates = np.where(frequent.counts_of(shingles) > 0, _UNUSABLE, shingles)
    preferred = _sliding_minimum(candidates, window - width + 1)
    n_parts = max(1, window // 2 // width)
    fallback = _sliding_minimum(
        shingle_hashes(shingles, n_parts, width), window - n_parts * width + 1
    )
    return np.where(preferred == _UNUSABLE, fallback, preferred)


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    minima, covered = values.copy(), 1
    while covered < window:
        step = min(covered, window - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _spell(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join the words in each range with single spaces."""
    tokens = words.vocabulary.cast(pa.string()).take(words.ids)
    joined = to_utf8_buffers(pc.binary_join(to_list_array(tokens, [len(tokens)]), " "))[
        0
    ].tobytes()
    byte_offsets = lengths_to_offsets(pc.binary_length(tokens).to_numpy() + 1)
    byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    substrings = [joined[start : end - 1] for start, end in byte_ranges]
    return pa.array(substrings, pa.binary()).view(pa.string())


def _split_duplicates(kmers: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split super-k-mers into originals and those also found in an earlier document in the batch."""
    text_ids = kmers["text"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier(text_ids, kmers["rank"].to_numpy())
    return kmers.filter(~is_duplicate), kmers.filter(is_duplicate)


def _strip_text(kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Null out the text of known duplicates. They need no comparison, so any partition will do."""
    columns = dict(zip(kmers.column_names, kmers.columns))
    partition_keys = mix64(kmers["key"].to_numpy())
    return pa.record_batch(
        {
            **columns,
            "minimiser": partition_keys,
            "text": pa.nulls(len(kmers), pa.string()),
        }
    )


def _has_earlier(groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose rank exceeds the minimum rank in their group."""
    min_ranks = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, groups, ranks)
    return ranks > min_ranks[groups]


def _find_spans_in_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from minimiser-sorted batches, buffering the last group's originals."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunk_text_batches(batches):
        is_known_duplicate = chunk["text"].is_null()
        candidates = pa.concat_batches(
            [*pending, chunk.filter(pc.invert(is_known_duplicate))]
        )
        originals, duplicates = _split_duplicates(candidates)
        for batch in (chunk.filter(is_known_duplicate), duplicates):
            yield batch.select(["key", "start", "end"])
        n_complete = np.searchsorted(
            originals["minimiser"].to_numpy(), chunk["minimiser"][-1].as_py()
        )
        yield _find_duplicate_windows(originals[:n_complete], window)
        pending = [originals[n_complete:]]
    for kmers in pending:
        yield _find_duplicate_windows(kmers, window)


def _find_duplicate_windows(kmers: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return spans of windows found in an earlier document. Requires complete minimiser groups."""
    _, group_sizes = find_runs(kmers["minimiser"].to_numpy())
    kmers = kmers.filter(np.repeat(group_sizes > 1, group_sizes))
    words = Words.split(kmers["text"])
    window_counts = words.counts - window + 1
    positions = concat_ranges(words.offsets[:-1], window_counts)
    window_rows = parent_indices(window_counts)
    content_ids = window_ranks(words.ids, window)[positions]
    is_duplicate = _has_earlier(content_ids, kmers["rank"].to_numpy()[window_rows])
    run_starts, run_lengths = find_runs(window_rows, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    run_rows = window_rows[run_starts]
    starts = (
        kmers["start"].to_numpy()[run_rows]
        + positions[run_starts]
        - words.offsets[run_rows]
    )
    return pa.record_batch(
        {
            "key": kmers["key"].take(run_rows),
            "start": starts.astype(np.int32),
            "end": (starts + run_lengths + window - 1).astype(np.int32),
        }
    )
