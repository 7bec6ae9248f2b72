"""Dictionary-encoded word sequences, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vouchlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)

# Maps UTF-8 bytes to a boolean mask of the positions where a fragment may start.
CutRule = Callable[[np.ndarray], np.ndarray]

_CUT_BYTES = 1 << 20
_TRANSLATE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as flattened indices into a batch-local vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @classmethod
    def cut(cls, texts: pa.Array, rule: CutRule) -> "Words":
        """Split texts by ``rule`` into fragments that concatenate back to the original texts."""
        texts = texts.fill_null("").cast(pa.string())
        chunks = [
            _split_into_fragments(texts[batch], rule)
            for batch in slices_by_size(texts, _CUT_BYTES)
        ]
        fragments = pa.chunked_array(chunks, pa.list_(pa.string()))
        encoded = pc.list_flatten(fragments).dictionary_encode().combine_chunks()
        offsets = lengths_to_offsets(pc.list_value_length(fragments).to_numpy())
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return hash_words(self.vocabulary)[self.ids]

    def translate(self, lookup: pa.ListArray) -> pa.ListArray:
        """Map each word id to its list in ``lookup`` and concatenate the results per text."""
        values = lookup.values.to_numpy()
        value_offsets = lookup.offsets.to_numpy()
        lengths = np.diff(value_offsets)
        output_offsets = lengths_to_offsets(lengths[self.ids])
        output = np.empty(output_offsets[-1], values.dtype)
        for start in range(0, len(self.ids), _TRANSLATE_BATCH_SIZE):
            ids = self.ids[start : start + _TRANSLATE_BATCH_SIZE]
            batch = slice(output_offsets[start], output_offsets[start + len(ids)])
            output[batch] = values[concat_ranges(value_offsets[ids], lengths[ids])]
        return to_list_array(output, np.diff(output_offsets[self.offsets]))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).view(
        np.int64
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary) + 1, 4 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of :func:`to_utf8_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _split_into_fragments(texts: pa.Array, rule: CutRule) -> pa.ListArray:
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.append(rule(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        from_utf8_buffers(data, boundaries),
        np.diff(np.searchsorted(boundaries, offsets)),
    )
