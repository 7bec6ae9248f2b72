"""Word and character n-gram embeddings used as network inputs.

A word's features are the word itself and its character n-grams. Each feature that is frequent
enough in the training texts gets an embedding, and a word's n-gram embeddings are summed. Unseen
spellings and inflections are thus represented by their n-grams; fully unknown words map to zeros.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_size,
)
from vouchlens.llm.words import Words, hash_words, from_utf8_buffers, to_utf8_buffers

# In bytes, including the word boundary markers. Each n-gram is packed directly into a 64-bit key.
GRAM_LENGTHS = (3, 5, 7)
_FEATURE_BATCH_BYTES = 1 << 18

_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])
_PUNCTUATION_TO_SPACE = np.where(_IS_WORD_BYTE, _BYTES, ord(" ")).astype(np.uint8)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words on ASCII whitespace and punctuation."""
    data, offsets = to_utf8_buffers(texts)
    words = Words.split(from_utf8_buffers(_PUNCTUATION_TO_SPACE.take(data), offsets))
    return Words(words.ids, words.offsets, pc.utf8_lower(words.vocabulary))


@dataclass(frozen=True)
class Features:
    """Flattened lists of known features per word, each with an embedding row and an n-gram flag."""

    rows: np.ndarray
    is_gram: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> "Features":
        """Select the features of the words at the given indices."""
        lengths = self.offsets[word_ids + 1] - self.offsets[word_ids]
        indices = concat_ranges(self.offsets[word_ids], lengths)
        return Features(
            self.rows[indices], self.is_gram[indices], lengths_to_offsets(lengths)
        )

    def thinned(self, dropout_rate: float, rng: np.random.Generator) -> "Features":
        """Apply feature dropout so that the model does not rely on any single feature."""
        mask = rng.random(len(self.rows)) >= dropout_rate
        return Features(
            self.rows[mask], self.is_gram[mask], lengths_to_offsets(mask)[self.offsets]
        )

    @property
    def halves(self) -> np.ndarray:
        """The input slot each feature is summed into. Each word has a word and an n-gram slot."""
        return 2 * parent_indices(np.diff(self.offsets)) + self.is_gram


@dataclass(frozen=True)
class Embeddings:
    """An embedding table with one learned vector per known feature key."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def initial(
        cls, words: Words, weights: np.ndarray, min_count: float, dim: int
    ) -> "Embeddings":
        """Zero-initialize features reaching ``min_count``. Texts add their weight per distinct word."""
        vocab_size = len(words.vocabulary)
        text_ids, word_ids = np.divmod(
            np.unique(parent_indices(words.counts) * vocab_size + words.ids), vocab_size
        )
        doc_freqs = np.bincount(word_ids, weights[text_ids], vocab_size)
        keys, counts = np.empty(0, np.int64), np.empty(0)
        for batch, batch_keys, slots in _feature_keys(words.vocabulary):
            keys, inverse = np.unique(np.append(keys, batch_keys), return_inverse=True)
            counts = np.bincount(
                inverse, np.append(counts, doc_freqs[batch][slots // 2])
            )
        frequent_keys = keys[counts >= min_count]
        return cls(frequent_keys, np.zeros((len(frequent_keys), dim), np.float32))

    def features(self, vocabulary: pa.Array) -> Features:
        """Look up the known features of each vocabulary word."""
        rows, is_gram, lengths = [], [], []
        for batch, keys, slots in _feature_keys(vocabulary):
            key_rows = (
                pc.index_in(keys, value_set=pa.array(self.keys))
                .fill_null(-1)
                .to_numpy()
            )
            matched = np.flatnonzero(key_rows >= 0)
            matched = matched[np.argsort(slots[matched], kind="stable")]
            rows.append(key_rows[matched])
            is_gram.append(slots[matched] % 2 == 1)
            lengths.append(
                np.bincount(slots[matched] // 2, minlength=batch.stop - batch.start)
            )
        return Features(
            *map(np.concatenate, (rows, is_gram)),
            lengths_to_offsets(np.concatenate(lengths))
        )

    def inputs(self, features: Features) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        n_words = len(features.offsets) - 1
        slots = features.halves
        sums = [
            np.bincount(slots, column[features.rows], 2 * n_words)
            for column in self.vectors.T
        ]
        return np.column_stack(sums).astype(np.float32).reshape(n_words, -1)

    def gradients(
        self, features: Features, d_inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices used by :meth:`inputs` and the gradient for each."""
        rows, inverse = np.unique(features.rows, return_inverse=True)
        d_slots = d_inputs.reshape(-1, self.vectors.shape[1])
        return rows, sum_by_group(inverse, d_slots[features.halves], len(rows))


def sum_by_group(groups: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the vectors in each of ``n_groups`` groups."""
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in vectors.T]
    )


def _feature_keys(
    vocabulary: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, feature keys and input slots for each batch of the vocabulary."""
    for batch in slices_by_size(vocabulary, _FEATURE_BATCH_BYTES):
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise("<", vocabulary[batch], ">", "")
        )
        word_ids = parent_indices(np.diff(offsets))
        remaining = offsets[word_ids + 1] - np.arange(len(data))
        keys = [hash_words(vocabulary[batch])]
        slots = [2 * np.arange(len(offsets) - 1)]
        packed = np.zeros(len(data), np.int64)
        for length in range(1, max(GRAM_LENGTHS) + 1):
            packed = packed << 8 | np.roll(data, 1 - length)
            if length in GRAM_LENGTHS:
                keys.append(packed[remaining >= length])
                slots.append(2 * word_ids[remaining >= length] + 1)
        yield batch, np.concatenate(keys), np.concatenate(slots)
