"""Find words at edit distance 1 from a query by scanning a sorted list (Shang and Merrett, 1996).

The edit distance matrix of a query and a word has one row per prefix of the word. Adjacent words in
a sorted list share a prefix, so the rows for their longest common prefix (LCP) are reused. Once
every cell in a row exceeds 1, no word with that prefix can match, and the whole range is pruned.
Only the three-cell band around the diagonal can hold a distance of 0 or 1, so only it is stored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from vouchlens.llm.words import to_utf8_buffers

_DISTANCE_CUTOFF = 2


@dataclass(frozen=True)
class OneEditMatches:
    """Index pairs of words whose edit distance is exactly 1."""

    queries: np.ndarray
    words: np.ndarray
    is_extension: np.ndarray
    """Whether the word is the query with one character appended."""
    rows_computed: int


class SortedWords:
    """A concatenation of sorted lists of distinct, non-empty words."""

    def __init__(self, words: pa.Array, list_sizes: np.ndarray) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.lengths)
        decoded = to_utf8_buffers(words)[0].tobytes().decode()
        self._letters = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
        list_offsets = lengths_to_offsets(list_sizes)
        list_idx = parent_indices(list_sizes)
        self._list_starts = list_offsets[list_idx]
        self._list_ends = list_offsets[list_idx + 1]

        word_idx = parent_indices(self.lengths)
        depth = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self._common = self._common_prefixes(word_idx, depth)
        self._range_ends = self._ends_of_ranges(word_idx, depth)

    def scan(self, queries: np.ndarray) -> OneEditMatches:
        """For each query, given as a word index, find the words in its list at edit distance 1.

        Each query has a cursor and a stack of matrix rows. All queries advance in lockstep: compute
        one row, then move to the next character, to the next word, or past a pruned range.
        """
        lengths = self.lengths[queries]
        # A prefix two characters longer than the query is always pruned, which bounds stack depth.
        stack_offsets = lengths_to_offsets(lengths + 3)
        rows = np.empty((3, stack_offsets[-1]), np.uint8)
        rows[:, stack_offsets[:-1]] = [[_DISTANCE_CUTOFF], [0], [1]]
        state = np.stack(
            [
                queries,
                lengths,
                stack_offsets[:-1],
                self._list_starts[queries],
                0 * queries,
            ]
        )
        matches = [np.empty((3, 0), np.int64)]
        rows_computed = 0
        while state.size:
            query, length, stack_base, cursor, depth = state
            char_idx = self._offsets[cursor] + depth
            row = self._next_row(
                rows[:, stack_base + depth],
                self._letters[char_idx],
                query,
                length,
                depth,
            )
            depth += 1
            rows[:, stack_base + depth] = row
            rows_computed += len(query)

            is_word_end = depth == self.lengths[cursor]
            is_pruned = row.min(axis=0) >= _DISTANCE_CUTOFF
            final_cell = length - depth + 1
            candidates = np.flatnonzero(
                is_word_end & (final_cell >= 0) & (final_cell <= 2)
            )
            hits = candidates[row[final_cell[candidates], candidates] == 1]
            is_extension = (depth[hits] > length[hits]) & (
                rows[1, stack_base[hits] + depth[hits] - 1] == 0
            )
            matches.append(np.stack([query[hits], cursor[hits], is_extension]))

            advancing = np.flatnonzero(is_word_end | is_pruned)
            range_ends = self._range_ends[char_idx[advancing]]
            cursor[advancing] = np.where(
                is_pruned[advancing], range_ends, cursor[advancing] + 1
            )
            depth[advancing] = self._common[cursor[advancing]]
            state = state[:, cursor < self._list_ends[query]]
        query_idx, word_idx, is_extension = np.concatenate(matches, axis=1)
        return OneEditMatches(
            query_idx, word_idx, is_extension.astype(bool), rows_computed
        )

    def _next_row(
        self,
        prev_row: np.ndarray,
        char: np.ndarray,
        query: np.ndarray,
        length: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded row for a prefix of ``depth + 1`` characters from ``prev_row``."""
        row = np.empty_like(prev_row)
        start = self._offsets[query]
        for cell in range(3):
            column = depth + cell
            cost = prev_row[cell] + (
                self._letters.take(start + column - 1, mode="clip") != char
            )
            if cell < 2:
                cost = np.minimum(cost, prev_row[cell + 1] + 1)
            if cell > 0:
                cost = np.minimum(cost, row[cell - 1] + 1)
            row[cell] = np.where(
                column <= length, np.minimum(cost, _DISTANCE_CUTOFF), _DISTANCE_CUTOFF
            )
        return row

    def _common_prefixes(self, word_idx: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return each word's LCP length with the previous word in its list, plus a zero sentinel."""
        is_comparable = (word_idx > self._list_starts[word_idx]) & (
            depth < self.lengths[word_idx - 1]
        )
        prev_word_chars = self._letters.take(
            self._offsets[word_idx - 1] + depth, mode="clip"
        )
        is_match = is_comparable & (prev_word_chars == self._letters)
        first_difference = np.where(is_match, self.lengths[word_idx], depth)
        return np.append(np.minimum.reduceat(first_difference, self._offsets[:-1]), 0)

    def _ends_of_ranges(self, word_idx: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """For the prefix ending at each character, return the index of the next word without it."""
        sort_keys = depth * len(self.lengths) + word_idx
        end_keys = np.sort(sort_keys[self._common[word_idx + 1] <= depth])
        return word_idx + 1 + end_keys[np.searchsorted(end_keys, sort_keys)] - sort_keys
