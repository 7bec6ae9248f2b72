"""Subword segmentation over a lattice whose edges are piece matches, relaxed in position order.

Unigram models use Viterbi decoding to find the highest-scoring path. BPE scores are merge
priorities, so summing them would not reproduce the merges. However, a piece sequence is a valid BPE
encoding if and only if every adjacent pair, re-encoded in isolation, yields the same two pieces.
For BPE, an edge is therefore relaxed only if it is compatible with the edge selected at its start
position, which leaves one incoming edge per position.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from vouchlens.llm.suffix_array import find_occurrences

# Subtracted from the minimum unigram score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 19
# Multiplier for label-pair cache keys: larger than any label, and odd so that keys hash evenly.
_LABELS = 1_000_000_007

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceLattice:
    """Segments words using a vocabulary in which pieces that cannot match text are empty strings.

    An edge label is a piece id, ``word_end`` for a word boundary, or ``word_end + 1`` plus the code
    point for an out-of-vocabulary character.
    """

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], is_bpe: bool
    ) -> None:
        self.word_end = len(pieces)
        self._pieces, self._scores = pieces, scores
        self._priorities = {
            piece: score for piece, score in zip(pieces, scores) if piece
        }
        self._lengths = np.array([len(piece) for piece in pieces])
        self._patterns = np.zeros((len(pieces), self._lengths.max()), np.int32)
        char_mask = np.arange(self._lengths.max()) < self._lengths[:, None]
        self._patterns[char_mask] = _text_to_symbols("".join(pieces))
        self._relax = self._relax_by_merges if is_bpe else self._relax_by_score
        self._may_follow: dict[int, bool] = {}

    def segment(self, words: Sequence[str]) -> np.ndarray:
        """Return the edge labels along the selected path through all the words."""
        text = np.insert(
            _text_to_symbols("".join(words)),
            np.cumsum([len(word) for word in words]),
            0,
        )
        incoming_labels = self._relax(self._edges(text), len(text))
        lengths = self._lengths.tolist()
        path, position = [], len(text)
        while position:
            path.append(label := incoming_labels[position])
            position -= lengths[label] if label < self.word_end else 1
        return np.array(path[::-1], np.int64)

    def spelling(self, label: int) -> str:
        """Return the text covered by an edge with this label."""
        if label < self.word_end:
            return self._pieces[label]
        return chr(label - self.word_end - 1) if label > self.word_end else ""

    def _edges(self, text: np.ndarray) -> Edges:
        """Return edge starts, ends and labels, sorted by end position and then longest first."""
        starts, labels = find_occurrences(text, self._patterns)
        ends = starts + self._lengths[labels]
        needs_fallback = np.ones(len(text), bool)
        needs_fallback[starts[ends - starts == 1]] = False
        fallback_starts = np.flatnonzero(needs_fallback)
        starts = np.append(starts, fallback_starts)
        ends = np.append(ends, fallback_starts + 1)
        labels = np.append(labels, self.word_end + text[fallback_starts])
        order = np.argsort(ends * len(text) + starts)
        return starts[order], ends[order], labels[order]

    def _relax_by_merges(self, edges: Edges, length: int) -> list[int]:
        starts, ends, labels = map(memoryview, edges)
        incoming_labels = [self.word_end]
        pair_cache = self._may_follow
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for edge in memoryview(np.searchsorted(ends, np.arange(1, length + 1))):
            while True:
                left = incoming_labels[starts[edge]]
                right = labels[edge]
                if (
                    is_compatible := pair_cache.get(pair_key := left * _LABELS + right)
                ) is None:
                    is_compatible = pair_cache[pair_key] = self._merge_into_themselves(
                        left, right
                    )
                if is_compatible:
                    break
                edge += 1
            incoming_labels.append(right)
        return incoming_labels

    def _relax_by_score(self, edges: Edges, length: int) -> list[int]:
        incoming_labels = [self.word_end] * (length + 1)
        best_scores = [0.0] + [-math.inf] * length
        unknown_score = min(self._priorities.values()) - _UNKNOWN_PENALTY
        for start, end, label in zip(*map(memoryview, edges)):
            score = best_scores[start] + (
                self._scores[label] if label < self.word_end else unknown_score
            )
            if score > best_scores[end]:
                # Reset the score at each word boundary so rounding cannot depend on earlier words.
                incoming_labels[end], best_scores[end] = label, (
                    0.0 if label == self.word_end else score
                )
        return incoming_labels

    def _merge_into_themselves(self, left: int, right: int) -> bool:
        pair = [piece for piece in (self.spelling(left), self.spelling(right)) if piece]
        parts = list("".join(pair))
        while len(parts) > 1:
            priorities = [
                self._priorities.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            index = priorities.index(max_priority := max(priorities))
            if max_priority == -math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == pair


def _text_to_symbols(text: str) -> np.ndarray:
    """Encode text as code points plus one, reserving zero for word boundaries."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32) + 1
