"""Match many short patterns against one text by binary search over its suffix array."""

import numpy as np

from vouchlens.llm.arrays import parent_indices, concat_ranges, window_ranks


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and the ``patterns`` row index of every match.

    Symbols are positive integers. Zero is padding in the patterns and a separator in the text,
    which no match can span. Suffixes are sorted only up to the length of the longest pattern.
    """
    max_length = patterns.shape[1]
    dense_ids = np.cumsum(np.bincount(text) > 0)[text]
    suffixes = np.argsort(window_ranks(dense_ids, max_length))
    padded = np.append(text, np.zeros(max_length, text.dtype))
    low = np.zeros(len(patterns), np.int64)
    high = np.where(patterns[:, 0] > 0, len(text), 0)
    for offset, symbols in enumerate(patterns.T):
        active = np.flatnonzero((symbols > 0) & (low < high))
        shifted = padded[offset:]
        targets = symbols[active]
        low[active] = _lower_bound(
            shifted, suffixes, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            shifted, suffixes, targets + 1, low[active], high[active]
        )
    return suffixes[concat_ranges(low, high - low)], parent_indices(high - low)


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index with symbol >= target in each suffix range, sorted by ``symbols``."""
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = symbols[suffixes[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
