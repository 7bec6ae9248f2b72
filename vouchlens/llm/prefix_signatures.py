"""Prefix-filter signatures for set similarity joins. Any two similar sets share a signature.

A set's tokens are sorted by ascending frequency and bucketed by frequency class and hash. Each
class has an arity k: 1 for rare tokens, higher for frequent ones, which are not selective alone.
Every k-combination of prefix tokens in a bucket forms a signature (based on Wang et al., 2016).

Two sets with no common signature share at most k - 1 prefix tokens per bucket, so each additional
token in a bucket implies one that is missing from the other set. The prefix is extended until the
number of missing tokens exceeds what the similarity threshold allows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", Column, np.ndarray)

# (minimum frequency level, minimum threshold) for pairs and triples; the levels correspond to 16
# and 1024 documents. Lower thresholds give long prefixes with too many combinations.
_CLASSES = ((5, Fraction(1, 2)), (11, Fraction(7, 10)))


def compute_signatures(
    tokens: np.ndarray, frequency_levels: np.ndarray, size: int, threshold: Fraction
) -> dict[int, int]:
    """Compute signatures for a set of ``size`` from its ``tokens`` that also occur in other sets.

    Each signature maps to an overlap bound. Two similar sets share a signature whose bound is at
    least their required overlap on both sides, so matches with a smaller bound can be pruned.
    """
    class_levels = [
        level for level, min_threshold in _CLASSES if threshold >= min_threshold
    ]
    arities = (
        np.searchsorted(class_levels, frequency_levels, side="right") + 1
    ).tolist()
    min_overlap = math.ceil(threshold * size)
    # A pair is matched at the scale of its smaller set, which may be as small as min_overlap.
    scales = range(_scale(min_overlap, threshold), _scale(size, threshold) + 1)
    overlap_bounds: dict[int, int] = {}
    for scale in scales:
        num_buckets, scale_arities = (
            (1 << scale - 1, arities) if scale else (1, [1] * len(arities))
        )
        for signature, overlap_bound in _combinations(
            tokens.tolist(), scale_arities, num_buckets, min_overlap
        ):
            if overlap_bound > overlap_bounds.get(signature, 0):
                overlap_bounds[signature] = overlap_bound
    return overlap_bounds


def meets_jaccard_threshold(
    overlap: Numbers, size: Numbers, other_size: Numbers, threshold: Fraction
) -> Numbers:
    """Return whether sets with the given sizes and overlap meet the Jaccard ``threshold``."""
    overlap_factor = threshold.numerator + threshold.denominator
    return overlap * overlap_factor >= (size + other_size) * threshold.numerator


def _scale(size: int, threshold: Fraction) -> int:
    """Return the scale s, for 2 ** (s - 1) hash buckets, or 0 for sets too small for combinations.

    Each bucket should get a few prefix tokens. It also extends the prefix by 0 + 1 + 2 tokens, so
    the bucket count is capped at a quarter of the overlap to ensure every set has enough tokens.
    """
    overlap = math.ceil(threshold * size)
    return min((size - overlap) // 2, overlap // 4).bit_length()


def _combinations(
    tokens: Sequence[int], arities: Sequence[int], num_buckets: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    overlap_bound = len(tokens)
    prefix_buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
    for token, arity in zip(tokens, arities):
        if overlap_bound < min_overlap:
            return
        bucket = prefix_buckets[arity, token % num_buckets]
        if len(bucket) >= arity - 1:
            for other_tokens in combinations(bucket, arity - 1):
                yield reduce(xor, other_tokens, token), overlap_bound
            overlap_bound -= 1
        bucket.append(token)
