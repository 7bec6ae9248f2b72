"""Shifted Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

# 12 axes of 5 bits each give 60-bit keys.
_AXES, _BITS = 12, 5
_MAX_SHIFT = 0.5


@dataclass(frozen=True)
class Curves:
    """Locality-preserving orderings that tend to keep vectors with similar directions close."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate random curves, centred and scaled so that the sample fills their grids."""
        rng = np.random.default_rng(seed)
        unit_vectors = _l2_normalize(sample)
        centre = unit_vectors.mean(axis=0)
        dimensions = sample.shape[1]
        random_matrices = rng.standard_normal(
            (num_curves, max(dimensions, _AXES), _AXES)
        )
        projections = np.linalg.qr(random_matrices).Q[:, :dimensions]
        std_devs = ((unit_vectors - centre) @ projections).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (num_curves, 1, _AXES))
        return cls(centre, projections / np.maximum(std_devs, 1e-9), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector on each curve."""
        unit_coords = (
            np.tanh((_l2_normalize(vectors) - self.centre) @ self.projections) + 1
        ) / 2
        cells = (unit_coords + self.shifts) / (1 + _MAX_SHIFT) * (1 << _BITS)
        return hilbert_index(cells.astype(np.uint8).T, _BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert indices of grid cells, given one array per axis (Skilling, 2004)."""
    axes = np.array(cells, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the axes' bits, most significant first, now gives the Gray code of the index.
    index = np.zeros(axes.shape[1:], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
