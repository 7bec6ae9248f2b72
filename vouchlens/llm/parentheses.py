"""Balanced-parentheses forest encoding with a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal writes a 1 on entering a node and a 0 on leaving it. The excess at a
position is the running count of ones minus zeros, so a node closes where the excess first drops
below its opening excess. Each 64-bit block stores its minimum and maximum excess, and searches use
a binary tree over the blocks. All methods are vectorized over arrays of positions.
"""

import numpy as np

from vouchlens.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 64


class BalancedParentheses:
    """A balanced bit sequence in which 1 opens a node and 0 closes it."""

    def __init__(self, bits: np.ndarray) -> None:
        self._opens = _RankBitVector(bits)
        self._leaves = _RankBitVector(bits[:-1] > bits[1:])
        blocks = np.arange(len(self._opens.words))
        excess = self._excess_in(blocks)
        # Binary heap layout: node i has children 2i and 2i + 1, and the blocks are the leaves.
        self._first_block = 1 << len(blocks).bit_length()
        self._lowest = np.full(2 * self._first_block, len(bits) + 1)
        self._highest = np.full(2 * self._first_block, -_BLOCK_BITS - 1)
        self._lowest[self._first_block + blocks] = excess.min(axis=1)
        self._highest[self._first_block + blocks] = excess.max(axis=1)
        level = self._first_block
        while level := level // 2:
            children = slice(2 * level, 4 * level)
            self._lowest[level : 2 * level] = (
                self._lowest[children].reshape(-1, 2).min(axis=1)
            )
            self._highest[level : 2 * level] = (
                self._highest[children].reshape(-1, 2).max(axis=1)
            )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes opened before each position. At an opening, this is the preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves (a 1 followed by a 0) opened before each position."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes that are open immediately after each position."""
        return 2 * self.rank(positions + 1) - (positions + 1)

    def find_close(self, open_positions: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Return the closing position of each node, or of its ancestor ``levels_up`` (must exist)."""
        target = self.excess(open_positions) - 1 - levels_up
        blocks = open_positions // _BLOCK_BITS
        close_positions = self._first_in(blocks, target, after=open_positions)
        unresolved = np.flatnonzero(close_positions < 0)
        target_blocks = self._next_block(blocks[unresolved], target[unresolved])
        close_positions[unresolved] = self._first_in(
            target_blocks, target[unresolved], after=open_positions[unresolved]
        )
        return close_positions

    def _excess_in(self, blocks: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            self._opens.words[blocks].view(np.uint8), bitorder="little"
        )
        deltas = 2 * bits.view(np.int8).reshape(-1, _BLOCK_BITS) - 1
        base_excess = self.excess(blocks * _BLOCK_BITS - 1).astype(np.int32)
        return base_excess[:, None] + deltas.cumsum(axis=1, dtype=np.int8)

    def _first_in(
        self, blocks: np.ndarray, target: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return each block's first position past ``after`` with the target excess, or -1."""
        starts = blocks * _BLOCK_BITS
        is_after = np.arange(_BLOCK_BITS) > (after - starts)[:, None]
        matches = is_after & (self._excess_in(blocks) == target[:, None])
        return np.where(matches.any(axis=1), starts + matches.argmax(axis=1), -1)

    def _next_block(self, blocks: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block containing the target excess: ascend to the right, then descend."""

        def contains_target(nodes: np.ndarray) -> np.ndarray:
            return (self._lowest[nodes] <= target) & (target <= self._highest[nodes])

        nodes = self._first_block + blocks + 1
        while not (found := contains_target(nodes)).all():
            next_nodes = np.where(nodes % 2, (nodes + 1) // 2, nodes + 1)
            nodes = np.where(found, nodes, next_nodes)
        while (is_internal := nodes < self._first_block).any():
            left = np.where(is_internal, 2 * nodes, nodes)
            nodes = left + ~contains_target(left)
        return nodes - self._first_block


class _RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // _BLOCK_BITS + 2) * _BLOCK_BITS, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self.words).astype(np.int64)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(positions, _BLOCK_BITS)
        low_bits_mask = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word] + np.bitwise_count(
            self.words[word] & low_bits_mask
        )
