"""A succinct balanced-parentheses tree, using two bits per node, with vectorised queries.

A depth-first traversal emits an opening parenthesis on entering a node and a closing one on leaving it. The excess at
a position is the number of open nodes there. A range min-max tree over blocks of bits (Navarro and Sadakane, 2014)
stores each range's minimum and maximum excess, so a search for a closing parenthesis skips ranges that cannot hold it.
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 128

# Per-byte lookup tables: the cumulative excess at each bit, and the first bit where it has dropped by 1, 2 ... 9.
_BYTE_PREFIX_EXCESS = np.cumsum(
    2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1, axis=1
)
_BYTE_FIRST_DROP_POSITION = (
    np.minimum.accumulate(_BYTE_PREFIX_EXCESS, axis=1)[:, :, None] > -np.arange(1, 10)
).sum(axis=1)


class BalancedParenthesesTree:
    """A succinct tree built from node `depths` in depth-first preorder, with the root at depth 0."""

    def __init__(self, depths: np.ndarray) -> None:
        self._size = 2 * len(depths)
        self._blocks = 1 << (self._size // _BLOCK_BITS).bit_length()
        bits = np.zeros(self._blocks * _BLOCK_BITS, bool)
        bits[2 * np.arange(len(depths)) - depths] = True
        self._opens = _RankBitVector(bits)
        self._leaves = _RankBitVector(bits & ~np.roll(bits, -1))

        byte_start_excess = self.excess(np.arange(0, len(bits), 8))
        self._least, self._greatest = (
            _build_segment_tree(
                op,
                (
                    byte_start_excess
                    + op.reduce(_BYTE_PREFIX_EXCESS, axis=1)[self._opens.bytes]
                ).reshape(self._blocks, -1),
            )
            for op in (np.minimum, np.maximum)
        )

    def openings(self) -> np.ndarray:
        """Return the position of each node's opening parenthesis."""
        return np.flatnonzero(
            np.unpackbits(self._opens.bytes, count=self._size, bitorder="little")
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as `()`, that open before each position."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes open just before each position. At an opening parenthesis, this is the node's depth."""
        return 2 * self.rank(positions) - positions

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each opening position."""
        targets = self.excess(open_positions)
        close_positions = self._search_block(open_positions + 1, targets)
        unresolved = np.flatnonzero(close_positions < 0)
        blocks = self._next_block_with(
            targets[unresolved], (open_positions[unresolved] + 1) // _BLOCK_BITS
        )
        close_positions[unresolved] = self._search_block(
            blocks * _BLOCK_BITS, targets[unresolved]
        )
        return close_positions

    def parents(self) -> np.ndarray:
        """Return each node's parent, the nearest preceding node one level up. The root is its own parent."""
        depths = self.excess(self.openings())
        keys = depths * len(depths) + np.arange(len(depths))
        sorted_keys = np.sort(keys)
        return sorted_keys[
            np.maximum(np.searchsorted(sorted_keys, keys - len(depths)) - 1, 0)
        ] % len(depths)

    def _search_block(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Scan from each position to its block's end for the first bit where the excess drops to the target, or -1."""
        results = np.full(len(positions), -1)
        active = np.arange(len(positions))
        while len(active):
            # Shift out the bits before the position and pad with opening parentheses, which can never match.
            remaining_bits = (
                (self._opens.bytes[positions >> 3].astype(np.int64) | 0xFF00)
                >> (positions & 7)
            ) & 0xFF
            offsets = _BYTE_FIRST_DROP_POSITION[
                remaining_bits,
                np.minimum(self.excess(positions) - targets[active], 9) - 1,
            ]
            results[active] = np.where(offsets < 8, positions + offsets, -1)
            positions = (positions | 7) + 1
            still_active = (offsets == 8) & (positions % _BLOCK_BITS != 0)
            positions = positions[still_active]
            active = active[still_active]
        return results

    def _next_block_with(self, targets: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Find the next block where the excess reaches each target by ascending, then descending, the min-max tree."""

        def contains_target(nodes: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
            return (self._least[nodes] <= targets[query_indices]) & (
                targets[query_indices] <= self._greatest[nodes]
            )

        nodes, active = blocks + self._blocks, np.arange(len(blocks))
        while len(
            active := active[
                (nodes[active] % 2 == 1) | ~contains_target(nodes[active] | 1, active)
            ]
        ):
            nodes[active] //= 2
        nodes += 1
        while len(active := np.flatnonzero(nodes < self._blocks)):
            nodes[active] = 2 * nodes[active] + ~contains_target(
                2 * nodes[active], active
            )
        return nodes - self._blocks


class _RankBitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bytes = np.packbits(bits, bitorder="little")
        self._words = self.bytes.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


def _build_segment_tree(op: np.ufunc, blocks: np.ndarray) -> np.ndarray:
    """Reduce the rows of `blocks` with `op` into a segment tree in heap layout: node i has children 2i and 2i + 1."""
    levels = [op.reduce(blocks, axis=1)]
    while len(levels[0]) > 1:
        levels.insert(0, op(levels[0][::2], levels[0][1::2]))
    return np.concatenate([[0], *levels]).astype(np.int32)
