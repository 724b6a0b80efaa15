"""Length-limited canonical Huffman codes, with vectorized encoding and decoding of rows of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from sitetally.llm.arrays import counts_to_bounds, owners, concat_ranges, run_start_mask

# A code must fit in the four bytes that are read from the byte where it starts.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of each id, limited to `max_bits`. Ids that never occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used_ids) <= 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id code lengths. Codes are ordered by length, then by id.

    Each row of ids is encoded most significant bit first and padded to a byte boundary. Its checkpoints are the bit
    offsets of every `block_tokens`-th id, so decoding can start at any block without reading the preceding ones.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int) -> None:
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        unused_bits = self._width - lengths[self._ids].astype(np.int64)
        self._table_rows = 1 << unused_bits
        self._codes = np.zeros(len(lengths), dtype=np.uint64)
        self._codes[self._ids] = counts_to_bounds(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps each `_width`-bit value to the id whose code is its prefix."""
        return np.repeat(self._ids.astype(np.uint32), self._table_rows)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Encode non-empty rows of ids and return the bytes and the checkpoints, each with their row bounds."""
        counts = np.diff(bounds)
        unpadded_offsets = counts_to_bounds(self.lengths[ids])
        byte_bounds = counts_to_bounds((np.diff(unpadded_offsets[bounds]) + 7) // 8)
        offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unpadded_offsets[bounds[:-1]], counts
        )

        # A code spans at most two 32-bit words: the one where it starts and the next.
        word_idx = offsets >> 5
        run_starts = np.flatnonzero(run_start_mask(word_idx))
        word_pairs = np.bitwise_or.reduceat(
            self._codes[ids] >> (offsets & 31).astype(np.uint64), run_starts
        )
        words = np.zeros(byte_bounds[-1] // 4 + 2, dtype=np.uint64)
        words[word_idx[run_starts]] = word_pairs >> 32
        words[word_idx[run_starts] + 1] |= word_pairs & 0xFFFFFFFF

        block_bounds = counts_to_bounds(-(-counts // self.block_tokens))
        row = owners(block_bounds)
        checkpoints = (
            offsets[
                bounds[row]
                + concat_ranges(0, np.diff(block_bounds)) * self.block_tokens
            ]
            - 8 * byte_bounds[row]
        )
        return (words.astype(">u4").view(np.uint8), byte_bounds), (
            checkpoints,
            block_bounds,
        )

    def decode(
        self, payload: np.ndarray, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at `bit_offsets` and hold `counts` ids, vectorized across blocks."""
        padded = np.append(payload, np.zeros(4, dtype=np.uint8))
        byte_windows = np.ndarray(
            len(payload), dtype=">u4", buffer=padded, strides=(1,)
        ).astype(np.uint32)
        longest_first = np.argsort(-counts, kind="stable")
        offsets = bit_offsets[longest_first]
        output_starts = counts_to_bounds(counts)[longest_first]
        ids = np.empty(counts.sum(), dtype=np.uint32)
        active_counts = len(counts) - np.cumsum(np.bincount(counts))[:-1]
        for step, num_active in enumerate(active_counts.tolist()):
            offsets = offsets[:num_active]
            lookahead = (
                byte_windows[offsets >> 3] >> (32 - self._width - (offsets & 7))
            ) & ((1 << self._width) - 1)
            ids[output_starts[:num_active] + step] = decoded_ids = self._table[
                lookahead
            ]
            offsets += self.lengths[decoded_ids]
        return ids
