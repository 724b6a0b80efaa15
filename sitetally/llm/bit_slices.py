"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Fingerprints are stored transposed: each word of a bit *plane* holds the same bit for a *block* of 64 fingerprints, one
per *lane*. The distance counters between a query and a block use the same layout, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sitetally.llm.arrays import batch_slices, concat_ranges

BITS = LANES = 64
_BLOCKS_AT_ONCE = 1 << 14
_LOW_LANE_MASKS = np.array(
    [(1 << count) - 1 for count in range(LANES + 1)], dtype=np.uint64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into an array of shape (planes, blocks), zero-padding the last block."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )


def carry_save_add(
    counter_bits: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add `2 ** len(counter_bits)` one-bit addends to each lane's counter in place, and return the overflow mask.

    Each counter bit consumes two words at a time and emits one carry word, which avoids ripple carries.
    """
    for position, counter_bit in enumerate(counter_bits):
        carries = []
        for first, second in zip(addends[::2], addends[1::2]):
            partial_sum = counter_bit ^ first
            carries.append(counter_bit & first | partial_sum & second)
            counter_bit = partial_sum ^ second
        counter_bits[position], addends = counter_bit, carries
    return addends[0]


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries with a match within `radius`, and the masks of their matching lanes.

    Each query is compared with the lanes of its block selected by `lane_masks`. Counters are initialized to overflow
    as soon as the distance exceeds the radius. A comparison exits early once all its lanes have overflowed, which
    takes about a quarter of the planes for unrelated fingerprints.
    """
    step = 1 << radius.bit_length()
    counter_bits = [
        lane_masks * np.uint64(step - 1 - radius >> position & 1)
        for position in range(radius.bit_length())
    ]
    query_indices = np.arange(len(queries))
    for first_bit in range(0, BITS, step):
        mismatches = [
            planes[bit].take(blocks) ^ -(queries >> bit & 1)
            for bit in range(first_bit, first_bit + step)
        ]
        lane_masks = lane_masks & ~carry_save_add(counter_bits, mismatches)
        active = np.flatnonzero(lane_masks)
        query_indices, queries, blocks, lane_masks, *counter_bits = (
            values.take(active)
            for values in (query_indices, queries, blocks, lane_masks, *counter_bits)
        )
        if not len(active):
            break
    return query_indices, lane_masks


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs `i < j < ends[i]` whose fingerprints differ in at most `radius` bits."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in batch_slices(block_counts, _BLOCKS_AT_ONCE):
        query = np.repeat(starts[batch] - 1, block_counts[batch])
        block = concat_ranges(starts[batch] // LANES, block_counts[batch])
        before_end, before_start = (
            _LOW_LANE_MASKS.take(bound - block * LANES, mode="clip")
            for bound in (ends[query], query + 1)
        )
        matched, lane_masks = find_lanes_within_radius(
            planes, fingerprints[query], block, before_end & ~before_start, radius
        )
        match_index, lane = np.nonzero(unpack_bits(lane_masks))
        yield query[matched][match_index], block[matched][match_index] * LANES + lane
