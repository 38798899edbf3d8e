"""Bit-sliced Hamming distances, for use within a task.

Fingerprints are stored transposed: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints of block ``b``, one
per lane. One bitwise operation on a word therefore updates 64 distances at once.
"""

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64

_WORD = np.dtype("<u8")
_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_AT_ONCE = 1 << 13


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned 64-bit fingerprints into 64 bit planes with one word per block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        _WORD
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype(_WORD, copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the matching comparison indices and lane masks.

    Distances are bit-sliced counters with one word per bit, initialized to overflow exactly when a distance exceeds
    ``radius``. Overflow clears the lane's mask bit, and blocks with no active lanes are pruned.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES if initial_count >> i & 1 else 0, _WORD)
        for i in range(width)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and propagates a single carry.
        partial_sum = counter_bits[0] ^ diff_a
        counter_bits[0], carry = (
            partial_sum ^ diff_b,
            counter_bits[0] & diff_a | partial_sum & diff_b,
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [counter_bit[active] for counter_bit in counter_bits]
            if not active.size:
                break
    return indices, lane_masks


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    block_counts = (ends[rows] - 1) // LANES - (rows + 1) // LANES + 1
    cumulative_counts = np.cumsum(block_counts)
    for batch_start in range(0, block_counts.sum(), _BLOCKS_AT_ONCE):
        comparisons = np.arange(
            batch_start, min(batch_start + _BLOCKS_AT_ONCE, cumulative_counts[-1])
        )
        row_indices = np.searchsorted(cumulative_counts, comparisons, side="right")
        probes = rows[row_indices]
        blocks = (ends[probes] - 1) // LANES - (
            cumulative_counts[row_indices] - 1 - comparisons
        )
        skipped_below = np.maximum(probes + 1 - blocks * LANES, 0).astype(_WORD)
        skipped_above = np.maximum((blocks + 1) * LANES - ends[probes], 0).astype(_WORD)
        candidate_masks = _ALL_LANES << skipped_below & _ALL_LANES >> skipped_above
        matched, lane_masks = match_lanes_within_radius(
            planes, fingerprints[probes], blocks, candidate_masks, radius
        )
        match, lane = np.nonzero(unpack_bits(lane_masks))
        yield np.stack([probes[matched[match]], blocks[matched[match]] * LANES + lane])
