"""Bit-sliced search for 64-bit fingerprints within a Hamming radius, 64 comparisons per word.

The fingerprints are stored transposed: plane b of a block holds bit b of 64 fingerprints. Comparing
one fingerprint with a block takes one XOR per plane, and the 64 distances are summed in bit-sliced
counters. Unrelated fingerprints differ in about half their bits, so most blocks are pruned after
a third of the planes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shelfmark.llm.arrays import concat_ranges

BITS = 64
# Fingerprint-to-block comparisons per batch, sized to fit the CPU cache.
BLOCKS_PER_BATCH = 1 << 14

_ALL_ONES = np.uint64(2**64 - 1)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit i of ``planes[b, k]`` is bit b of fingerprint ``64 * k + i``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) within ``radius``, with ``starts[i] <= j < stops[i]``."""
    planes = bit_planes(fingerprints)
    query_indices = np.flatnonzero(starts < stops)
    first_blocks = starts[query_indices] // BITS
    n_blocks = (stops[query_indices] - 1) // BITS + 1 - first_blocks
    batch_starts = np.unique(
        np.cumsum(n_blocks) // BLOCKS_PER_BATCH, return_index=True
    )[1]
    for start, stop in pairwise([*batch_starts, len(query_indices)]):
        query_idx = np.repeat(query_indices[start:stop], n_blocks[start:stop])
        block = concat_ranges(first_blocks[start:stop], n_blocks[start:stop])
        first_lane = starts[query_idx] - BITS * block
        stop_lane = stops[query_idx] - BITS * block
        masks = _lane_mask_from(first_lane) & ~_lane_mask_from(stop_lane)
        matches, masks = _within_radius(
            planes, fingerprints[query_idx], block, masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(masks))
        yield query_idx[matches[row]], BITS * block[matches[row]] + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with a match within the radius, and their lane masks."""
    # Bias the counters so that a lane overflows exactly when its distance exceeds the radius.
    width = max(radius.bit_length(), 2)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_ONES if bias >> n & 1 else 0, np.uint64)
        for n in range(width)
    ]
    active = np.arange(len(blocks))
    for first in range(0, BITS, 4):
        a, b, c, d = (
            planes[n][blocks] ^ -(queries >> n & 1) for n in range(first, first + 4)
        )
        counter[0], carry_ab = _carry_save_add(counter[0], a, b)
        counter[0], carry_cd = _carry_save_add(counter[0], c, d)
        counter[1], carry = _carry_save_add(counter[1], carry_ab, carry_cd)
        for n in range(2, width):
            counter[n], carry = counter[n] ^ carry, counter[n] & carry
        masks = masks & ~carry
        if not masks.all():
            keep = np.flatnonzero(masks)
            active, queries, blocks, masks = (
                active[keep],
                queries[keep],
                blocks[keep],
                masks[keep],
            )
            counter = [bit_slice[keep] for bit_slice in counter]
            if not len(keep):
                break
    return active, masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < BITS,
        _ALL_ONES << np.clip(lane, 0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
