"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Each block of 64 fingerprints is transposed into 64 words (bit planes), where word b holds bit b of every fingerprint.
One XOR then compares a query bit against the whole block, and the 64 distances accumulate in bit-sliced counters that
use one word per counter bit.
"""

import numpy as np

from tokensieve.llm.arrays import parent_indices, concat_ranges

BITS = 64
LANES = 64
BITS_BETWEEN_CHECKS = 8

_ALL_LANES = np.uint64(2**LANES - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where ``planes[bit, block]`` holds that bit, one fingerprint per lane."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(later, earlier)`` indices of same-bucket fingerprints within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    query, block, active_lanes = _plan_comparisons(offsets)

    # Initialize the counters so that they overflow when the distance reaches radius + 1.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]

    for first_bit in range(0, BITS, BITS_BETWEEN_CHECKS):
        query_fingerprints = fingerprints[query]
        for bit in range(first_bit, first_bit + BITS_BETWEEN_CHECKS, 2):
            low_diff, high_diff = (
                planes[b][block] ^ -(query_fingerprints >> b & 1)
                for b in (bit, bit + 1)
            )
            counters[0], carry = _carry_save_add(counters[0], low_diff, high_diff)
            for i in range(1, counter_bits):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            active_lanes &= ~carry
        candidates = np.flatnonzero(active_lanes)
        query, block, active_lanes, *counters = (
            values[candidates] for values in (query, block, active_lanes, *counters)
        )

    matches, lane = np.nonzero(unpack_bits(active_lanes))
    return query[matches], block[matches] * LANES + lane


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _plan_comparisons(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query, block, lane mask)`` arrays that pair each query with the earlier members of its bucket."""
    bucket_start = offsets[parent_indices(offsets)]
    queries = np.flatnonzero(bucket_start < np.arange(len(bucket_start)))
    first_block = bucket_start[queries] // LANES
    block_counts = (queries - 1) // LANES - first_block + 1
    query = np.repeat(queries, block_counts)
    block = concat_ranges(first_block, block_counts)
    low, high = (
        np.clip(bound - block * LANES, 0, LANES).astype(np.uint64)
        for bound in (bucket_start[query], query)
    )
    return query, block, _ALL_LANES >> (LANES - (high - low)) << low
