"""NumPy helpers for ragged arrays, stored as flat values and ``offsets``: item i is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for every i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys and return the sorted keys with their original indices.

    Sorting values is several times faster than argsort, so the index is packed into the low bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty strings."""
    _, offsets, data = (
        strings := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` in an Arrow binary array without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map bytes to a boolean mask using a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating nulls as empty lists."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole items, about ``chunk_size`` values each, so working arrays fit in cache."""
    for start, stop in pairwise(run_offsets(changes(offsets[:-1] // chunk_size))):
        yield slice(int(start), int(stop))


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that every input bit affects the high bits."""
    return (hashes ^ (hashes >> 32)) * np.uint64(_BASE)


class RollingHash:
    """Computes the Karp-Rabin hash, modulo 2**64, of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        self._powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
        self._sums = np.cumprod(np.full(len(data) + 1, _INVERSE_BASE, np.uint64))
        self._sums[1:] *= data + np.uint16(1)
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts]) * self._powers[ends]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` bytes."""
        return mix_hash_bits(
            (self._sums[width:] - self._sums[:-width]) * self._powers[width:]
        )
