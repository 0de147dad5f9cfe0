"""Vectorised 64-bit hashing of byte ranges and sliding windows of words."""

from __future__ import annotations

import numpy as np
import xxhash

# The seed used by Spark's `xxhash64`, and the five primes from the XXH64 specification.
SEED = 42
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32
_SPAN_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a uint64 bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 33)) * _P2
    values ^= values >> 29
    values *= _P3
    values ^= values >> 32
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer value. The result is order-sensitive."""
    return mix64(hashes * _P1 + values.astype(np.uint64, copy=False) + _P5)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 of each `data[start:end]`, matching Spark's `xxhash64` on the same bytes."""
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    long_indices = np.flatnonzero(sizes >= _STRIPE_BYTES)
    sizes[long_indices] = 0
    hashes = np.empty(len(sizes), np.uint64)
    for batch_start in range(0, len(sizes), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        hashes[batch] = _hash_short(lanes, starts[batch], sizes[batch])
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    digests = (
        xxhash.xxh64_intdigest(padded[start:end], SEED) for start, end in long_spans
    )
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of the `width` values starting at each index, zero-padding the end."""
    base = int(_P1)
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.cumsum(np.pad(hashes * powers, (1, width)))
    return mix64((prefix_sums[width:-1] - prefix_sums[: len(hashes)]) * inverse_powers)


def _hash_short(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute XXH64 for inputs shorter than a stripe, consuming 8, then 4, then 1 byte at a time."""
    acc = sizes.astype(np.uint64) + (_P5 + np.uint64(SEED))
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        acc[rows] = _rotate_left(acc[rows] ^ lane, 27) * _P1 + _P4
    tails = lanes[starts + (sizes & ~7)]
    rows = np.flatnonzero(sizes & 4 > 0)
    acc[rows] = (
        _rotate_left(acc[rows] ^ (tails[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tails >>= (sizes & 4).astype(np.uint64) * 8
    for offset in range(3):
        rows = np.flatnonzero(sizes & 3 > offset)
        acc[rows] = (
            _rotate_left(acc[rows] ^ (tails[rows] >> 8 * offset & 0xFF) * _P5, 11) * _P1
        )
    return mix64(acc)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
