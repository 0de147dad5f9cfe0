"""Utilities for ragged arrays, represented as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. The offsets must cover all values."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Slice rows into balanced batches whose total size is at most about `max_batch_size`.

    Rows are never split or dropped.
    """
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_batch_size + 1, endpoint=False
    )
    boundaries = np.unique(
        [*np.searchsorted(offsets, target_offsets), len(sizes)]
    ).tolist()
    return (slice(start, end) for start, end in pairwise(boundaries))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode each row of numbers as a single binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers from 0 to 2^64 - 1 with a byte shuffle followed by zstd.

    Grouping bytes of equal significance improves the compression ratio.
    """
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    header = len(values).to_bytes(4) + byte_width.to_bytes(1)
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into unsigned integers."""
    count = int.from_bytes(packed[:4])
    byte_width = packed[4]
    value_bytes = np.zeros((count, 8), np.uint8)
    if byte_width:
        byte_planes = np.frombuffer(
            pa.decompress(packed[5:], count * byte_width, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(byte_planes.reshape(byte_width, count)):
            value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()
