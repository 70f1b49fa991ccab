"""NumPy helpers for ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.learning.trees.draws import splitmix64

# Tasks process text in batches of about this size, which bounds the memory used by temporary arrays.
BATCH_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_MALLOC_WARMUP_BYTES = 31 << 20
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class BinaryBuffer(NamedTuple):
    """String or binary values in a contiguous buffer. Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> BinaryBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty values."""
        values = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Return a binary array with one value per row of ``values``, or per row range if ``offsets`` is given."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = (np.arange(len(values) + 1) if offsets is None else offsets).astype(
        np.int64
    ) * row_bytes
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle values (all first bytes, then all second bytes, etc.) so small numbers compress much better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()


def from_byte_planes(planes: pa.Buffer, dtype: str) -> np.ndarray:
    return np.column_stack(
        tuple(np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1))
    ).view(dtype)[:, 0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def enumerate_ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position within that list, given the list sizes."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows between consecutive offsets. The last offset must be ``len(values)``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=0, dtype=sums.dtype
        )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted uint64 hashes and the indices that sort them.

    Packing each index into the low bits of its hash and sorting the result is faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = np.bitwise_and(packed, ~index_mask, out=packed)
    nearly_sorted |= hashes.astype(np.min_scalar_type(index_mask)).take(order)
    if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
        fixup_order = nearly_sorted.argsort(kind="stable")
        return nearly_sorted.take(fixup_order), order.take(fixup_order)
    return nearly_sorted, order


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the inverse indices mapping each input hash to them."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = np.zeros(len(order), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    # Scattering is much faster with a narrow dtype, since more of the array stays in the CPU cache.
    ranks = is_first.astype(np.min_scalar_type(len(order)))
    inverse = np.empty_like(ranks)
    inverse[order] = np.cumsum(ranks, dtype=ranks.dtype, out=ranks)
    is_first[:1] = True
    return sorted_hashes.compress(is_first), inverse.astype(np.int64)


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items. A slice may exceed ``target_size``, but by less than its last item's size."""
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def text_batch_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def enable_memory_reuse() -> None:
    """Avoid page faults on large temporary arrays: once glibc has freed a large block, it reuses smaller ones."""
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_words(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return windows[start] & _BYTE_MASKS[np.minimum(end - start, 8)]

    lengths = ends - starts
    hashes = splitmix64(read_words(starts, ends)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_spans] - 1) // 8
    list_indices, positions = enumerate_ragged(n_extra_words)
    spans = long_spans[list_indices]
    word_hashes = splitmix64(
        read_words(starts[spans] + 8 * positions + 8, ends[spans])
        + splitmix64(positions)
    )
    hashes[long_spans] += segment_sums(word_hashes, sizes_to_offsets(n_extra_words))
    return splitmix64(hashes)
