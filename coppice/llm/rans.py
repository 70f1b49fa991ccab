"""Compress token ids into frames with a static range asymmetric numeral system (rANS; Duda, 2013; Giesen, 2014).

The blocks of a frame share one frequency table and are otherwise independent. Each block interleaves 32 coders in one
stream of words. Its checkpoint (stream length and coder states) and checksum allow it to be decoded on its own, or in
lockstep with any other blocks. All numbers are little-endian and unsigned:

    header       magic, number of ids, ids per block, number of distinct ids      4 x 32 bits
    table        per distinct id, ascending: id, frequency out of 2^20            2 x 32 bits
    checkpoints  per block: words in its stream, CRC-32 of its ids; states        2 x 32 bits; 32 x 64 bits
    checksum     CRC-32 of all the above                                          32 bits
    streams      the words of each block, in decoding order                       32 bits each
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from coppice.llm.arrays import sizes_to_offsets

NUM_LANES = 32
IDS_PER_BLOCK = 16_384

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIII")
_FREQUENCY_TABLE_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("words", "<u4"), ("crc", "<u4"), ("states", "<u8", NUM_LANES)]
)
_PRECISION_BITS = 20
# Renormalization keeps each state within [2^31, 2^63) by writing or reading 32 bits at a time.
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def encode_frame(ids: np.ndarray, block_size: int = IDS_PER_BLOCK) -> bytes:
    """Compress a non-empty array of ids, each below 2^20, into blocks of up to roughly ``block_size`` ids."""
    if not len(ids) or ids.min() < 0 or ids.max() >> _PRECISION_BITS:
        raise ValueError(f"a frame takes one or more ids in [0, 2^{_PRECISION_BITS})")
    ids = ids.astype("<u4")
    n_steps = -(-len(ids) // (-(-len(ids) // block_size) * NUM_LANES))
    block_size = n_steps * NUM_LANES
    n_blocks = -(-len(ids) // block_size)
    symbol_grid = np.pad(ids, (0, n_blocks * block_size - len(ids)), "edge").reshape(
        n_blocks, n_steps, NUM_LANES
    )
    frequencies = _normalize_frequencies(np.bincount(ids))
    cum_freqs = sizes_to_offsets(frequencies).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)

    states = np.full((n_blocks, NUM_LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbol_grid.shape, "<u4")
    is_written = np.empty(symbol_grid.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = symbol_grid[:, step].astype(np.int64)
        frequency = frequencies[symbols]
        is_written[:, step] = overflows = states >= frequency << (63 - _PRECISION_BITS)
        words[:, step] = states
        quotient, remainder = np.divmod(
            states >> (overflows * np.uint64(32)), frequency
        )
        states = (quotient << _PRECISION_BITS) + remainder + cum_freqs[symbols]

    table = np.empty(np.count_nonzero(frequencies), _FREQUENCY_TABLE_DTYPE)
    table["id"], table["frequency"] = (
        np.flatnonzero(frequencies),
        frequencies[frequencies > 0],
    )
    checkpoints = np.empty(n_blocks, _CHECKPOINT_DTYPE)
    checkpoints["words"], checkpoints["states"] = is_written.sum(axis=(1, 2)), states
    checkpoints["crc"] = _block_checksums(ids, block_size)
    metadata = (
        _HEADER.pack(_MAGIC, len(ids), block_size, len(table))
        + table.tobytes()
        + checkpoints.tobytes()
    )
    return (
        metadata + struct.pack("<I", zlib.crc32(metadata)) + words[is_written].tobytes()
    )


def decode_frame(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``. Only the blocks covering that range are decoded and verified."""
    n_ids, block_size, table, checkpoints, words = _parse_frame(frame)
    start, stop, _ = slice(start, stop).indices(n_ids)
    blocks = slice(start // block_size, -(-stop // block_size))
    cursors = sizes_to_offsets(checkpoints["words"])[:-1][blocks, None] - 1
    states = checkpoints["states"][blocks].astype(np.uint64)
    frequencies = table["frequency"].astype(np.uint64)
    cum_freqs = sizes_to_offsets(table["frequency"]).astype(np.uint64)
    slot_to_symbol = np.repeat(
        np.arange(len(table), dtype=np.min_scalar_type(len(table))), table["frequency"]
    )

    symbol_grid = np.empty(
        (len(states), block_size // NUM_LANES, NUM_LANES), slot_to_symbol.dtype
    )
    for step in range(symbol_grid.shape[1]):
        slots = states & ((1 << _PRECISION_BITS) - 1)
        symbol_grid[:, step] = symbols = slot_to_symbol[slots.view(np.int64)].astype(
            np.int64
        )
        states = (
            frequencies[symbols] * (states >> _PRECISION_BITS)
            + slots
            - cum_freqs[symbols]
        )
        underflows = states < _STATE_LOWER_BOUND
        positions = cursors + underflows.cumsum(axis=1)
        states = np.where(
            underflows, states << 32 | words.take(positions, mode="clip"), states
        )
        cursors = positions[:, -1:]

    base_offset = blocks.start * block_size
    ids = table["id"].take(symbol_grid.reshape(-1)[: n_ids - base_offset])
    if (states != _STATE_LOWER_BOUND).any() or _block_checksums(
        ids, block_size
    ) != checkpoints["crc"][blocks].tolist():
        raise CorruptFrameError("a block fails its checksum")
    return ids[start - base_offset : stop - base_offset]


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2^20, giving every observed id a frequency of at least 1."""
    is_present = counts > 0
    frequencies = (
        is_present
        + counts * ((1 << _PRECISION_BITS) - is_present.sum()) // counts.sum()
    )
    frequencies[counts.argmax()] += (1 << _PRECISION_BITS) - frequencies.sum()
    return frequencies


def _block_checksums(ids: np.ndarray, block_size: int) -> list[int]:
    return [
        zlib.crc32(ids[start : start + block_size])
        for start in range(0, len(ids), block_size)
    ]


def _parse_frame(frame: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    if len(frame) < _HEADER.size or not frame.startswith(_MAGIC):
        raise CorruptFrameError("not a frame of token ids")
    _, n_ids, block_size, n_symbols = _HEADER.unpack_from(frame)
    table_end = _HEADER.size + n_symbols * _FREQUENCY_TABLE_DTYPE.itemsize
    metadata_end = (
        table_end + -(-n_ids // max(block_size, 1)) * _CHECKPOINT_DTYPE.itemsize
    )
    if frame[metadata_end : metadata_end + 4] != struct.pack(
        "<I", zlib.crc32(frame[:metadata_end])
    ):
        raise CorruptFrameError("the header, table or checkpoints fail their checksum")
    checkpoints = np.frombuffer(frame[table_end:metadata_end], _CHECKPOINT_DTYPE)
    if len(frame) != metadata_end + 4 + 4 * checkpoints["words"].sum():
        raise CorruptFrameError("the streams are not as long as the checkpoints say")
    # Pad with one word so that coders have a valid index even when the streams are empty.
    words = np.frombuffer(frame[metadata_end + 4 :] + bytes(4), "<u4")
    return (
        n_ids,
        block_size,
        np.frombuffer(frame[_HEADER.size : table_end], _FREQUENCY_TABLE_DTYPE),
        checkpoints,
        words,
    )
