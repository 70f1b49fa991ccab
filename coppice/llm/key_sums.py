"""Aggregate corpus-wide sums by key and return them to each sender that requested them.

Shuffling one row per word or shingle costs many times the size of the text. Instead, each sender packs its distinct
keys into one request per hash range and receives the sums in the same order, without the keys. A task reads from at
most ``FAN_IN`` senders. With more senders, relay tasks merge requests and forward them as a tree aggregation, so even
very frequent keys cause no skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import (
    BinaryBuffer,
    sizes_to_offsets,
    run_offsets,
    sort_hashes,
    to_binary,
)
from coppice.llm.frames import by_task, checkpoint_frame

FAN_IN = 1 << 14
REQUEST_SCHEMA = "sender long, place long, keys binary, steps binary, values binary"
_RESPONSE_SCHEMA = "sender long, place long, payload binary"
# A key's low bytes are stored raw. The rest is delta-encoded, and centred so that small deltas fit a one-byte varint.
_LOW_BYTES, _STEP_CENTRE = 5, 64


class KeyTotals(NamedTuple):
    """The corpus-wide ``totals`` for each of a sender's keys, and whether the sender ``owns`` the key.

    Among the senders whose first value for a key is positive, exactly one owns it. This allows counting distinct keys.
    """

    totals: np.ndarray
    owns: np.ndarray

    @classmethod
    def read(cls, answers: pa.Table, width: int) -> KeyTotals:
        totals = unpack_integers(answers.sort_by("place")["payload"]).reshape(-1, width)
        owns = (totals[:, 0] & 1).astype(bool)
        totals[:, 0] >>= 1
        return cls(totals, owns)


def num_key_ranges(n_senders: int) -> int:
    """Return the number of hash ranges per sender, chosen so that a task receives about one sender's worth of keys."""
    return max(1, min(n_senders, FAN_IN))


def pack_request(
    sender: int, keys: np.ndarray, values: np.ndarray, n_ranges: int
) -> pa.Table:
    """Pack sorted 64-bit hashes, each with a row of integers, into one request row per hash range (``place``)."""
    range_ids = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.int64
    )
    offsets = run_offsets(range_ids)
    packed = *_pack_keys(keys, offsets), pack_integers(
        values, offsets * values.shape[1]
    )
    unique_ranges = range_ids[offsets[:-1]]
    return pa.table(
        [np.full(len(unique_ranges), sender), unique_ranges, *packed],
        ["sender", "place", "keys", "steps", "values"],
    )


def aggregate_requests(
    requests: DataFrame, n_senders: int, n_ranges: int, width: int
) -> DataFrame:
    """Sum values by key and return one response per request row, to be decoded with :meth:`KeyTotals.read`.

    Senders must be numbered from 0.
    """
    n_relays = max(1, math.ceil(n_senders / FAN_IN))
    routed = requests.withColumn(
        "task", F.expr(f"sender div {FAN_IN} * {n_ranges} + place")
    )
    if n_relays == 1:
        return by_task(routed, n_ranges).applyInArrow(
            lambda group: _MergedRequests(group, width).answer(), _RESPONSE_SCHEMA
        )
    routed = checkpoint_frame(routed)
    n_tasks = n_relays * n_ranges
    n_subranges = num_key_ranges(n_relays)

    def forward_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group, width)
        return pack_request(
            group["task"][0].as_py() // n_ranges,
            merged.keys,
            merged.totals,
            n_ranges * n_subranges,
        )

    def relay_responses(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _MergedRequests(group, width).answer(KeyTotals.read(answers, width))

    forwarded = by_task(routed, n_tasks).applyInArrow(forward_requests, REQUEST_SCHEMA)
    responses = checkpoint_frame(
        aggregate_requests(forwarded, n_relays, n_ranges * n_subranges, width)
    )
    responses = responses.withColumn(
        "task", F.expr(f"sender * {n_ranges} + place div {n_subranges}")
    )
    return (
        by_task(routed, n_tasks)
        .cogroup(by_task(responses, n_tasks))
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


class _MergedRequests:
    """Requests from several senders, merged into distinct ``keys`` and their ``totals``."""

    def __init__(self, requests: pa.Table, width: int):
        self._questions = requests
        keys, offsets = _unpack_keys(requests)
        self._offsets, (keys, self._order) = offsets * width, sort_hashes(keys)
        self._values = (
            unpack_integers(requests["values"])
            .reshape(-1, width)
            .take(self._order, axis=0)
        )
        self._runs = run_offsets(keys)
        running_totals = np.cumsum(self._values, axis=0).take(
            self._runs[1:] - 1, axis=0
        )
        self.keys = keys.take(self._runs[:-1])
        self.totals = np.diff(running_totals, axis=0, prepend=0)

    def answer(self, sums: KeyTotals | None = None) -> pa.Table:
        """Build one response per request from the per-key ``sums``, which default to the locally merged totals."""
        totals = self.totals if sums is None else sums.totals
        run_lengths = np.diff(self._runs)
        candidate_rows = np.flatnonzero(self._values[:, 0] > 0)
        key_ids = np.repeat(np.arange(len(run_lengths)), run_lengths).take(
            candidate_rows
        )
        first_per_key = run_offsets(key_ids)[:-1]
        responses = np.repeat(totals, run_lengths, axis=0)
        responses[:, 0] *= 2
        responses[:, 0][candidate_rows.take(first_per_key)] += (
            1 if sums is None else sums.owns.take(key_ids.take(first_per_key))
        )
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        payloads = pack_integers(responses.take(inverse_order, axis=0), self._offsets)
        return self._questions.select(["sender", "place"]).append_column(
            "payload", payloads
        )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    high = (keys >> np.uint64(8 * _LOW_BYTES)).view(np.int64)
    deltas = np.diff(high, prepend=0)
    deltas[offsets[:-1]] = high[offsets[:-1]]
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES]
    return to_binary(low, offsets), pack_integers(deltas - _STEP_CENTRE, offsets)


def _unpack_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys of all requests and return them with the offsets that delimit each request."""
    (low, byte_offsets), deltas = (
        BinaryBuffer.of(requests["keys"]),
        unpack_integers(requests["steps"]) + _STEP_CENTRE,
    )
    high = np.cumsum(deltas)
    offsets = byte_offsets // _LOW_BYTES
    high -= np.repeat(high[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    keys = (high << 8 * _LOW_BYTES).astype("<u8")
    keys.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES] = low.reshape(-1, _LOW_BYTES)
    return keys, offsets


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the flattened integers as zigzag varints, one binary value per offset range. Most counts take one byte."""
    signed = values.reshape(-1).astype(np.int64, copy=False)
    multibyte_idx = np.flatnonzero((signed < -0x40) | (signed >= 0x40))
    small = signed.astype(np.int8)
    large = signed.take(multibyte_idx)
    first_bytes = ((small + small) ^ (small >> 7)).view(np.uint8)
    remaining = ((large << 1) ^ (large >> 63)).view(np.uint64)
    first_bytes[multibyte_idx], remaining = (
        remaining.astype(np.uint8) | 0x80,
        remaining >> 7,
    )
    extra_sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        extra_sizes += remaining >= 1 << bits
    extra_offsets = sizes_to_offsets(extra_sizes)
    data = np.empty(len(first_bytes) + extra_offsets[-1], np.uint8)
    positions = multibyte_idx + extra_offsets[:-1] + 1
    is_first_byte = np.ones(len(data), bool)
    while len(remaining):
        has_more = remaining >= 0x80
        data[positions], is_first_byte[positions] = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) * 0x80,
            False,
        )
        remaining = remaining.compress(has_more) >> 7
        positions = positions.compress(has_more) + 1
    data[np.flatnonzero(is_first_byte)] = first_bytes
    return to_binary(data, offsets + extra_offsets[multibyte_idx.searchsorted(offsets)])


def unpack_integers(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`pack_integers` into a flat integer array."""
    data = BinaryBuffer.of(payloads).data
    has_more = data >= 0x80
    last_bytes = data.compress(~has_more)
    continuation_positions = np.flatnonzero(has_more)
    values = ((last_bytes >> 1).view(np.int8) ^ -(last_bytes & 1).view(np.int8)).astype(
        np.int64
    )
    penultimate_idx = np.flatnonzero(~has_more[1:].take(continuation_positions))
    positions = continuation_positions.take(penultimate_idx)
    large = (
        data[1:].take(positions).astype(np.uint64) << 7 | data.take(positions) & 0x7F
    )
    pending = np.flatnonzero(has_more.take(positions - 1))
    lookback = 1
    while len(pending):
        large[pending] = (
            large[pending] << 7 | data[positions[pending] - lookback] & 0x7F
        )
        lookback += 1
        pending = pending[has_more[positions[pending] - lookback]]
    values[positions - penultimate_idx] = (large >> 1).view(np.int64) ^ -(
        large & 1
    ).view(np.int64)
    return values
