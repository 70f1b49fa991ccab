"""Cluster verified near duplicates from LSH-banded sketches, without materializing every pair in a bucket.

Two items are linked if their sketches match in a band and their payloads pass exact verification. The connected
components of those links are computed in three steps, none of which caps the bucket size:

1. Drop items that have no candidate match in their bucket.
2. Verify each remaining item against a few hubs (bucket representatives). This merges a large cluster of near
   duplicates in linear time.
3. Where a bucket still contains several components, verify the pairs *between* components, in tiles of bounded size.

Bands that start at the same sketch byte, their *lead*, share one copy of the items, which is partitioned into shards
(*lanes*) by the value of that byte. Their buckets are merged for the third step, so an item is stored once per lead,
not once per band. Within a shard, a length filter limits comparisons to items whose lengths allow a link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, compress, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.learning.trees.draws import splitmix64
from coppice.llm.arrays import (
    BinaryBuffer,
    enumerate_ragged,
    sizes_to_offsets,
    batch_slices,
    run_offsets,
    segment_sums,
    to_binary,
)
from coppice.llm.components import connected_components, union_links, with_component
from coppice.llm.frames import salted_join, by_task, checkpoint_frame
from coppice.llm.packed import PackedRows
from coppice.runtime import ExecutionLimits, get_shuffle_partitions, batch_by_size

TILE_BYTES_SETTING = "spark.coppice.tileBytes"

_TILE_BYTES = 4 << 20
# Per-member overhead added to the payload size when sizing tiles. It bounds the pair count when payloads are small.
_MEMBER_BYTES = 4 << 10
_SCREENED_MEMBERS = 128
_PAIR_BATCH_SIZE = 1 << 15
# A shard contains complete buckets, so it can afford to screen much larger ones.
_LANE_ROWS = 1 << 14
_LANE_SCREENED_PAIRS = 1 << 31
# Rows with more candidates than this are compared blockwise, which is cheaper than enumerating the pairs.
_MAX_ENUMERATED_PARTNERS = 64
_BLOCK_PAIRS, _BLOCK_ROWS = 1 << 14, 2
# Target total shard size per task, since starting a task costs as much as processing a small shard.
_SHARD_TASK_BYTES = 16 << 20
# Leads and tiles are shuffled in batches of about this size, or of one copy of the sketches if that is larger.
_WAVE_BYTES = 64 << 20


class Matcher(Protocol):
    """Interface for comparing sketches and payloads.

    Each row of ``band_places`` lists the sketch byte offsets of one band. Exact verification receives
    ``pairs_at_once`` pairs per call.
    """

    bands: int
    band_places: np.ndarray
    pairs_at_once: int

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs, given as rows of bytes, that are candidates for exact verification."""

    def similar(self, pairs: Sequence[tuple[bytes, bytes]]) -> list[bool]:
        """Return whether each pair of payloads passes exact verification."""


class ShardedMatcher(Matcher, Protocol):
    """A matcher whose bands share lead bytes, with a cheap prefilter that every candidate pair passes.

    Its sketch size must be a multiple of 64 bits.
    """

    def longest_partners(self, lengths: np.ndarray) -> np.ndarray:
        """Return an upper bound on the length of a match for each item length. The bound grows with the length."""

    def outlines(self, sketches: np.ndarray) -> np.ndarray:
        """Return a compact signature of a few machine words for each sketch, one column per sketch."""

    def may_be_plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Apply the prefilter to signatures laid out along the first axis. The other axes are broadcast."""


class _Buckets(NamedTuple):
    """A shard's row indices for one band, sorted by bucket and length, and the offsets of the bucket boundaries.

    The row at position ``i`` can only match later rows before position ``stops[i]``.
    """

    order: np.ndarray
    runs: np.ndarray
    stops: np.ndarray


def tile_bytes(frame: DataFrame) -> int:
    """Return the target size in bytes of each of the two sides of a tile."""
    return int(frame.sparkSession.conf.get(TILE_BYTES_SETTING, str(_TILE_BYTES)))


def find_similar_groups(
    items: DataFrame, matcher: Matcher, fetch_payloads: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``node`` and ``component`` of every item with at least one link.

    Args:
        items: Materialized rows with a unique ``node``, its ``sketch``, its payload ``size`` in bytes, and its
            ``centrality``, which ranks it as a hub and never affects the result.
        fetch_payloads: Returns ``(node, payload)`` rows for a single-column DataFrame of distinct nodes.
    """
    hub_assignments = _assign_bucket_hubs(
        checkpoint_frame(_screen_bucket_members(items, matcher, range(matcher.bands))),
        items,
        matcher,
    )
    payloads = checkpoint_frame(
        fetch_payloads(
            hub_assignments.select(F.explode(F.array("node", "hub")).alias("node"))
            .dropna()
            .distinct()
        )
    )
    labels = connected_components(_verify_hub_links(hub_assignments, payloads, matcher))
    return _merge_groups(
        labels,
        checkpoint_frame(with_component(hub_assignments, labels)),
        payloads,
        matcher,
        items.count(),
    )


def find_similar_groups_sharded(
    items: PackedRows,
    matcher: ShardedMatcher,
    fetch_payloads: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Variant of :func:`find_similar_groups` for bands that share lead bytes. Items have ``length``, not ``size``."""

    def assign_oversized_hubs(members: DataFrame) -> DataFrame:
        rows = items.select("node", "sketch", "length", "centrality").withColumnRenamed(
            "length", "size"
        )
        hub_assignments = _assign_bucket_hubs(members, rows, matcher)
        hubs = rows.join(
            hub_assignments.select(F.col("hub").alias("node")).distinct(),
            "node",
            "semi",
        )
        return hub_assignments.unionByName(
            hubs, allowMissingColumns=True
        ).withColumnRenamed("size", "length")

    def label_oversized_members(members: DataFrame) -> DataFrame:
        return candidates.select("node", "size", "component").join(members, "node")

    schema = "node long, sketch binary, length long, hub long"
    hub_assignments = _map_shards(
        items, ["centrality"], matcher, _find_shard_hubs, assign_oversized_hubs, schema
    )
    payloads = checkpoint_frame(
        fetch_payloads(hub_assignments.select("node").distinct())
    )
    labels = connected_components(_verify_hub_links(hub_assignments, payloads, matcher))
    sizes = payloads.select("node", F.length("payload").cast("long").alias("size"))
    candidates = PackedRows.of(
        with_component(
            hub_assignments.drop("hub").join(sizes, "node").distinct(), labels
        )
    )
    schema = "bucket long, node long, sketch binary, size long, component long"
    members = _map_shards(
        candidates,
        ["size", "component"],
        matcher,
        _find_shard_members,
        label_oversized_members,
        schema,
    )
    return _merge_groups(labels, members, payloads, matcher, items.count)


def _merge_groups(
    labels: DataFrame,
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    n_items: int,
) -> DataFrame:
    new_links = _links_between_groups(
        members,
        payloads,
        matcher,
        max(_WAVE_BYTES, n_items * _sketch_size_bytes(matcher)),
    )
    return (
        labels if new_links.isEmpty() else connected_components(new_links.union(labels))
    )


def _assign_bucket_hubs(
    members: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    """Checkpoint the non-hub members with their ``size`` and their bucket's ``hub``, if it is a candidate match."""
    members = checkpoint_frame(
        members.join(items.select("node", "size", "centrality"), "node")
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "sketch")).alias("hub")
    )
    hub_assignments = salted_join(members, hubs, ["bucket"]).filter("node != hub.node")

    @F.arrow_udf("boolean")
    def is_candidate(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            matcher.plausible(_sketches_to_matrix(a), _sketches_to_matrix(b))
        )

    candidate_hub = F.when(is_candidate("sketch", "hub.sketch"), F.col("hub.node"))
    return checkpoint_frame(
        hub_assignments.withColumn("hub", candidate_hub).drop("centrality")
    )


def _map_shards(
    items: PackedRows,
    columns: Sequence[str],
    matcher: ShardedMatcher,
    shard_fn: Callable[[pa.Table, int, ShardedMatcher], pa.Table],
    oversized_fn: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard and its lead, and return the checkpointed results.

    Shard rows contain ``node``, ``sketch``, ``length`` and ``columns``, and are shuffled as one packed row per shard
    and input block. A shard too large for one task is replicated per band instead, and the members of its buckets are
    passed to ``oversized_fn``.
    """
    spark = items.blocks.sparkSession
    band_leads = matcher.band_places[:, 0]
    numeric_cols = ["node", "length", *columns]
    leads = np.unique(band_leads).tolist()
    n_items = max(1, items.count)
    task_rows = ExecutionLimits.of(spark).task_rows
    n_lanes = min(256, math.ceil(n_items / min(_LANE_ROWS, task_rows)))

    def count_shard_rows(block: pa.Table) -> pa.Table:
        shard_ids = (
            _sketches_to_matrix(block["sketch"])[:, leads].astype(np.int32) % n_lanes
        )
        sizes = np.bincount((np.array(leads) * n_lanes + shard_ids).ravel())
        return pa.table({"task": np.flatnonzero(sizes), "n_rows": sizes[sizes > 0]})

    def process_shard(packed: pa.Table) -> pa.Table:
        values = (
            BinaryBuffer.of(packed["numbers"])
            .data.view(np.int64)
            .reshape(-1, len(numeric_cols))
        )
        sketches = to_binary(
            BinaryBuffer.of(packed["sketches"]).data.reshape(len(values), -1)
        )
        shard = pa.table([*values.T, sketches], [*numeric_cols, "sketch"])
        return shard_fn(shard, packed["task"][0].as_py() // n_lanes, matcher)

    sizes = (
        items.map(count_shard_rows, "task long, n_rows long")
        .groupBy("task")
        .agg(F.sum("n_rows").alias("count"))
    )
    oversized = (
        [row.task for row in sizes.filter(F.col("count") > task_rows).collect()]
        if n_items > task_rows
        else []
    )
    results = []
    members = []
    copy_bytes = n_items * _sketch_size_bytes(matcher)
    for lead_batch in batched(leads, max(1, _WAVE_BYTES // copy_bytes)):
        pack = partial(
            _pack_shard_blocks, numbers=numeric_cols, leads=lead_batch, n_lanes=n_lanes
        )
        packed = items.map(pack, "task long, numbers binary, sketches binary").filter(
            ~F.col("task").isin(oversized)
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            len(lead_batch) * copy_bytes // _SHARD_TASK_BYTES,
        )
        results.append(
            checkpoint_frame(
                by_task(packed, min(n_tasks, len(lead_batch) * n_lanes)).applyInArrow(
                    process_shard, schema
                )
            )
        )
    for lead in sorted({shard_id // n_lanes for shard_id in oversized}):
        lead_value = F.conv(F.hex(F.substring("sketch", lead + 1, 1)), 16, 10).cast(
            "int"
        )
        rows = items.select("node", "sketch").filter(
            (lead * n_lanes + lead_value % n_lanes).isin(oversized)
        )
        members.append(
            checkpoint_frame(
                _screen_bucket_members(
                    rows, matcher, np.flatnonzero(band_leads == lead).tolist()
                )
            )
        )
    if members:
        results.append(
            checkpoint_frame(
                oversized_fn(reduce(DataFrame.union, members)).select(
                    *results[0].columns
                )
            )
        )
    return reduce(DataFrame.union, results).coalesce(get_shuffle_partitions(spark))


def _pack_shard_blocks(
    block: pa.Table, numbers: Sequence[str], leads: Sequence[int], n_lanes: int
) -> pa.Table:
    """Return one row per shard, with its items' ``numbers`` columns and sketches concatenated into binary values."""
    values = np.column_stack([block[name].to_numpy() for name in numbers]).astype(
        np.int64, copy=False
    )
    sketches = _sketches_to_matrix(block["sketch"])
    tables = []
    for lead in leads:
        shard_ids = sketches[:, lead].astype(np.uint16) % n_lanes
        order, sizes = shard_ids.argsort(kind="stable"), np.bincount(shard_ids)
        packed = [
            to_binary(matrix.take(order, axis=0), sizes_to_offsets(sizes[sizes > 0]))
            for matrix in (values, sketches)
        ]
        tables.append(
            pa.table(
                [lead * n_lanes + np.flatnonzero(sizes), *packed],
                ["task", "numbers", "sketches"],
            )
        )
    return pa.concat_tables(tables)


def _find_shard_hubs(lane: pa.Table, lead: int, matcher: ShardedMatcher) -> pa.Table:
    """Return the shard's items that may have a match, each with the most central higher-ranked candidate as ``hub``.

    An item that shares a band with its candidate under an earlier lead is skipped here. It is therefore emitted under
    the first lead that gives it any candidate, and rarely again.
    """
    nodes, lengths = lane["node"].to_numpy(), lane["length"].to_numpy()
    by_rank = np.argsort(nodes)
    centrality = np.minimum(
        lane["centrality"].to_numpy(), np.iinfo(np.uint16).max
    ).astype(np.uint16)
    by_rank = by_rank[centrality[by_rank].argsort(kind="stable")[::-1]]
    nodes, lengths, sketches = (
        nodes[by_rank],
        lengths[by_rank],
        _sketches_to_matrix(lane["sketch"]).take(by_rank, axis=0),
    )
    signatures = matcher.outlines(sketches)
    max_lengths = matcher.longest_partners(lengths)
    rows = np.arange(len(lane))
    matches = rows.copy()
    hubs = rows.copy()
    should_emit = np.zeros(len(lane), bool)

    def record_candidates(i: np.ndarray, j: np.ndarray) -> None:
        if not len(i):
            return
        is_candidate = matcher.plausible(
            sketches.take(i, axis=0), sketches.take(j, axis=0)
        )
        is_candidate &= (lengths[i] <= max_lengths[j]) & (lengths[j] <= max_lengths[i])
        i, j = i[is_candidate], j[is_candidate]
        matches[i], matches[j] = j, i
        np.minimum.at(hubs, np.maximum(i, j), np.minimum(i, j))

    for _, buckets in _iter_shard_buckets(sketches, lengths, lead, matcher):
        order = buckets.order
        sizes = np.diff(buckets.runs)
        # Comparing adjacent rows detects a large near-duplicate cluster without enumerating the pairs within it.
        positions = np.flatnonzero(
            buckets.stops - np.arange(len(order)) > _MAX_ENUMERATED_PARTNERS
        )
        positions = positions[matches[order[positions]] == order[positions]]
        record_candidates(order[positions], order[positions + 1])
        has_match = matches[order] != order
        bucket_hubs = np.minimum.reduceat(
            np.where(has_match, order, len(lane)), buckets.runs[:-1]
        ).repeat(sizes)
        positions = np.flatnonzero(has_match & (bucket_hubs < hubs[order]))
        record_candidates(bucket_hubs[positions], order[positions])
        pairs, is_deferred = _prefilter_pairs(signatures, buckets, has_match, matcher)
        for i, j in pairs:
            record_candidates(i, j)
        should_emit[order[is_deferred]] = True
    matched = np.flatnonzero(matches != rows)
    equal_bytes = (
        sketches[matched] == sketches[np.where(hubs != rows, hubs, matches)[matched]]
    )
    earlier_bands = matcher.band_places[matcher.band_places[:, 0] < lead]
    should_emit[matched] |= (
        ~np.ascontiguousarray(equal_bytes.T)[earlier_bands.T].all(axis=0).any(axis=0)
    )
    emitted = np.flatnonzero(should_emit)
    columns = [
        nodes[emitted],
        to_binary(sketches[emitted]),
        lengths[emitted],
        pa.array(nodes[hubs[emitted]], mask=hubs[emitted] == emitted),
    ]
    return pa.table(columns, ["node", "sketch", "length", "hub"])


def _find_shard_members(lane: pa.Table, lead: int, matcher: ShardedMatcher) -> pa.Table:
    """Return each item that may match another component once, in a ``bucket`` with all of those candidates.

    A candidate pair is only needed in the first band it shares. These merged buckets cover all bands of their lead
    and are marked by negative ids. The id modulo the number of bands is one of those bands.
    """
    lane = lane.take(np.argsort(lane["node"].to_numpy()))
    sketches = _sketches_to_matrix(lane["sketch"])
    component = np.unique(lane["component"].to_numpy(), return_inverse=True)[1]
    signatures = matcher.outlines(sketches)
    roots = np.arange(len(lane))
    for band, buckets in _iter_shard_buckets(
        sketches, lane["length"].to_numpy(), lead, matcher, component
    ):
        order = buckets.order
        starts = buckets.runs[:-1]
        sizes = np.diff(buckets.runs)
        _, groups, group_sizes = np.unique(
            starts.repeat(sizes) * len(lane) + component[order], False, True, True
        )
        ranks = group_sizes[groups] * len(order) + groups
        in_largest = ranks == np.maximum.reduceat(ranks, starts).repeat(sizes)
        pairs, is_deferred = _prefilter_pairs(signatures, buckets, in_largest, matcher)
        roots = union_links(
            roots, order[is_deferred], order[starts.repeat(sizes)[is_deferred]]
        )
        for i, j in pairs:
            is_unmerged = (component[i] != component[j]) & (roots[i] != roots[j])
            i, j, first_band = _find_first_shared_bands(
                sketches, i[is_unmerged], j[is_unmerged], matcher
            )
            roots = union_links(roots, i[first_band == band], j[first_band == band])
    hashes = (
        splitmix64(lane["node"].to_numpy()[roots]) >> matcher.bands.bit_length() + 2
    )
    buckets = ~hashes.view(np.int64) * matcher.bands + np.argmax(
        matcher.band_places[:, 0] == lead
    )
    rows = lane.select(["node", "sketch", "size", "component"]).add_column(
        0, "bucket", [buckets]
    )
    return rows.filter(np.bincount(roots)[roots] > 1)


def _iter_shard_buckets(
    sketches: np.ndarray,
    lengths: np.ndarray,
    lead: int,
    matcher: ShardedMatcher,
    component: np.ndarray | None = None,
) -> Iterator[tuple[int, _Buckets]]:
    """Yield each band of a lead with its buckets that have multiple rows, or multiple components if those are given.

    A bucket is split wherever the gap between consecutive lengths is too large for a link.
    """
    by_length = np.argsort(lengths)
    positions = np.arange(len(lengths))
    window_sizes = (
        lengths[by_length].searchsorted(
            matcher.longest_partners(lengths[by_length]), "right"
        )
        - positions
    )
    bands = np.flatnonzero(matcher.band_places[:, 0] == lead)
    position_bits = len(lengths).bit_length()
    # Lay the sketches out in 8-byte columns, so reading one byte of every sketch touches few cache lines.
    word_columns = np.ascontiguousarray(
        sketches.view(np.uint64).take(by_length, axis=0).T
    ).view(np.uint8)
    for band in bands:
        keys = np.zeros(
            len(lengths), np.min_scalar_type(256 ** len(matcher.band_places[band]) - 1)
        )
        for idx in matcher.band_places[band]:
            keys = keys << 8 | word_columns[idx // 8, idx % 8 :: 8]
        if 8 * keys.itemsize + position_bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        sort_keys = keys.astype(np.int64) << position_bits | positions
        sort_keys.sort()
        length_ranks = sort_keys & (1 << position_bits) - 1
        bounds = sort_keys + window_sizes.take(length_ranks)
        continues_bucket = np.zeros(len(sort_keys) + 1, bool)
        continues_bucket[1:-1] = sort_keys[1:] < bounds[:-1]
        idx = np.flatnonzero(continues_bucket[:-1] | continues_bucket[1:])
        if component is not None:
            bucket = np.cumsum(~continues_bucket[idx])
            is_mixed = np.zeros(len(idx), bool)
            is_mixed[
                bucket[1:][
                    continues_bucket[idx[1:]]
                    & (np.diff(component[by_length[length_ranks[idx]]]) != 0)
                ]
            ] = True
            idx = idx[is_mixed[bucket]]
        if len(idx):
            runs = np.append(np.flatnonzero(~continues_bucket[idx]), len(idx))
            yield band, _Buckets(
                by_length[length_ranks[idx]],
                runs,
                sort_keys[idx].searchsorted(bounds[idx]),
            )


def _prefilter_pairs(
    signatures: np.ndarray,
    buckets: _Buckets,
    is_passive: np.ndarray,
    matcher: ShardedMatcher,
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return bounded batches of the row pairs that pass the prefilter, skipping pairs of two passive rows.

    Also return a mask of the rows in buckets with too many pairs for one task. Those buckets produce no pairs here
    and are deferred to the tiling step.
    """
    order, runs, stops = buckets
    active = np.flatnonzero(~is_passive)
    passive = np.flatnonzero(is_passive)
    n_active_before = sizes_to_offsets(~is_passive)
    # Compare an active row with all later rows in its length window, and a passive row with only the active ones.
    positions = np.concatenate([active, passive])
    right_rows = np.concatenate([order, order[active]])
    starts = np.concatenate([active + 1, len(order) + n_active_before[passive]])
    stops = np.concatenate(
        [stops[active], len(order) + n_active_before[stops[passive]]]
    )
    left_rows = order[positions]
    is_deferred = np.zeros(len(order), bool)
    if (stops - starts).sum() > _LANE_SCREENED_PAIRS:
        is_deferred = (
            segment_sums(np.bincount(positions, stops - starts), runs)
            > _LANE_SCREENED_PAIRS
        ).repeat(np.diff(runs))
        stops = np.where(is_deferred[positions], starts, stops)
    is_wide = stops - starts > _MAX_ENUMERATED_PARTNERS

    def iter_pairs() -> Iterator[np.ndarray]:
        for i, j in _iter_range_pairs(starts, np.where(is_wide, starts, stops)):
            i, j = left_rows.take(i), right_rows.take(j)
            passed = matcher.may_be_plausible(
                signatures.take(i, axis=1), signatures.take(j, axis=1)
            )
            yield np.array([i[passed], j[passed]])
        wide_rows = left_rows[is_wide]
        lows = starts[is_wide]
        highs = stops[is_wide]
        block_start = 0
        while block_start < len(wide_rows):
            low = lows[block_start]
            width = highs[block_start] - lows[block_start]
            block_end = min(
                block_start + max(_BLOCK_ROWS, _BLOCK_PAIRS // width),
                highs.searchsorted(highs[block_start] + width),
            )
            right_signatures = signatures.take(
                right_rows[low : highs[block_end - 1]], axis=1
            )
            passed = matcher.may_be_plausible(
                signatures.take(wide_rows[block_start:block_end], axis=1)[:, :, None],
                right_signatures[:, None],
            )
            i, j = np.divmod(np.flatnonzero(passed), right_signatures.shape[1])
            i, j = i + block_start, j + low
            in_window = (lows[i] <= j) & (j < highs[i])
            yield np.array([wide_rows[i[in_window]], right_rows[j[in_window]]])
            block_start = block_end

    pair_batches = batch_by_size(
        filter(np.size, iter_pairs()), np.size, _PAIR_BATCH_SIZE
    )
    return (np.concatenate(batch, axis=1) for batch in pair_batches), is_deferred


def _screen_bucket_members(
    items: DataFrame, matcher: Matcher, bands: Sequence[int]
) -> DataFrame:
    """Explode items into one bucket per band, and drop members that have no candidate match in their bucket.

    Range partitioning spreads a skewed bucket over many tasks. Buckets that are large or may span a batch boundary
    pass through unfiltered.
    """

    def bucket_id(band: int) -> Column:
        byte_offsets = matcher.band_places[band]
        spans = pairwise(
            run_offsets(byte_offsets - np.arange(len(byte_offsets))).tolist()
        )
        key = F.xxhash64(
            *[
                F.substring("sketch", int(byte_offsets[start]) + 1, end - start)
                for start, end in spans
            ]
        )
        return (
            F.shiftrightunsigned(key, matcher.bands.bit_length() + 1) * matcher.bands
            + band
        )

    entries = items.select(
        F.explode(F.array(*map(bucket_id, bands))).alias("bucket"), "node", "sketch"
    )

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = run_offsets(batch["bucket"].to_numpy())
            sizes, rows = np.diff(runs), np.arange(len(batch))
            keep_mask = np.repeat(
                (sizes > _SCREENED_MEMBERS)
                | (runs[:-1] == 0)
                | (runs[1:] == len(batch)),
                sizes,
            )
            sketches = _sketches_to_matrix(batch["sketch"])
            for i, j in _iter_range_pairs(
                rows + 1, np.where(keep_mask, rows + 1, _run_end_indices(runs))
            ):
                is_candidate = matcher.plausible(sketches[i], sketches[j])
                keep_mask[i[is_candidate]] = keep_mask[j[is_candidate]] = True
            yield batch.filter(keep_mask)

    ordered = entries.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket"
    )
    return ordered.mapInArrow(screen, entries.schema)


def _verify_hub_links(
    hub_assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    pairs = checkpoint_frame(hub_assignments.select("node", "hub").dropna().distinct())
    with_payloads = salted_join(
        pairs, payloads.toDF("hub", "hub_payload"), ["hub"]
    ).join(payloads, "node")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload_pairs = (
                (a.as_py(), b.as_py())
                for a, b in zip(batch["payload"], batch["hub_payload"])
            )
            passed = [
                is_match
                for chunk in batched(payload_pairs, matcher.pairs_at_once)
                for is_match in matcher.similar(chunk)
            ]
            yield pa.record_batch({"a": batch["node"], "b": batch["hub"]}).filter(
                passed
            )

    return checkpoint_frame(with_payloads.mapInArrow(verify, "a long, b long"))


def _links_between_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, wave_bytes: int
) -> DataFrame:
    """Find links between components that share a bucket. Tiles are screened on sketches before shuffling payloads."""

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        partitioned = rows.repartition(
            get_shuffle_partitions(rows.sparkSession), "bucket", "tile"
        )
        return partitioned.sortWithinPartitions("bucket", "tile", "side")

    def screen(batch_df: DataFrame) -> DataFrame:
        tiles = _deal_into_tiles(batch_df)
        return partition_by_tile(tiles).mapInArrow(
            partial(_members_with_candidates, matcher=matcher), tiles.schema
        )

    def verify(batch_df: DataFrame) -> DataFrame:
        with_payloads = partition_by_tile(batch_df.join(payloads, "node"))
        return with_payloads.mapInArrow(
            partial(_verify_tiles, matcher=matcher), "a long, b long"
        )

    candidates = _process_bucket_batches(
        members, F.length("sketch"), wave_bytes, screen
    )
    return _process_bucket_batches(
        candidates, F.col("size") + F.length("sketch"), wave_bytes, verify
    )


def _process_bucket_batches(
    rows: DataFrame,
    size: Column,
    budget: int,
    batch_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole buckets of about ``budget`` bytes, and union the checkpointed results."""
    n_batches = math.ceil((rows.agg(F.sum(size)).first()[0] or 1) / budget)
    batches = (
        rows.filter(F.pmod(F.xxhash64("bucket"), F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    return reduce(
        DataFrame.union, (checkpoint_frame(batch_fn(batch_df)) for batch_df in batches)
    )


def _deal_into_tiles(members: DataFrame) -> DataFrame:
    """Split each multi-component bucket into slices, and replicate members into the slice pairs (tiles) to compare.

    The slices of a large bucket's main component come last and are never paired with each other, so an outlier next
    to a huge component costs one pass over that component. Within a tile, only members with different ``side`` values
    need to be compared.
    """
    budget = tile_bytes(members)
    component_bytes = members.groupBy("bucket", "component").agg(
        F.sum(F.col("size") + _MEMBER_BYTES).alias("load")
    )
    buckets = component_bytes.groupBy("bucket").agg(
        F.max(F.struct("load", "component")).alias("top"), F.sum("load").alias("all")
    )
    is_large = F.col("all") > budget
    layouts = buckets.filter("all > top.load").select(
        "bucket",
        F.when(is_large, F.col("top.component")).alias("main"),
        F.ceil((F.col("all") - F.col("top.load")) / budget).alias("other_slices"),
        F.when(is_large, F.ceil(F.col("top.load") / budget))
        .otherwise(0)
        .alias("main_slices"),
    )
    in_main = F.col("component").eqNullSafe(F.col("main"))
    n_other_slices = F.col("other_slices")
    n_main_slices = F.col("main_slices")
    slice_id = F.when(
        in_main, n_other_slices + F.pmod(F.xxhash64("node"), n_main_slices)
    ).otherwise(F.pmod(F.xxhash64("node"), n_other_slices))
    partner_slices = F.sequence(
        F.lit(0),
        F.when(in_main, n_other_slices).otherwise(n_other_slices + n_main_slices) - 1,
    )
    sliced = salted_join(members, layouts, ["bucket"]).withColumn("slice", slice_id)
    return sliced.withColumn("partner", F.explode(partner_slices)).select(
        "bucket",
        (
            F.shiftleft(F.least("slice", "partner"), 32)
            + F.greatest("slice", "partner")
        ).alias("tile"),
        F.when(F.col("slice") == F.col("partner"), F.col("component"))
        .otherwise(F.col("slice"))
        .alias("side"),
        "node",
        "component",
        "sketch",
        "size",
    )


def _members_with_candidates(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for tiles in _rebatch_by_tile(batches):
        has_candidate = np.zeros(len(tiles), bool)
        for i, j in _iter_candidate_pairs(tiles, matcher):
            has_candidate[i] = has_candidate[j] = True
        yield tiles.filter(has_candidate)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, skipping those whose components were already merged by earlier matches."""
    for tiles in _rebatch_by_tile(batches):
        components, payloads = (
            tiles["component"].to_pylist(),
            tiles["payload"].to_pylist(),
        )
        parents: dict[int, int] = {}
        candidates = (
            pair
            for i, j in _iter_candidate_pairs(tiles, matcher)
            for pair in zip(i.tolist(), j.tolist())
        )
        unmerged = (
            (x, y)
            for x, y in candidates
            if _find_root(parents, components[x]) != _find_root(parents, components[y])
        )
        for pairs in batched(unmerged, matcher.pairs_at_once):
            for x, y in compress(
                pairs, matcher.similar([(payloads[x], payloads[y]) for x, y in pairs])
            ):
                a = _find_root(parents, components[x])
                b = _find_root(parents, components[y])
                if a != b:
                    parents[b] = a
        yield pa.record_batch(
            [
                pa.array(list(endpoints), pa.int64())
                for endpoints in (parents, parents.values())
            ],
            ["a", "b"],
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node)) is not None:
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, matcher: Matcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs from different components, each only in the bucket of its first shared band."""
    bucket, tile, side, component = (
        tiles[name].to_numpy() for name in ("bucket", "tile", "side", "component")
    )
    sketches = _sketches_to_matrix(tiles["sketch"])
    bands = bucket % matcher.bands
    leads = matcher.band_places[:, 0]
    for i, j in _iter_range_pairs(
        _run_end_indices(run_offsets(bucket, tile, side)),
        _run_end_indices(run_offsets(bucket, tile)),
    ):
        is_cross_component = component[i] != component[j]
        i, j, first_band = _find_first_shared_bands(
            sketches, i[is_cross_component], j[is_cross_component], matcher
        )
        should_emit = np.where(
            bucket[i] < 0, leads[first_band] == leads[bands[i]], first_band == bands[i]
        )
        yield i[should_emit], j[should_emit]


def _find_first_shared_bands(
    sketches: np.ndarray, i: np.ndarray, j: np.ndarray, matcher: Matcher
) -> tuple[np.ndarray, ...]:
    """Return the candidate row pairs that share a band, along with the first band each pair shares."""
    is_candidate = matcher.plausible(sketches.take(i, axis=0), sketches.take(j, axis=0))
    i, j = i[is_candidate], j[is_candidate]
    equal_bytes = np.ascontiguousarray(
        (sketches.take(i, axis=0) == sketches.take(j, axis=0)).T
    )
    band_matches = np.bitwise_and.reduce(
        np.packbits(equal_bytes, axis=1)[matcher.band_places.T]
    )
    before_first_match = np.unpackbits(
        ~np.bitwise_or.accumulate(band_matches), axis=1, count=len(i)
    )
    first_band = before_first_match.sum(axis=0, dtype=np.min_scalar_type(matcher.bands))
    shares_band = first_band < matcher.bands
    return i[shares_band], j[shares_band], first_band[shares_band]


def _iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``starts[i] <= j < stops[i]``, in bounded batches."""
    counts = stops - starts
    for batch_slice in batch_slices(counts, _PAIR_BATCH_SIZE):
        row_indices, offsets = enumerate_ragged(counts[batch_slice])
        yield row_indices + batch_slice.start, starts[batch_slice][
            row_indices
        ] + offsets


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(
            rows["bucket"].to_numpy(), rows["tile"].to_numpy()
        )[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _run_end_indices(runs: np.ndarray) -> np.ndarray:
    return np.repeat(runs[1:], np.diff(runs))


def _sketch_size_bytes(matcher: Matcher) -> int:
    return int(matcher.band_places.max() + 1)


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return BinaryBuffer.of(sketches).data.reshape(len(sketches), -1)
