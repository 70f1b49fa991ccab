"""A k-d tree over points with both numeric and categorical features (Bentley 1975).

Nearest-neighbour search uses it twice: a tree built on a sample partitions all rows across Spark tasks, and a tree
built on one task's rows prunes most comparisons within that task. Bounding boxes prune poorly when all features are
categorical, so in that case a task looks up neighbours by matching levels instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.learning.arrays import to_matrix

# The one-hot vectors of two different levels differ in two coordinates.
LEVEL_DISTANCE = 2.0

# Batch sizes for routing queries through the tree and for comparing them with labelled rows.
QUERY_BATCH_SIZE = 8192
_LEAF_ROWS = 128
_DISTANCE_BATCH_SIZE = 1 << 18

# A lookup by matching levels may enumerate every subset of the features.
_MAX_MATCHED_FEATURES = 10

_ALL_LEVELS_MASK = np.uint64(2**64 - 1)


class Points(NamedTuple):
    """Feature matrices with one row per point. Level code 0 marks a level that appears in no labelled row."""

    levels: np.ndarray
    numbers: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Points:
        return cls(to_matrix(table["levels"]), to_matrix(table["numbers"]))

    def select(self, rows: np.ndarray | slice) -> Points:
        return Points(self.levels[rows], self.numbers[rows])

    def level_bits(self) -> np.ndarray:
        """Map each level to one of 64 bits. Collisions only loosen the distance bounds."""
        return np.uint64(1) << (self.levels & 63).astype(np.uint64)

    def distance_of_unseen(self) -> np.ndarray:
        """Return the squared distance that each point's unseen levels contribute.

        An unseen level sets no indicator, so it adds 1 to the squared distance to any labelled row.
        """
        return np.count_nonzero(self.levels == 0, axis=1).astype(float)


def squared_distances(queries: Points, references: Points) -> np.ndarray:
    """Return pairwise squared Euclidean distances in one-hot space, with one row per query."""
    n_mismatches = np.zeros((len(queries.levels), len(references.levels)), np.uint16)
    for query_col, reference_col in zip(
        queries.levels.T, np.ascontiguousarray(references.levels.T)
    ):
        n_mismatches += query_col[:, None] != reference_col
    distances = LEVEL_DISTANCE * n_mismatches - queries.distance_of_unseen()[:, None]
    for query_col, reference_col in zip(
        queries.numbers.T, np.ascontiguousarray(references.numbers.T)
    ):
        distances += np.square(query_col[:, None] - reference_col)
    return distances


class _BoundingBox(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    levels: np.ndarray


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored as arrays of each node's left child, bounding box, split and size.

    ``left`` is 0 for a leaf (cell); otherwise the right child is at ``left + 1``. A point goes left if it lies in
    ``cuts[node]``, a box that is unbounded on all sides but one.
    """

    left: np.ndarray
    boxes: _BoundingBox
    cuts: _BoundingBox
    sizes: np.ndarray

    @classmethod
    def grow(cls, points: Points, leaf_size: int, is_sample: bool) -> CellTree:
        """Split nodes with more than ``leaf_size`` points. Bounding boxes are tight unless the points are a sample."""
        bits = points.level_bits()
        numbers = points.numbers
        unbounded = _BoundingBox(
            np.full(numbers.shape[1], -np.inf),
            np.full(numbers.shape[1], np.inf),
            np.full(bits.shape[1], _ALL_LEVELS_MASK),
        )
        node_rows, boxes, cuts, left, sizes = (
            [np.arange(len(bits))],
            [unbounded],
            [],
            [],
            [],
        )
        for node, rows in enumerate(node_rows):
            node_numbers = numbers[rows]
            node_bits = bits[rows]
            if not is_sample:
                boxes[node] = _BoundingBox(
                    node_numbers.min(axis=0),
                    node_numbers.max(axis=0),
                    np.bitwise_or.reduce(node_bits),
                )
            split = (
                _find_best_split(node_numbers, points.levels[rows], unbounded)
                if len(rows) > leaf_size
                else None
            )
            sizes.append(len(rows))
            left.append(len(node_rows) if split else 0)
            cuts.append(split[0] if split else unbounded)
            if split:
                goes_left = _contains(split[0], node_numbers, node_bits)
                node_rows += [rows[goes_left], rows[~goes_left]]
                boxes += [_intersect(boxes[node], half_space) for half_space in split]
            node_rows[node] = None
        stacked = (
            _BoundingBox(*map(np.array, zip(*box_list))) for box_list in (boxes, cuts)
        )
        return cls(np.array(left), *stacked, np.array(sizes))

    def homes(self, points: Points) -> np.ndarray:
        """Return the leaf that contains each point."""
        bits = points.level_bits()
        nodes, rows = np.zeros(len(bits), int), np.arange(len(bits))
        while len(rows := rows[self.left[nodes[rows]] > 0]):
            cut = _BoundingBox(*(bound[nodes[rows]] for bound in self.cuts))
            nodes[rows] = self.left[nodes[rows]] + ~_contains(
                cut, points.numbers[rows], bits[rows]
            )
        return nodes

    def within(
        self, points: Points, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) pairs where the leaf's bounding box is within the point's radius."""
        bits = np.where(points.levels == 0, _ALL_LEVELS_MASK, points.level_bits())
        max_distance = squared_radius * (1 + 1e-12) - points.distance_of_unseen()
        rows, nodes = np.arange(len(bits)), np.zeros(len(bits), int)
        pairs = []
        while len(rows):
            low, high, levels = (bound.take(nodes, axis=0) for bound in self.boxes)
            numbers = points.numbers.take(rows, axis=0)
            gaps = np.maximum(np.maximum(low - numbers, numbers - high), 0)
            n_mismatches = np.count_nonzero(
                (levels & bits.take(rows, axis=0)) == 0, axis=1
            )
            in_range = (
                np.einsum("ij,ij->i", gaps, gaps) + LEVEL_DISTANCE * n_mismatches
                <= max_distance[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
            is_leaf = self.left[nodes] == 0
            pairs.append([rows[is_leaf], nodes[is_leaf]])
            rows = rows[~is_leaf]
            left = self.left[nodes[~is_leaf]]
            rows, nodes = np.concatenate([rows, rows]), np.concatenate([left, left + 1])
        return tuple(np.concatenate(pairs, axis=1))


class CellSearch:
    """Tracks the squared ``distances`` and ``positions`` of each query's ``k`` nearest reference points so far.

    The search starts in the leaf that contains each query. Ties are broken by the lower position, and unfilled
    slots have infinite distance.
    """

    def __init__(self, queries: Points, references: Points, k: int):
        n_queries = len(queries.levels)
        self.distances = np.full((n_queries, k), np.inf)
        self.positions = np.zeros((n_queries, k), int)
        self._queries, self._known = queries, references
        self._cells = CellTree.grow(references, _LEAF_ROWS, is_sample=False)
        self._members = dict(
            _group_by_key(
                self._cells.homes(references), np.arange(len(references.levels))
            )
        )
        self._homes = self._cells.homes(queries)
        self._compare(np.arange(n_queries), self._homes)

    def widen(self, query_ids: np.ndarray, squared_radius: np.ndarray) -> None:
        """Extend the search for the given queries to all other leaves within their radius. Call this only once."""
        for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
            batch = query_ids[start : start + QUERY_BATCH_SIZE]
            rows, leaves = self._cells.within(
                self._queries.select(batch), squared_radius[batch]
            )
            is_other_leaf = leaves != self._homes[batch[rows]]
            self._compare(batch[rows[is_other_leaf]], leaves[is_other_leaf])

    def _compare(self, query_ids: np.ndarray, leaves: np.ndarray) -> None:
        k = self.distances.shape[1]
        for leaf, leaf_queries in _group_by_key(leaves, query_ids):
            members = self._members[leaf]
            for rows in np.array_split(
                leaf_queries,
                math.ceil(len(leaf_queries) * len(members) / _DISTANCE_BATCH_SIZE),
            ):
                distances = squared_distances(
                    self._queries.select(rows), self._known.select(members)
                )
                candidate_distances = [*self.distances[rows].T]
                positions = [*self.positions[rows].T]
                for _ in range(min(k, len(members))):
                    nearest = np.arange(len(rows)), distances.argmin(axis=1)
                    candidate_distances.append(distances[nearest])
                    positions.append(members[nearest[1]])
                    distances[nearest] = np.inf
                candidate_distances = np.column_stack(candidate_distances)
                positions = np.column_stack(positions)
                top_k = (
                    np.arange(len(rows))[:, None],
                    np.lexsort((positions, candidate_distances))[:, :k],
                )
                self.distances[rows], self.positions[rows] = (
                    candidate_distances[top_k],
                    positions[top_k],
                )


def find_nearest_within_radius(
    queries: Points,
    references: Points,
    k: int,
    squared_radius: np.ndarray,
    shrink: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and positions of each query's ``k`` nearest points, as in :class:`CellSearch`.

    The search is exhaustive within ``shrink`` times each query's squared radius.
    """
    max_codes = np.maximum(
        queries.levels.max(axis=0), references.levels.max(axis=0)
    ).tolist()
    bit_offsets = np.cumsum(
        [value.bit_length() for value in (len(references.levels), *max_codes)]
    )
    if (
        not references.numbers.size
        and len(max_codes) <= _MAX_MATCHED_FEATURES
        and bit_offsets[-1] < 63
    ):
        return _find_nearest_by_levels(
            queries, references, k, squared_radius, bit_offsets
        )
    search = CellSearch(queries, references, k)
    search.widen(
        np.arange(len(squared_radius)),
        np.minimum(squared_radius, search.distances[:, -1]) * shrink,
    )
    return search.distances, search.positions


def _find_nearest_by_levels(
    queries: Points,
    references: Points,
    k: int,
    squared_radius: np.ndarray,
    bit_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Match the queries on all features, then on all but one, all but two and so on, until each has ``k`` matches.

    Each point is bit-packed into one integer, with its position below bit ``bit_offsets[0]`` and one level between
    each pair of consecutive offsets. A match is packed with the same position in the low bits and the number of
    mismatched features in the high bits.
    """
    field_masks = np.diff(1 << bit_offsets).tolist()
    position_mask = (1 << bit_offsets[0]) - 1
    sentinel = np.iinfo(np.int64).max
    query_keys, keys = (
        (points.levels.astype(np.int64) << bit_offsets[:-1]).sum(axis=1)
        for points in (queries, references)
    )
    keys += np.arange(len(keys))
    top_k = np.full((k, len(query_keys)), sentinel)
    n_unseen = queries.distance_of_unseen()
    rows = np.argsort(query_keys)
    for n_mismatches in range(len(field_masks) + 1):
        rows = rows[
            (top_k[-1, rows] == sentinel)
            & (LEVEL_DISTANCE * n_mismatches - n_unseen[rows] <= squared_radius[rows])
        ]
        if not len(rows):
            break
        for ignore_mask in map(sum, combinations(field_masks, n_mismatches)):
            sorted_keys = np.append(np.sort(keys & ~ignore_mask), sentinel)
            active = rows
            targets = query_keys[rows] & ~ignore_mask
            cursor = sorted_keys.searchsorted(targets)
            for _ in range(k):
                hits = np.flatnonzero(sorted_keys[cursor] - targets <= position_mask)
                active = active[hits]
                targets = targets[hits]
                position = sorted_keys[cursor[hits]] & position_mask
                cursor = cursor[hits] + 1
                is_new = (top_k[:, active] & position_mask != position).all(axis=0)
                match = np.where(
                    is_new, n_mismatches << bit_offsets[0] | position, sentinel
                )
                for slot in top_k:
                    slot[active], match = np.minimum(slot[active], match), np.maximum(
                        slot[active], match
                    )
    distances = np.where(
        top_k == sentinel, np.inf, LEVEL_DISTANCE * (top_k >> bit_offsets[0]) - n_unseen
    )
    return distances.T, np.where(top_k == sentinel, 0, top_k & position_mask).T


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _contains(cut: _BoundingBox, numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (numbers <= cut.high).all(axis=1) & (bits & cut.levels).all(axis=1)


def _intersect(a: _BoundingBox, b: _BoundingBox) -> _BoundingBox:
    return _BoundingBox(
        np.maximum(a.low, b.low), np.minimum(a.high, b.high), a.levels & b.levels
    )


def _find_best_split(
    numbers: np.ndarray, levels: np.ndarray, unbounded: _BoundingBox
) -> tuple[_BoundingBox, _BoundingBox] | None:
    """Split the points in half on the feature with the best separation. Return None if no feature separates them."""
    n_points = len(numbers)
    best_separation = 0.0
    split = None

    def new_split() -> tuple[_BoundingBox, _BoundingBox]:
        return _BoundingBox(*map(np.copy, unbounded)), _BoundingBox(
            *map(np.copy, unbounded)
        )

    for i, values in enumerate(numbers.T):
        median = np.partition(values, n_points // 2)[n_points // 2]
        goes_left = values < median if values.min() < median else values <= median
        n_left = np.count_nonzero(goes_left)
        if n_left < n_points:
            left_values = values[goes_left]
            right_values = values[~goes_left]
            separation = (
                n_left
                * (n_points - n_left)
                * (right_values.mean() - left_values.mean()) ** 2
            )
            if separation > best_separation:
                best_separation, split = separation, new_split()
                split[0].high[i] = split[1].low[i] = left_values.max()
    for i, codes in enumerate(levels.T):
        counts = np.bincount(codes & 63)
        bits_by_count = np.argsort(-counts, kind="stable")
        cum_counts = np.cumsum(counts[bits_by_count])
        split_index = np.argmax(cum_counts * (n_points - cum_counts))
        separation = (
            cum_counts[split_index]
            * (n_points - cum_counts[split_index])
            * LEVEL_DISTANCE
        )
        if separation > best_separation:
            best_separation, split = separation, new_split()
            split[0].levels[i] = sum(
                1 << bit for bit in bits_by_count[: split_index + 1].tolist()
            )
            split[1].levels[i] = ~split[0].levels[i]
    return split
