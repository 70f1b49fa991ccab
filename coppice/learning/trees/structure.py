"""Data structures for fitted trees and ensembles, with batch scoring of encoded rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TREE_SCHEMA = "nodes array<int>, node_values array<double>, level_masks array<boolean>"

# (tree, row) pairs per batch: large enough for efficient vectorization, small enough to fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 1 << 16

# Row indices into ``Trees.nodes``.
FEATURE, LOW, HIGH, MASK_START, LEFT, RIGHT = range(6)

# Sentinel mask offset, so negative that every lookup is clipped to the first mask element, which is false.
NO_MASK = -(1 << 30)

# Break-even point: a full column scan for each of this many nodes costs as much as a per-row node lookup.
_MAX_SCAN_NODES = 64
# Fixed overhead of one column scan, expressed in rows.
_SCAN_OVERHEAD = 1 << 15
# Minimum number of rows at which an ensemble of small trees is traversed one tree at a time.
_SCANNED_ROWS = 1 << 12


@dataclass
class Trees:
    """One or more binary trees over integer codes, stored in a single node table.

    A row goes left if its code for ``FEATURE`` is in ``[LOW, HIGH]`` or is set in the node's slice of
    ``masks``. The range encodes either a threshold, with or without the null code 0, or a single categorical
    level. A mask encodes a set of levels. Both child pointers of a leaf refer to the leaf itself.
    """

    nodes: np.ndarray
    values: np.ndarray
    masks: np.ndarray

    @classmethod
    def of_leaves(cls, count: int) -> Trees:
        trees = cls(np.empty((6, 0), np.int32), np.empty(0), np.zeros(1, bool))
        trees.add_leaves(np.zeros(count))
        return trees

    @classmethod
    def concatenate(cls, parts: Sequence[Trees]) -> tuple[Trees, np.ndarray]:
        """Concatenate node tables and return the result along with the node offset of each part."""
        sizes, mask_sizes = np.array(
            [(len(part.values), len(part.masks)) for part in parts]
        ).T
        offsets = np.cumsum(sizes) - sizes
        nodes = np.concatenate([part.nodes for part in parts], axis=1)
        nodes[[LEFT, RIGHT]] += offsets.repeat(sizes)
        nodes[MASK_START] += (np.cumsum(mask_sizes) - mask_sizes).repeat(sizes) * (
            nodes[MASK_START] != NO_MASK
        )
        values = np.concatenate([p.values for p in parts])
        masks = np.concatenate([p.masks for p in parts])
        return cls(nodes, values, masks), offsets

    @classmethod
    def from_arrow(cls, table: pa.Table, row: int) -> Trees:
        nodes, values, masks = (
            np.asarray(table[name][row].values)
            for name in ("nodes", "node_values", "level_masks")
        )
        return cls(nodes.reshape(6, -1), values, masks)

    def to_record(self) -> dict[str, np.ndarray]:
        return {
            "nodes": self.nodes.ravel(),
            "node_values": self.values,
            "level_masks": self.masks,
        }

    @property
    def nbytes(self) -> int:
        return self.nodes.nbytes + self.values.nbytes + self.masks.nbytes

    def add_leaves(self, values: np.ndarray) -> np.ndarray:
        """Append leaves and return their node IDs."""
        node_ids = np.arange(len(self.values), len(self.values) + len(values))
        leaves = np.zeros((6, len(values)), np.int32)
        leaves[LOW], leaves[MASK_START], leaves[LEFT], leaves[RIGHT] = (
            1,
            NO_MASK,
            node_ids,
            node_ids,
        )
        self.nodes = np.concatenate([self.nodes, leaves], axis=1)
        self.values = np.concatenate([self.values, values])
        return node_ids

    def add_masks(
        self,
        nodes: np.ndarray,
        widths: np.ndarray,
        mask_idx: np.ndarray,
        codes: np.ndarray,
    ) -> None:
        """Append a mask for each of ``nodes``, sized by ``widths``, with ``codes[i]`` set in mask ``mask_idx[i]``."""
        offsets = np.cumsum(widths) - widths
        masks = np.zeros(widths.sum(), bool)
        masks[offsets[mask_idx] + codes] = True
        self.nodes[MASK_START, nodes] = len(self.masks) + offsets
        self.masks = np.concatenate([self.masks, masks])

    def step(
        self, codes: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Advance rows one level down from ``node_ids``. ``row_offsets`` index into the flattened ``codes``."""
        return self.follow(
            codes.take(row_offsets + self.nodes[FEATURE].take(node_ids)), node_ids
        )

    def descend(
        self, columns: np.ndarray, ids: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        """Advance all rows one level down the tree.

        ``columns`` holds the codes in feature-major order, ``ids`` each row's current node, and ``parents`` the
        internal nodes among them.
        """
        if len(parents) * (len(ids) + _SCAN_OVERHEAD) > _MAX_SCAN_NODES * len(ids):
            ids = ids.astype(np.intp, copy=False)
            return self.follow(
                columns.take(
                    self.nodes[FEATURE].take(ids) * np.intp(len(ids))
                    + np.arange(len(ids))
                ),
                ids,
            )
        dtype = np.min_scalar_type(len(self.values)).type
        ids = ids.astype(dtype)
        splits = self.nodes[:, parents].T.tolist()
        for node, (feature, low, high, mask_start, left, right) in zip(
            parents.tolist(), splits
        ):
            in_node, column = ids == node, columns[feature]
            if mask_start == NO_MASK:
                ids ^= in_node.view(np.uint8) * dtype(node ^ right)
                ids ^= (in_node & (column >= low) & (column <= high)).view(
                    np.uint8
                ) * dtype(right ^ left)
            elif len(rows := np.flatnonzero(in_node)):
                node_codes = column.take(rows)
                ids[rows] = (
                    self.follow(np.arange(int(node_codes.max()) + 1), node)
                    .astype(dtype)
                    .take(node_codes)
                )
        return ids

    def goes_left(self, columns: np.ndarray, rows: np.ndarray, node: int) -> np.ndarray:
        """Return a mask of the ``rows`` that an internal node sends left, given feature-major codes."""
        feature, low, high, mask_start = self.nodes[:LEFT, node].tolist()
        code = columns[feature].take(rows)
        return (
            (code >= low) & (code <= high)
            if mask_start == NO_MASK
            else self.masks[mask_start:].take(code)
        )

    def follow(self, code: np.ndarray, node_ids: np.ndarray | int) -> np.ndarray:
        """Return the child that each of ``node_ids`` selects for the given ``code`` of its split feature."""
        return (
            self.nodes[LEFT:]
            .take(node_ids + self.goes_right(code, node_ids) * self.nodes.shape[1])
            .astype(np.intp)
        )

    def goes_right(self, code: np.ndarray, node_ids: np.ndarray | int) -> np.ndarray:
        nodes = self.nodes
        is_right = (code < nodes[LOW].take(node_ids)) | (
            code > nodes[HIGH].take(node_ids)
        )
        if len(self.masks) > 1:
            is_right &= ~self.masks.take(
                nodes[MASK_START].take(node_ids) + code, mode="clip"
            )
        return is_right

    def leaves(self, codes: np.ndarray, roots: Sequence[int] = (0,)) -> np.ndarray:
        """Return the leaf IDs reached, with one row per root and one column per row of ``codes``."""
        return self.walk(
            codes, np.repeat(roots, len(codes)).reshape(len(roots), len(codes))
        )

    def walk(self, codes: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        """Traverse from ``start_nodes``, which has one column per row of ``codes``, and return the leaf IDs."""
        is_internal = self.nodes[LEFT] != self.nodes[RIGHT]
        leaf_ids = start_nodes.ravel()
        positions = np.arange(len(leaf_ids))
        node_ids = leaf_ids
        offsets = np.tile(np.arange(len(codes)) * codes.shape[1], len(start_nodes))
        while n_active := np.count_nonzero(is_active := is_internal.take(node_ids)):
            if 4 * n_active < 3 * len(positions):
                leaf_ids[positions] = node_ids
                active = np.flatnonzero(is_active)
                positions = positions.take(active)
                offsets = offsets.take(active)
                node_ids = node_ids.take(active)
            node_ids = self.step(codes, offsets, node_ids)
        leaf_ids[positions] = node_ids
        return leaf_ids.reshape(start_nodes.shape)

    def reach(self, columns: np.ndarray, root: int = 0) -> np.ndarray:
        """Return each row's leaf ID in a single tree, given a large batch of feature-major codes."""
        node_ids = np.full(columns.shape[1], root, np.min_scalar_type(root))
        level = np.array([root])
        while len(
            parents := level[self.nodes[LEFT, level] != self.nodes[RIGHT, level]]
        ):
            node_ids = self.descend(columns, node_ids, parents)
            level = self.nodes[LEFT:, parents].ravel()
        return node_ids

    def predict(self, columns: np.ndarray, root: int = 0) -> np.ndarray:
        return self.values.take(self.reach(columns, root))

    def paths(self, n_roots: int = 1, root_path: int = 1) -> np.ndarray:
        """Return each node's binary heap index: 1 for the root, ``2p`` and ``2p + 1`` for the children of ``p``."""
        paths = np.full(len(self.values), root_path)
        for parents, left, right in self.generations(n_roots):
            paths[left], paths[right] = 2 * paths[parents], 2 * paths[parents] + 1
        return paths

    def generations(
        self, n_roots: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(parents, left children, right children)`` level by level; the first ``n_roots`` nodes are roots."""
        level = np.arange(n_roots)
        while len(parents := level[self.nodes[LEFT, level] != level]):
            left = self.nodes[LEFT, parents]
            right = self.nodes[RIGHT, parents]
            yield parents, left, right
            level = np.concatenate([left, right])


class Ensemble(NamedTuple):
    """Member trees, in the order of ``roots``, and the combiner that aggregates their leaf values.

    ``mean`` and ``median`` are weighted. ``sum`` adds the weighted values to ``base_score``, and ``logistic``
    converts that sum to a probability.
    """

    trees: Trees
    roots: np.ndarray
    weights: np.ndarray
    combiner: str
    base_score: float

    @classmethod
    def of(
        cls,
        members: Sequence[Trees],
        weights: Sequence[float],
        combiner: str,
        base_score: float,
    ) -> Ensemble:
        return cls(
            *Trees.concatenate(members), np.array(weights, float), combiner, base_score
        )

    def member_values(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf values, with one row per member and one column per row of ``codes``."""
        if len(codes) >= _SCANNED_ROWS and len(
            self.trees.values
        ) <= _MAX_SCAN_NODES * len(self.roots):
            columns = to_feature_major(codes)
            return np.array(
                [self.trees.predict(columns, root) for root in self.roots.tolist()]
            )
        root_batches = itertools.batched(
            self.roots, max(1, TRAVERSAL_BATCH_SIZE // len(codes))
        )
        return np.concatenate(
            [
                self.trees.values.take(self.trees.leaves(codes, roots))
                for roots in root_batches
            ]
        )

    def combine(
        self, member_values: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the combined prediction of the members from ``start`` (inclusive) to ``end`` (exclusive)."""
        values = member_values[start:end]
        weights = self.weights[start:end]
        if self.combiner == "median":
            return _weighted_median(values, weights)
        # Accumulate one member at a time so a row's result is bit-identical regardless of its position in the batch.
        weighted_sum = np.zeros(values.shape[1])
        for weight, tree_values in zip(weights, values):
            weighted_sum += weight * tree_values
        return self.from_sum(weighted_sum, weights)

    def from_sum(self, weighted_sum: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Convert a sum of member values, weighted by ``weights``, to a prediction. Not valid for ``median``."""
        if self.combiner == "mean":
            return weighted_sum / np.cumsum(weights)[-1]
        if self.combiner == "logistic":
            return logistic(self.base_score + weighted_sum)
        return self.base_score + weighted_sum


def to_feature_major(codes: np.ndarray) -> np.ndarray:
    """Transpose ``codes`` to one row per feature, using the smallest dtype that fits."""
    return np.ascontiguousarray(codes.T, np.min_scalar_type(codes.max(initial=0)))


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margin, 700)))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each column, return the smallest value at which the cumulative weight reaches half the total."""
    order = np.argsort(values, axis=0, kind="stable")
    cumulative_weights = np.cumsum(weights[order], axis=0)
    median_idx = np.argmax(
        cumulative_weights >= cumulative_weights[-1] * (0.5 - 1e-13), axis=0
    )
    columns = np.arange(values.shape[1])
    return values[order[median_idx, columns], columns]
