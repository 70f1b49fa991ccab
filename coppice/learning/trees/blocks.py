"""In-memory blocks of training examples for a single task, with bootstrap and subsampling support."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from coppice.learning.arrays import to_matrix
from coppice.learning.trees.draws import sample_binomial, derive_seed, poisson
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.structure import (
    FEATURE,
    LEFT,
    RIGHT,
    Trees,
    to_feature_major,
)

# Rows per batch in chained array operations, sized so that the arrays stay in the CPU cache.
CPU_CACHE_ROWS = 1 << 15

# Maximum number of nodes in a bitmask lookup: one per bit of a machine word.
_WORD_BITS = 64


@dataclass(frozen=True)
class ExampleBlock:
    """A block of examples from one fold.

    ``is_whole`` is true if the block contains the entire fold. ``key`` is only required for random sampling.
    """

    layout: HistogramLayout
    codes: np.ndarray
    label: np.ndarray
    n: np.ndarray
    key: np.ndarray | None
    is_whole: bool = False

    @classmethod
    def from_arrow(
        cls, examples: pa.Table, layout: HistogramLayout, is_whole: bool = False
    ) -> ExampleBlock:
        label, n, key = (examples[name].to_numpy() for name in ("label", "n", "key"))
        return cls(
            layout,
            to_matrix(examples["codes"]),
            label,
            n.astype(float),
            key.view(np.uint64),
            is_whole,
        )

    def __reduce__(self) -> tuple:
        """Exclude cached properties when the block is pickled for caching."""
        return ExampleBlock, (
            self.layout,
            self.codes,
            self.label,
            self.n,
            self.key,
            self.is_whole,
        )

    def compact(self) -> ExampleBlock:
        """Return the block with feature-major codes, and with labels and counts downcast where lossless."""
        return replace(
            self,
            codes=self.columns.T,
            label=_downcast_if_lossless(self.label),
            n=_downcast_if_lossless(self.n),
        )

    def outcomes(self, rows: np.ndarray | slice) -> ExampleBlock:
        """Return the selected rows without their feature codes, which are not needed to compute statistics."""
        label, n = (
            values[rows].astype(float, copy=False) for values in (self.label, self.n)
        )
        return ExampleBlock(
            self.layout,
            self.codes[:0],
            label,
            n,
            None if self.key is None else self.key[rows],
        )

    @cached_property
    def columns(self) -> np.ndarray:
        return to_feature_major(self.codes)

    @cached_property
    def joint_columns(self) -> list[np.ndarray]:
        """One column per joint feature group, encoding each example's codes as a single index."""
        joint_codes = []
        for first, *rest in self.layout.joint_features:
            joint_codes.append(self.columns[first])
            for feature in rest:
                joint_codes[-1] = (
                    joint_codes[-1] * np.uint16(self.layout.widths[feature])
                    + self.columns[feature]
                )
        return joint_codes

    @cached_property
    def slots(self) -> np.ndarray:
        dtype = np.min_scalar_type(self.layout.n_slots)
        return self.codes.astype(dtype, order="C") + self.layout.offsets.astype(dtype)

    def locate(self, tree: Trees, leaves: np.ndarray) -> np.ndarray:
        """Return the index of each example's leaf in ``leaves``, or a value >= ``len(leaves)`` if it is not listed.

        The fast path avoids tree traversal: each feature code maps to a bitmask of the leaves it can reach, and
        the intersection of an example's bitmasks contains at most one leaf.
        """
        layout, n_rows = self.layout, len(self.label)
        if len(leaves) > _WORD_BITS or len(tree.values) * layout.n_slots > 4 * n_rows:
            leaf_index = np.full(len(tree.values), len(leaves))
            leaf_index[leaves] = np.arange(len(leaves))
            return leaf_index.take(tree.reach(self.columns))
        reachable = np.ones((len(tree.values), layout.n_slots), bool)
        for parents, left, right in tree.generations(1):
            is_other_feature = layout.slot_feature != tree.nodes[FEATURE, parents, None]
            goes_right = tree.goes_right(layout.slot_code, parents[:, None])
            parent_mask = reachable[parents]
            reachable[left], reachable[right] = parent_mask & (
                is_other_feature | ~goes_right
            ), parent_mask & (is_other_feature | goes_right)
        dtype = np.min_scalar_type(full_mask := (1 << len(leaves)) - 1)
        slot_masks = np.bitwise_or.reduce(
            reachable[leaves].astype(dtype)
            << np.arange(len(leaves), dtype=dtype)[:, None]
        )
        feature_masks = np.split(slot_masks, layout.offsets[1:])
        row_masks = np.full(n_rows, full_mask, dtype)
        for features, column in zip(layout.joint_features, self.joint_columns):
            table = reduce(
                np.bitwise_and.outer, [feature_masks[feature] for feature in features]
            )
            if (table != full_mask).any():
                for batch in cache_sized_slices(n_rows):
                    row_masks[batch] &= table.take(column[batch])
        return np.bitwise_count(row_masks - 1)

    def predict(self, tree: Trees) -> np.ndarray:
        leaves = np.flatnonzero(tree.nodes[LEFT] == tree.nodes[RIGHT])
        return tree.values[leaves].take(self.locate(tree, leaves))

    def slot_sums(
        self, rows: np.ndarray, statistics: np.ndarray, node: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Sum ``statistics`` into column ``node * n_slots + slot`` for each slot of each row. Suited to many rows."""
        widths = self.layout.widths
        offsets = self.layout.offsets
        # Pack pairs of statistics into complex numbers so that one addition accumulates both.
        sums = np.empty(
            (math.ceil(len(statistics) / 2), n_nodes, self.layout.n_slots), complex
        )
        groups = []
        for features, column in zip(self.layout.joint_features, self.joint_columns):
            is_joint = n_nodes * math.prod(
                widths[feature] for feature in features
            ) <= len(rows)
            groups += (
                [(features, column)]
                if is_joint
                else [([feature], self.columns[feature]) for feature in features]
            )
        sizes = [
            math.prod(widths[feature] for feature in features) for features, _ in groups
        ]
        tables = [np.zeros((len(sums), n_nodes * size), complex) for size in sizes]

        for batch in cache_sized_slices(len(rows)):
            pairs = np.zeros((len(sums), len(rows[batch])), complex)
            pairs.real, pairs.imag[: len(statistics) // 2] = (
                statistics[::2, batch],
                statistics[1::2, batch],
            )
            for (_, column), size, table in zip(groups, sizes, tables):
                keys = column.take(rows[batch]).astype(np.intp)
                if n_nodes > 1:
                    keys += node[batch] * size
                for cells, pair in zip(table, pairs):
                    np.add.at(cells, keys, pair)

        for (features, _), joint in zip(groups, tables):
            for feature in features[:-1]:
                joint = joint.reshape(len(sums), n_nodes, widths[feature], -1)
                sums[:, :, offsets[feature] :][:, :, : widths[feature]], joint = (
                    joint.sum(axis=3),
                    joint.sum(axis=2),
                )
            sums[:, :, offsets[features[-1]] :][:, :, : widths[features[-1]]] = (
                joint.reshape(*sums.shape[:2], -1)
            )
        return np.stack([sums.real, sums.imag], axis=1).reshape(2 * len(sums), -1)[
            : len(statistics)
        ]

    @cached_property
    def inputs(self) -> np.ndarray:
        return self.layout.slot_input.astype(
            np.min_scalar_type(self.layout.n_inputs)
        ).take(self.slots)

    def bootstrap(
        self, seed: int, rate: float | np.ndarray, first_attempt: int = 0
    ) -> np.ndarray:
        """Return each example's Poisson bootstrap count. Retry an empty sample if the block is the entire fold."""
        for attempt in itertools.count(first_attempt):
            counts = poisson(
                self.key ^ np.uint64(derive_seed(seed, attempt)), self.n * rate
            )
            if counts.any() or not self.is_whole:
                return counts

    def subsample(self, seed: int, fraction: float) -> np.ndarray:
        """Return the number of rows sampled without replacement from each example."""
        return (
            self.n
            if fraction >= 1
            else sample_binomial(self.key ^ np.uint64(seed), self.n, fraction)
        )


def cache_sized_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + CPU_CACHE_ROWS)
        for start in range(0, max(1, n_rows), CPU_CACHE_ROWS)
    ]


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    clipped = values.clip(0, np.iinfo(np.uint32).max)
    downcast = clipped.astype(np.min_scalar_type(int(clipped.max(initial=0))))
    return downcast if np.array_equal(downcast, values) else values
