"""Level-wise tree growth from the histograms of open nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from numbers import Integral
from typing import NamedTuple

import numpy as np

from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.draws import splitmix64, sample_subsets
from coppice.learning.trees.histograms import (
    EXTRA,
    WEIGHT,
    Histogram,
    HistogramLayout,
    sum_by_index,
    histogram,
    make_membership_test,
    make_position_lookup,
)
from coppice.learning.trees.splitting import SplitRule, Splits, best_splits
from coppice.learning.trees.structure import FEATURE, HIGH, LEFT, LOW, RIGHT, Trees
from coppice.learning.trees.tallies import NodeCountTable

# Maximum depth at which a node's path is exactly representable as a double.
MAX_DEPTH = 52

# Depth limit used when "unlimited" depth is requested.
FULL_DEPTH = 30

# Rows aggregated per batch; small enough to stay in the CPU cache.
_ROW_BATCH_SIZE = 4096


class Frontier(NamedTuple):
    """The open nodes, which may still be split. ``retry`` marks those whose sampled inputs gave no valid split."""

    node: np.ndarray
    seed: np.ndarray
    path: np.ndarray
    retry: np.ndarray
    totals: np.ndarray

    def select(self, positions: np.ndarray) -> Frontier:
        return Frontier(*[field.take(positions, axis=-1) for field in self])


class Sample(NamedTuple):
    """A subset of a block's ``rows``, with one column of ``statistics`` per row."""

    block: ExampleBlock
    rows: np.ndarray
    statistics: np.ndarray

    def select(self, positions: np.ndarray) -> Sample:
        return Sample(
            self.block,
            self.rows.take(positions),
            self.statistics.take(positions, axis=1),
        )

    def parts(self, batch_size: int) -> list[slice]:
        return [
            slice(start, start + batch_size)
            for start in range(0, len(self.rows), batch_size)
        ]

    def is_dense(self, n_nodes: int) -> bool:
        """Return whether there are enough rows to aggregate by feature into dense histograms for ``n_nodes`` nodes."""
        return len(self.rows) >= max(
            _ROW_BATCH_SIZE,
            n_nodes * self.block.layout.n_slots / self.block.codes.shape[1],
        )

    def slot_sums(self, node: np.ndarray, n_nodes: int) -> np.ndarray:
        return self.block.slot_sums(self.rows, self.statistics, node, n_nodes)

    def add_to_cells(
        self, key_offsets: np.ndarray, n_cells: int, key_to_cell: Callable = np.asarray
    ) -> np.ndarray:
        """Add each row's statistics to cell ``key_to_cell(key_offsets[row] + slot)`` for each of its slots."""
        sums = np.zeros((len(self.statistics), n_cells))
        n_features = self.block.codes.shape[1]
        for batch in self.parts(max(_ROW_BATCH_SIZE, n_cells)):
            keys = (
                self.block.slots.take(self.rows[batch], axis=0)
                + key_offsets[batch, None]
            )
            sums += sum_by_index(
                key_to_cell(keys.ravel()),
                self.statistics[:, batch].repeat(n_features, axis=1),
                n_cells,
            )
        return sums


class TreeGrower:
    """Grows one tree per seed, each rooted at ``root_path`` within its full tree.

    If ``branch_size`` is set, the ``EXTRA`` statistic counts examples. A node with at most that many examples is
    added to ``forks`` instead of being split, so that its subtree can be grown separately.
    """

    def __init__(
        self,
        layout: HistogramLayout,
        rule: SplitRule,
        seeds: Sequence[int],
        root_path: int = 1,
        branch_size: int = 0,
    ):
        validate_max_depth(rule.max_depth)
        n_roots = len(seeds)
        self.layout = layout
        self.rule = rule
        self.branch_size = branch_size
        self.trees = Trees.of_leaves(n_roots)
        self.forks = np.empty(0, int)
        self.has_examples = False
        self.frontier = Frontier(
            np.arange(n_roots),
            np.array(seeds, np.uint64),
            np.full(n_roots, root_path),
            np.zeros(n_roots, bool),
            np.zeros((0, n_roots)),
        )

    @property
    def is_open(self) -> bool:
        return len(self.frontier.node) > 0

    def positions(self) -> np.ndarray:
        """Return each node's position in the frontier, or -1 if it is not open."""
        positions = np.full(len(self.trees.values), -1)
        positions[self.frontier.node] = np.arange(len(self.frontier.node))
        return positions

    def weigh(self, totals: np.ndarray) -> None:
        """Set the frontier's totals and node values. Only roots require this; other nodes get theirs from a split."""
        self.frontier = self.frontier._replace(totals=totals)
        self.has_examples |= bool(totals[WEIGHT].any())
        self.trees.values[self.frontier.node] = self.rule.value(totals)

    def histogram(self, sample: Sample, positions: np.ndarray) -> Histogram:
        """Build the histogram of each open node's sampled inputs, given the rows' frontier ``positions``."""
        block, rows, statistics = sample
        n_nodes = len(self.frontier.node)
        n_slots = self.layout.n_slots
        n_features = block.codes.shape[1]
        n_cells = n_nodes * n_slots
        if self.rule.drawn_inputs is None and n_cells <= len(rows) * n_features:
            if sample.is_dense(n_nodes):
                sums = sample.slot_sums(positions, n_nodes)
            else:
                sums = sample.add_to_cells(positions * n_slots, n_cells)
            return Histogram(*np.divmod(np.arange(n_cells), n_slots), sums).select(
                np.flatnonzero(sums[WEIGHT])
            )
        entries = self._drawn_entries(sample, positions)
        entry_rows = entries // n_features
        slots = block.slots.take(
            entries + (rows.take(entry_rows) - entry_rows) * n_features
        )
        return histogram(
            positions.take(entry_rows) * n_slots + slots,
            statistics.take(entry_rows, axis=1),
            n_slots,
        )

    def best_splits(self, hist: Histogram, totals: np.ndarray) -> Splits:
        retry = self.frontier.retry
        return best_splits(
            hist,
            totals,
            self._node_keys() * retry if retry.any() else None,
            self.layout,
            self.rule,
        )

    def apply(self, splits: Splits) -> None:
        """Apply the splits and advance the frontier. New nodes are numbered left children first, then right."""
        rule = self.rule
        trees = self.trees
        parents = self.frontier.select(splits.node)
        totals = np.concatenate(
            [splits.left_sums, parents.totals - splits.left_sums], axis=1
        )
        children = trees.add_leaves(rule.value(totals))
        split_fields = [
            splits.feature,
            splits.low,
            splits.high,
            *children.reshape(2, -1),
        ]
        trees.nodes[
            np.array([FEATURE, LOW, HIGH, LEFT, RIGHT])[:, None], parents.node
        ] = split_fields
        if len(splits.level_owner):
            level_set_splits, mask_indices = np.unique(
                splits.level_owner, return_inverse=True
            )
            widths = np.take(self.layout.widths, splits.feature[level_set_splits])
            trees.add_masks(
                parents.node[level_set_splits], widths, mask_indices, splits.level_codes
            )

        paths = np.concatenate([2 * parents.path, 2 * parents.path + 1])
        is_open = rule.may_split(totals) & (paths < 1 << rule.max_depth)
        if self.branch_size:
            is_small = totals[EXTRA] <= self.branch_size
            self.forks = np.concatenate([self.forks, children[is_open & is_small]])
            is_open &= ~is_small
        seeds = np.concatenate([parents.seed, parents.seed])
        next_frontier = Frontier(
            children, seeds, paths, np.zeros(len(paths), bool), totals
        )
        next_frontier = next_frontier.select(np.flatnonzero(is_open))
        if rule.drawn_inputs is not None:
            needs_retry = ~self.frontier.retry
            needs_retry[splits.node] = False
            retry_frontier = self.frontier._replace(retry=needs_retry).select(
                np.flatnonzero(needs_retry)
            )
            next_frontier = Frontier(
                *(
                    np.concatenate(pair, axis=-1)
                    for pair in zip(next_frontier, retry_frontier)
                )
            )
        self.frontier = next_frontier

    def drawn_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end slots of each sampled input, with one row per open node not marked for retry."""
        sampled = sample_subsets(
            self._node_keys()[~self.frontier.retry],
            self.layout.n_inputs,
            self.rule.drawn_inputs,
        )
        sampled = np.sort(sampled.T)
        bounds = self.layout.slot_input.searchsorted(
            np.arange(self.layout.n_inputs + 1)
        )
        return bounds.take(sampled), bounds.take(sampled + 1)

    def _drawn_entries(self, sample: Sample, positions: np.ndarray) -> np.ndarray:
        """Return the flat row-major indices of the codes that belong to an input sampled at the row's node."""
        if self.rule.drawn_inputs is None:
            return np.arange(len(sample.rows) * sample.block.codes.shape[1])
        n_inputs = self.layout.n_inputs
        retry = self.frontier.retry
        sampled = (
            sample_subsets(self._node_keys(), n_inputs, self.rule.drawn_inputs)
            + np.arange(len(retry)) * n_inputs
        )
        is_sampled = make_membership_test(sampled.ravel(), len(retry) * n_inputs)
        inputs = sample.block.inputs.take(sample.rows, axis=0)
        entry_mask = np.empty(inputs.shape, bool)
        for batch in sample.parts(_ROW_BATCH_SIZE):
            entry_mask[batch] = is_sampled(
                inputs[batch] + positions[batch, None] * n_inputs
            )
        entry_mask[np.flatnonzero(retry.take(positions))] = True
        return np.flatnonzero(entry_mask)

    def _node_keys(self) -> np.ndarray:
        """Return each open node's random key, derived from its tree's seed and its path."""
        return splitmix64(self.frontier.seed + self.frontier.path.astype(np.uint64))


class SiblingSubtraction:
    """Builds the histograms of a new frontier using the histogram subtraction trick.

    Only the lower-weight open child of each split (``lighter``) is aggregated. Its sibling's histogram is obtained
    by subtracting from the parent's.
    """

    def __init__(
        self, parents: Histogram, n_parents: int, splits: Splits, grower: TreeGrower
    ):
        n_splits = len(splits.node)
        n_slots = grower.layout.n_slots
        parent_to_split = np.full(n_parents, -1)
        parent_to_split[splits.node] = np.arange(n_splits)
        parents = parents._replace(node=parent_to_split.take(parents.node))
        self._parents = parents.select(np.flatnonzero(parents.node >= 0))
        self._keys = self._parents.node * n_slots + self._parents.slot
        self._cell_of = make_position_lookup(self._keys, n_splits * n_slots)

        # A closed child has position -1, which indexes the trailing sentinel in `weights` and `_first_key`.
        self._children = grower.positions()[-2 * n_splits :].reshape(2, -1)
        weights = np.append(grower.frontier.totals[WEIGHT], np.inf)
        self._first_key = np.full(len(weights), -1)
        self._left_is_lighter = weights[self._children[0]] <= weights[self._children[1]]
        self._first_key[np.where(self._left_is_lighter, *self._children)] = (
            np.arange(n_splits) * n_slots
        )
        self.lighter = np.flatnonzero(self._first_key[:-1] >= 0)

    def from_rows(self, sample: Sample, positions: np.ndarray) -> Histogram:
        rows = np.flatnonzero(self._first_key.take(positions) >= 0)
        return self.from_lighter_rows(sample.select(rows), positions.take(rows))

    def from_lighter_rows(self, sample: Sample, positions: np.ndarray) -> Histogram:
        if sample.is_dense(n_splits := self._children.shape[1]):
            split_indices = (self._first_key // sample.block.layout.n_slots).take(
                positions
            )
            return self._both(
                sample.slot_sums(split_indices, n_splits).take(self._keys, axis=1)
            )
        return self._both(
            sample.add_to_cells(
                self._first_key.take(positions), len(self._keys), self._cell_of
            )
        )

    def from_lighter(self, hist: Histogram) -> Histogram:
        cell_indices = self._cell_of(self._first_key.take(hist.node) + hist.slot)
        return self._both(
            sum_by_index(cell_indices, hist.sums, len(self._parents.node))
        )

    def _both(self, lighter_sums: np.ndarray) -> Histogram:
        split_indices, slots, parent_sums = self._parents
        left_sums = np.where(
            self._left_is_lighter.take(split_indices),
            lighter_sums,
            parent_sums - lighter_sums,
        )
        child_hist = Histogram(
            self._children.take(split_indices, axis=1).ravel(),
            np.concatenate([slots, slots]),
            np.concatenate([left_sums, parent_sums - left_sums], axis=1),
        )
        return child_hist.select(
            np.flatnonzero((child_hist.node >= 0) & (child_hist.sums[WEIGHT] > 0))
        )


def validate_max_depth(max_depth: int) -> None:
    if not (isinstance(max_depth, Integral) and 1 <= max_depth <= MAX_DEPTH):
        raise ValueError(
            f"max_depth must be a whole number from 1 to {MAX_DEPTH}, not {max_depth!r}"
        )


def grow_by_columns(
    grower: TreeGrower,
    block: ExampleBlock,
    statistics: np.ndarray,
    predictions: np.ndarray | None = None,
) -> Trees:
    """Grow a single tree using all inputs, and write each example's prediction to ``predictions`` if given.

    Each leaf tracks its row indices, sampled rows first, and the number of sampled rows. Statistics are gathered
    only for the sampled rows of each split's lighter child, and prediction requires no tree traversal.
    """
    trees = grower.trees
    is_sampled = statistics[WEIGHT] > 0
    rows = np.flatnonzero(is_sampled)
    rows_by_leaf = {0: (np.concatenate([rows, np.flatnonzero(~is_sampled)]), len(rows))}
    sample = Sample(
        block, rows, statistics if is_sampled.all() else statistics.take(rows, axis=1)
    )
    grower.weigh(sample.statistics.sum(axis=1, keepdims=True))
    hist = grower.histogram(sample, np.zeros(len(rows), np.intp))
    while True:
        parents = grower.frontier.node
        splits = grower.best_splits(hist, grower.frontier.totals)
        grower.apply(splits)
        for parent in parents[splits.node].tolist():
            rows, n_sampled = rows_by_leaf.pop(parent)
            goes_left = trees.goes_left(block.columns, rows, parent)
            for child, mask in zip(
                trees.nodes[LEFT:, parent].tolist(), (goes_left, ~goes_left)
            ):
                rows_by_leaf[child] = rows.compress(mask), np.count_nonzero(
                    mask[:n_sampled]
                )
        if not grower.is_open:
            break
        subtraction = SiblingSubtraction(hist, len(parents), splits, grower)
        lighter_rows = [
            leaf_rows[:n_sampled]
            for leaf_rows, n_sampled in map(
                rows_by_leaf.get, grower.frontier.node[subtraction.lighter].tolist()
            )
        ]
        rows = np.concatenate(lighter_rows)
        positions = subtraction.lighter.repeat(
            [len(leaf_rows) for leaf_rows in lighter_rows]
        )
        hist = subtraction.from_lighter_rows(
            Sample(block, rows, statistics.take(rows, axis=1)), positions
        )
    if predictions is not None:
        for leaf, (rows, _) in rows_by_leaf.items():
            predictions[rows] = trees.values[leaf]
    return trees


def grow_in_block(
    grower: TreeGrower, block: ExampleBlock, statistics: Sequence[np.ndarray]
) -> Trees:
    """Grow trees whose examples are all in ``block``, given one array of example statistics per root."""
    rows_by_root = [np.flatnonzero(root_stats[WEIGHT] > 0) for root_stats in statistics]
    node_ids = np.repeat(
        np.arange(len(rows_by_root)), [len(rows) for rows in rows_by_root]
    )
    sampled_stats = [
        root_stats.take(rows, axis=1)
        for root_stats, rows in zip(statistics, rows_by_root)
    ]
    sample = Sample(
        block, np.concatenate(rows_by_root), np.concatenate(sampled_stats, axis=1)
    )
    grower.weigh(sum_by_index(node_ids, sample.statistics, len(rows_by_root)))
    positions = node_ids
    fits_count_table = NodeCountTable.can_hold(len(rows_by_root), grower.layout.n_slots)
    if (
        grower.rule.drawn_inputs
        and not grower.layout.level_sets
        and fits_count_table
        and NodeCountTable.can_count(sample.statistics)
    ):
        open_rows, positions = _grow_with_count_tables(
            grower, NodeCountTable(*sample, node_ids, len(rows_by_root))
        )
        if not grower.is_open:
            return grower.trees
        sample = sample.select(open_rows)
        node_ids = grower.frontier.node.take(positions)
    hist = grower.histogram(sample, positions)
    while True:
        n_parents = len(grower.frontier.node)
        splits = grower.best_splits(hist, grower.frontier.totals)
        grower.apply(splits)
        if not grower.is_open:
            return grower.trees
        node_ids = grower.trees.step(
            block.codes, sample.rows * block.codes.shape[1], node_ids
        )
        positions = grower.positions().take(node_ids)
        if positions.min() < 0:
            open_rows = np.flatnonzero(positions >= 0)
            sample = sample.select(open_rows)
            node_ids = node_ids.take(open_rows)
            positions = positions.take(open_rows)
        if grower.rule.drawn_inputs is None:
            hist = SiblingSubtraction(hist, n_parents, splits, grower).from_rows(
                sample, positions
            )
        else:
            hist = grower.histogram(sample, positions)


def _grow_with_count_tables(
    grower: TreeGrower, count_table: NodeCountTable
) -> tuple[np.ndarray, np.ndarray]:
    """Grow while the frontier fits in the count table. Return the rows in open nodes and their frontier positions."""
    retained_weight = grower.frontier.totals[WEIGHT].sum()
    while grower.is_open and count_table.can_hold(
        len(grower.frontier.node), grower.layout.n_slots
    ):
        nodes = grower.frontier.node
        totals = grower.frontier.totals
        if 3 * totals[WEIGHT].sum() < 2 * retained_weight:
            count_table.open_rows(nodes)
            retained_weight = totals[WEIGHT].sum()
        splits = grower.best_splits(
            count_table.histogram(nodes, *grower.drawn_slots()), totals
        )
        grower.apply(splits)
        left_is_lighter = 2 * splits.left_sums[WEIGHT] <= totals[WEIGHT, splits.node]
        count_table.split(
            grower.trees, nodes[splits.node], left_is_lighter, grower.frontier.node
        )
    return count_table.open_rows(grower.frontier.node)
