"""Label counts per open node and slot, updated incrementally as classification trees grow.

A split on a single categorical level usually separates only a few rows from a large node. The heavier child therefore
inherits its parent's rows and counts in place, and only the rows of the lighter child are recounted.
"""

from __future__ import annotations

import numpy as np

from coppice.learning.trees.blocks import ExampleBlock, cache_sized_slices
from coppice.learning.trees.histograms import SUM, WEIGHT, Histogram
from coppice.learning.trees.structure import Trees

# Maximum number of table cells across all open nodes.
MAX_CELLS = 1 << 23

# Each cell packs two counts: positives in the low _BITS bits, and the row count in the bits above.
_BITS = 32
_ROW_BATCH_SIZE = 2048


class NodeCountTable:
    """A count table with one *line* (table row) per open node. Line 0 is a dummy that absorbs updates to closed nodes.

    Each data row is assigned to an *anchor* node: the last lighter child on its path, or its root if there is none.
    """

    def __init__(
        self,
        block: ExampleBlock,
        rows: np.ndarray,
        statistics: np.ndarray,
        roots: np.ndarray,
        n_roots: int,
    ):
        self._layout = block.layout
        self._slots = block.slots.take(rows, axis=0)
        self._counts = statistics[WEIGHT].astype(np.int64) << _BITS | statistics[
            SUM
        ].astype(np.int64)
        self._starts = np.arange(len(rows)) * self._slots.shape[1]
        self._filed = roots.copy()
        self._anchors = np.arange(n_roots)
        self._lines = np.arange(1, n_roots + 1)
        n_lines = min(MAX_CELLS // self._layout.n_slots, len(rows) + n_roots + 1)
        self._table = np.zeros((n_lines, self._layout.n_slots), np.int64)
        self._count(np.add, np.arange(len(rows)), roots)

    @staticmethod
    def can_hold(n_nodes: int, n_slots: int) -> bool:
        return n_nodes < MAX_CELLS // n_slots

    @staticmethod
    def can_count(statistics: np.ndarray) -> bool:
        """Return whether the statistics are two non-negative integer counts whose totals can be packed in one cell."""
        fits_in_cell = (
            len(statistics) == 2 and statistics.sum(axis=1).max() < 1 << _BITS - 1
        )
        return fits_in_cell and np.array_equal(statistics, np.abs(np.rint(statistics)))

    def histogram(
        self, nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Histogram:
        """Return the histogram of ``nodes``.

        Each of the first ``len(starts)`` nodes is restricted to the ascending slot ranges in its row of ``starts``
        and ``ends``. The remaining nodes use all slots.
        """
        n_slots = self._layout.n_slots
        lines = self._lines[self._anchors[nodes]]
        sizes = ends - starts
        node = np.arange(len(starts)).repeat(sizes.sum(axis=1))
        sizes = sizes.ravel()
        slot = np.arange(len(node)) + (ends.ravel() - np.cumsum(sizes)).repeat(sizes)
        ranged = self._table.take((lines * n_slots).take(node) + slot)
        full = self._table[lines[len(starts) :]]
        ranged_idx = np.flatnonzero(ranged != 0)
        full_idx = np.flatnonzero(full != 0)
        counts = np.concatenate([ranged.take(ranged_idx), full.take(full_idx)])
        return Histogram(
            np.concatenate([node.take(ranged_idx), full_idx // n_slots + len(starts)]),
            np.concatenate([slot.take(ranged_idx), full_idx % n_slots]),
            np.array([counts & (1 << _BITS) - 1, counts >> _BITS], float),
        )

    def split(
        self,
        trees: Trees,
        parents: np.ndarray,
        left_is_lighter: np.ndarray,
        open_nodes: np.ndarray,
    ) -> None:
        """Reassign rows after ``parents`` are split, and update the counts if the table can hold ``open_nodes``."""
        feature, low, high, _, left, right = trees.nodes[:, parents]
        n_nodes = len(trees.values)
        anchors = self._anchors[parents]
        start = self._layout.offsets[feature] + low
        size = np.minimum(high + 1, np.take(self._layout.widths, feature)) - low
        # Slots are unsigned and wrap around, so the complement of a range is also a range.
        (starts, sizes), (features, lighter) = np.zeros(
            (2, n_nodes), self._slots.dtype
        ), np.zeros((2, n_nodes), int)
        starts[anchors], sizes[anchors] = np.where(
            left_is_lighter, [start, size], [start + size, -size]
        )
        features[anchors], lighter[anchors] = feature, np.where(
            left_is_lighter, left, right
        )
        is_moved = np.empty(len(self._filed), bool)
        for batch in cache_sized_slices(len(is_moved)):
            ids = self._filed[batch]
            is_moved[batch] = self._slots.take(
                self._starts[batch] + features.take(ids)
            ) - starts.take(ids) < sizes.take(ids)
        moved_idx = np.flatnonzero(is_moved)
        rows = self._starts.take(moved_idx) // self._slots.shape[1]
        old_anchors = self._filed.take(moved_idx)
        self._filed[moved_idx] = new_anchors = lighter.take(old_anchors)

        self._anchors = np.concatenate(
            [self._anchors, np.arange(len(self._anchors), n_nodes)]
        )
        self._anchors[np.where(left_is_lighter, right, left)] = anchors
        if self.can_hold(len(open_nodes), self._layout.n_slots):
            self._assign_lines(self._anchors[open_nodes])
            self._count(np.subtract, rows, old_anchors)
            self._count(np.add, rows, new_anchors)

    def open_rows(self, open_nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the rows of closed nodes. Return the remaining row indices and their positions in ``open_nodes``."""
        positions = np.full(len(self._anchors), -1)
        positions[self._anchors[open_nodes]] = np.arange(len(open_nodes))
        open_idx = np.flatnonzero((positions >= 0).take(self._filed))
        self._starts, self._filed = self._starts.take(open_idx), self._filed.take(
            open_idx
        )
        return self._starts // self._slots.shape[1], positions.take(self._filed)

    def _assign_lines(self, anchors: np.ndarray) -> None:
        """Keep the lines of existing ``anchors``, and allocate and zero the first free lines for new ones."""
        existing = anchors[anchors < len(self._lines)]
        new = anchors[anchors >= len(self._lines)]
        lines = np.zeros(len(self._anchors), int)
        is_free = np.arange(len(anchors) + 1) > 0
        lines[existing] = used_lines = self._lines[existing]
        is_free[used_lines[used_lines < len(is_free)]] = False
        lines[new] = np.flatnonzero(is_free)[: len(new)]
        self._table[lines[new]], self._lines = 0, lines

    def _count(self, ufunc: np.ufunc, rows: np.ndarray, anchors: np.ndarray) -> None:
        cells = self._table.reshape(-1)
        line_offsets = self._lines.take(anchors) * self._layout.n_slots
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            cell_idx = line_offsets[batch].repeat(self._slots.shape[1])
            cell_idx += self._slots.take(rows[batch], axis=0).ravel()
            ufunc.at(
                cells,
                cell_idx,
                self._counts.take(rows[batch]).repeat(self._slots.shape[1]),
            )
