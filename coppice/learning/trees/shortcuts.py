"""Bitvector traversal of the top levels of all trees in an ensemble at once (QuickScorer, Lucchese et al. 2015).

A tree's *exits* are the positions just below those levels, each represented by one bit. A node that would send a row
right eliminates the exits in its left subtree, and the row takes the first remaining exit. The exits eliminated by each
feature code are precomputed, so table lookups replace the split comparisons.
"""

from __future__ import annotations

import numpy as np

from coppice.learning.trees.structure import (
    FEATURE,
    LEFT,
    RIGHT,
    TRAVERSAL_BATCH_SIZE,
    Ensemble,
)

# Six levels have 64 exits, whose bits fill one machine word.
_LOOKUP_LEVELS = 6
# Table widths are rounded up to a multiple of this, so later rows rarely require wider tables.
_WIDTH_STEP = 64


class TraversalLookupTables:
    """Lazily built lookup tables for one ensemble, valid for rows whose codes are less than ``widths``."""

    def __init__(self, ensemble: Ensemble, max_codes: np.ndarray):
        self.widths = (max_codes.astype(int) // _WIDTH_STEP + 1) * _WIDTH_STEP
        self._trees = ensemble.trees
        self._levels = [ensemble.roots[:, None]]
        while (
            len(self._levels) <= _LOOKUP_LEVELS
            and self._is_inner(self._levels[-1]).any()
        ):
            self._levels.append(
                self._trees.nodes[LEFT:]
                .T[self._levels[-1]]
                .reshape(len(ensemble.roots), -1)
            )
        self._exits = self._levels.pop().astype(np.intp)
        self._kind = np.min_scalar_type((1 << self._exits.shape[1]) - 1)
        self._tables: list[np.ndarray] = []

    @property
    def nbytes(self) -> int:
        return int(self.widths.sum()) * len(self._exits) * self._kind.itemsize

    def member_values(self, codes: np.ndarray) -> np.ndarray:
        """Return the same leaf values as :meth:`Ensemble.member_values`, using the lookup tables."""
        self._tables = self._tables or [
            self._table(feature) for feature in range(len(self.widths))
        ]
        (n_trees, n_exits), has_deeper_levels = (
            self._exits.shape,
            self._is_inner(self._exits).any(),
        )
        tree_offsets = np.arange(n_trees)[:, None] * n_exits
        exit_values = self._trees.values[self._exits]
        values = np.empty((n_trees, len(codes)))
        batch_size = max(1, TRAVERSAL_BATCH_SIZE // n_trees)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(codes), batch_size)
        ):
            batch_codes = codes[batch]
            eliminated = np.zeros((len(batch_codes), n_trees), self._kind)
            for table, feature_codes in zip(self._tables, batch_codes.T):
                eliminated |= table.take(feature_codes, axis=0)
            exit_idx = (
                np.ascontiguousarray(np.bitwise_count(eliminated & ~(eliminated + 1)).T)
                + tree_offsets
            )
            if has_deeper_levels:
                values[:, batch] = self._trees.values.take(
                    self._trees.walk(batch_codes, self._exits.take(exit_idx))
                )
            else:
                values[:, batch] = exit_values.take(exit_idx)
        return values

    def _table(self, feature: int) -> np.ndarray:
        """Build one feature's table of eliminated-exit bitmasks, indexed by code and tree."""
        nodes = self._trees.nodes
        codes = np.arange(self.widths[feature], dtype=np.int32)
        table = np.zeros((len(self._exits), len(codes)), self._kind)
        for level in self._levels:
            exits_per_child = self._exits.shape[1] // level.shape[1] // 2
            splits_on_feature = (nodes[FEATURE, level] == feature) & self._is_inner(
                level
            )
            for position in np.flatnonzero(splits_on_feature.any(axis=0)).tolist():
                tree_idx = np.flatnonzero(splits_on_feature[:, position])
                left_mask = self._kind.type(
                    (1 << exits_per_child) - 1 << 2 * exits_per_child * position
                )
                table[tree_idx] |= (
                    self._trees.goes_right(codes, level[tree_idx, position, None])
                    * left_mask
                )
        return np.ascontiguousarray(table.T)

    def _is_inner(self, node_ids: np.ndarray) -> np.ndarray:
        return self._trees.nodes[LEFT, node_ids] != self._trees.nodes[RIGHT, node_ids]
