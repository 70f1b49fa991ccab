"""Per-node histograms of training statistics.

Every learner reduces its examples to additive statistics: a ``SUM`` (of targets or of negative gradients),
a ``WEIGHT`` (a count or a hessian) and an optional ``EXTRA``. Spark can therefore merge histograms from different
partitions by summing them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

SUM, WEIGHT, EXTRA = 0, 1, 2

# Maximum size of a dense lookup table; larger key ranges fall back to sorting and binary search.
_MAX_TABLE_SIZE = 1 << 24

# Maximum number of code combinations for a group of features to be aggregated in one joint histogram.
_JOINT_CELLS = 1 << 12


@dataclass(frozen=True)
class HistogramLayout:
    """Maps the codes of all features to consecutive histogram slots, with text features first.

    A model's *inputs* are the numeric features plus either one indicator per text level (one-hot encoding) or,
    with ``level_sets``, a single input per text feature.
    """

    widths: tuple[int, ...]
    n_text: int
    level_sets: bool = False

    def __reduce__(self) -> tuple:
        """Exclude cached properties when the layout is serialized for a task."""
        return HistogramLayout, (self.widths, self.n_text, self.level_sets)

    @cached_property
    def n_slots(self) -> int:
        return sum(self.widths)

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.cumsum(self.widths) - self.widths

    @cached_property
    def slot_feature(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.widths)), self.widths)

    @cached_property
    def slot_code(self) -> np.ndarray:
        return np.arange(self.n_slots) - self.offsets[self.slot_feature]

    @cached_property
    def slot_input(self) -> np.ndarray:
        is_one_hot = (self.slot_feature < self.n_text) & (not self.level_sets)
        is_input_start = np.where(is_one_hot, self.slot_code > 0, self.slot_code == 0)
        return np.maximum(np.cumsum(is_input_start) - 1, 0)

    @cached_property
    def n_inputs(self) -> int:
        return int(self.slot_input[-1]) + 1

    @cached_property
    def joint_features(self) -> list[list[int]]:
        """All features, packed into groups with small joint histograms. Each group is sorted by ascending width."""
        groups: list[list[int]] = []
        for feature in np.argsort(self.widths, kind="stable")[::-1].tolist():
            max_cells = _JOINT_CELLS // self.widths[feature]
            if first_fit := next(
                (
                    group
                    for group in groups
                    if math.prod(self.widths[i] for i in group) <= max_cells
                ),
                None,
            ):
                first_fit.insert(0, feature)
            else:
                groups.append([feature])
        return groups


class Histogram(NamedTuple):
    """A sparse histogram of the non-empty cells, sorted by node and slot. ``sums`` has one row per statistic."""

    node: np.ndarray
    slot: np.ndarray
    sums: np.ndarray

    def select(self, indices: np.ndarray) -> Histogram:
        return Histogram(
            self.node.take(indices),
            self.slot.take(indices),
            self.sums.take(indices, axis=1),
        )


def sum_by_index(index: np.ndarray, statistics: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(index, row, size) for row in statistics], float)


def make_position_lookup(
    sorted_keys: np.ndarray, key_range: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping keys to positions in ``sorted_keys``. Missing keys get an arbitrary valid position."""
    if key_range > _MAX_TABLE_SIZE:
        return sorted_keys[:-1].searchsorted
    table = np.zeros(key_range, np.int32)
    table[sorted_keys] = np.arange(len(sorted_keys))
    return lambda keys: table.take(keys).astype(np.intp)


def make_membership_test(
    keys: np.ndarray, key_range: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tests an array element-wise for membership in ``keys``."""
    if key_range > _MAX_TABLE_SIZE:
        sorted_keys = np.sort(keys)
        return (
            lambda queries: sorted_keys.take(sorted_keys[:-1].searchsorted(queries))
            == queries
        )
    table = np.zeros(key_range, bool)
    table[keys] = True
    return table.take


def histogram(keys: np.ndarray, statistics: np.ndarray, n_slots: int) -> Histogram:
    """Sum the columns of ``statistics`` by key, where each key is ``node * n_slots + slot``."""
    key_range = int(keys.max(initial=0)) + 1
    if key_range <= _MAX_TABLE_SIZE:
        seen = np.zeros(key_range, bool)
        seen[keys] = True
        unique_keys = np.flatnonzero(seen)
    else:
        unique_keys = np.unique(keys)
    sums = sum_by_index(
        make_position_lookup(unique_keys, key_range)(keys), statistics, len(unique_keys)
    )
    return Histogram(*np.divmod(unique_keys, n_slots), sums)
