"""Histogram-based search for the best split of each node.

A split's gain is ``SUM^2 / (WEIGHT + l2)`` summed over both children, minus that of the parent. This is the reduction
in squared error and, for a binary target, is proportional to the reduction in Gini impurity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from coppice.learning.trees.draws import splitmix64
from coppice.learning.trees.histograms import SUM, WEIGHT, Histogram, HistogramLayout


@dataclass(frozen=True)
class SplitRule:
    """Parameters that control when a node may be split and how its value is computed.

    Attributes:
        max_depth: depth at which nodes are no longer split.
        min_weight: minimum ``WEIGHT`` of a child; must be positive.
        min_gain: minimum gain required to split.
        l2: L2 regularization on leaf values.
        binary: whether ``SUM`` counts positive labels, in which case pure nodes are not split.
        drawn_inputs: number of inputs sampled per node; more are tried until one gives a valid split.
        divisor: index of the statistic used in the node value, ``origin + SUM / (statistic + l2)``.
        origin: offset subtracted from the targets to keep their sums small.
        votes: whether to use the majority label as the node value instead.
    """

    max_depth: int
    min_weight: float
    min_gain: float
    l2: float = 0.0
    binary: bool = False
    drawn_inputs: int | None = None
    divisor: int = WEIGHT
    origin: float = 0.0
    votes: bool = False

    def may_split(self, totals: np.ndarray) -> np.ndarray:
        is_impure = (totals[SUM] > 0) & (totals[SUM] < totals[WEIGHT])
        return (totals[WEIGHT] >= 2 * self.min_weight) & (is_impure | (not self.binary))

    def value(self, totals: np.ndarray) -> np.ndarray:
        divisor = totals[self.divisor] + self.l2
        mean = np.divide(
            totals[SUM], divisor, out=np.zeros(len(divisor)), where=divisor > 0
        )
        return (mean > 0.5).astype(float) if self.votes else self.origin + mean


class Splits(NamedTuple):
    """The selected splits, sorted by node. ``level_codes[i]`` goes left in the split at index ``level_owner[i]``."""

    node: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left_sums: np.ndarray
    level_owner: np.ndarray
    level_codes: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence[Splits]) -> Splits:
        offsets = np.cumsum([0, *(len(part.node) for part in parts)])
        reindexed = [
            part._replace(level_owner=part.level_owner + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*(np.concatenate(field, axis=-1) for field in zip(*reindexed)))


def best_splits(
    hist: Histogram,
    totals: np.ndarray,
    retry_keys: np.ndarray | None,
    layout: HistogramLayout,
    rule: SplitRule,
) -> Splits:
    """Return the highest-gain split for each node that has a valid one, breaking ties in favor of the first input.

    ``totals`` has one column of statistics per node. A node with a nonzero entry in ``retry_keys`` is restricted to
    one input, chosen at random from those that give a valid split.
    """
    if layout.level_sets:
        hist = _sort_levels_by_mean(hist, layout, rule)
    candidates = _SplitCandidates(hist, totals, layout, rule)
    if retry_keys is not None:
        candidates.keep_one_input(retry_keys)
    best_idx = candidates.winners()
    splits = candidates.as_ranges(best_idx)
    return candidates.as_level_sets(best_idx, splits) if layout.level_sets else splits


class _SplitCandidates:
    """One candidate split per histogram cell, sending it and all earlier cells of the same node and input left."""

    def __init__(
        self,
        hist: Histogram,
        totals: np.ndarray,
        layout: HistogramLayout,
        rule: SplitRule,
    ):
        self.cells = hist
        self.totals = totals
        self.layout = layout
        self.rule = rule
        self.input = layout.slot_input.take(hist.slot)
        starts, lengths = _runs(hist.node * layout.n_inputs + self.input)
        self.first = starts.repeat(lengths)
        self.end = (starts + lengths).repeat(lengths)
        self.left = _segmented_cumsum(hist.sums, starts)
        node_totals = totals[: WEIGHT + 1].take(hist.node, axis=1)
        self.score = _children_score(self.left, node_totals, rule)

        # Nulls occupy the first cell of a numeric feature, so they go left unless sending them right scores higher.
        self.has_nulls = (layout.slot_code.take(hist.slot.take(starts)) == 0).repeat(
            lengths
        )
        self.nulls_right = np.zeros(len(hist.node), bool)
        if len(nullable := np.flatnonzero(self.has_nulls)):
            without_nulls = self.left.take(nullable, axis=1) - hist.sums.take(
                self.first.take(nullable), axis=1
            )
            score = _children_score(
                without_nulls, node_totals.take(nullable, axis=1), rule
            )
            improved = np.flatnonzero(score > self.score.take(nullable))
            self.nulls_right[nullable.take(improved)] = True
            self.score[nullable.take(improved)] = score.take(improved)

    def keep_one_input(self, keys: np.ndarray) -> None:
        """For each node with a nonzero key, keep only the splittable input with the lowest keyed hash."""
        retry_idx = np.flatnonzero(
            (keys.take(self.cells.node) != 0) & (self.score > -np.inf)
        )
        node = self.cells.node.take(retry_idx)
        input_hash = splitmix64(
            keys.take(node) - self.input.take(retry_idx).astype(np.uint64)
        )
        self.score[
            retry_idx[input_hash > _reduce_per_node(np.minimum, input_hash, node)]
        ] = -np.inf

    def winners(self) -> np.ndarray:
        """Return the index of each node's first top-scoring candidate, if it satisfies the split rule."""
        node = self.cells.node
        score = self.score
        rule = self.rule
        best_idx = np.flatnonzero(
            (score == _reduce_per_node(np.maximum, score, node)) & (score > -np.inf)
        )
        best_idx = best_idx[_runs(node[best_idx])[0]]
        parent_totals = self.totals.take(node[best_idx], axis=1)
        gain = score[best_idx] - parent_totals[SUM] ** 2 / (
            parent_totals[WEIGHT] + rule.l2
        )
        return best_idx[(gain >= rule.min_gain) & rule.may_split(parent_totals)]

    def as_ranges(self, chosen: np.ndarray) -> Splits:
        """Convert the chosen candidates to code ranges: a single categorical level, or all bins up to a threshold."""
        layout, (node, slot, sums) = self.layout, self.cells
        feature = layout.slot_feature[slot[chosen]]
        code = layout.slot_code[slot[chosen]]
        left_sums = (
            self.left.take(chosen, axis=1)
            - sums.take(self.first[chosen], axis=1) * self.nulls_right[chosen]
        )
        # If the node had no nulls during training, send nulls to the heavier child at prediction time.
        left_is_heavier = 2 * left_sums[WEIGHT] >= self.totals[WEIGHT, node[chosen]]
        nulls_left = np.where(
            self.has_nulls[chosen], ~self.nulls_right[chosen], left_is_heavier
        )
        # Place the threshold midway between the node's adjacent non-empty bins.
        midpoint = (
            code + layout.slot_code[slot.take(chosen + 1, mode="clip")] - 1
        ) // 2
        threshold = np.where(
            chosen + 1 < self.end[chosen], midpoint * (code > 0), layout.n_slots
        )
        is_categorical = feature < layout.n_text
        low = np.where(is_categorical, code, 1 - nulls_left)
        high = np.where(is_categorical, code, threshold)
        return Splits(
            node[chosen], feature, low, high, left_sums, chosen[:0], chosen[:0]
        )

    def as_level_sets(self, chosen: np.ndarray, splits: Splits) -> Splits:
        """Rewrite categorical splits so the lighter set of levels goes left and unseen levels join the heavier one."""
        start = self.first[chosen]
        cut = chosen + 1
        end = self.end[chosen]
        is_categorical = splits.feature < self.layout.n_text
        right_sums = self.totals.take(splits.node, axis=1) - splits.left_sums
        swap = is_categorical & (right_sums[WEIGHT] < splits.left_sums[WEIGHT])
        set_start = np.where(swap, cut, start)
        set_size = np.where(swap, end - cut, cut - start) * is_categorical
        split_idx = np.repeat(np.arange(len(set_size)), set_size)
        cell_idx = (
            np.arange(len(split_idx))
            + (set_start - (np.cumsum(set_size) - set_size))[split_idx]
        )
        return splits._replace(
            low=np.where(is_categorical, 1, splits.low),
            high=np.where(is_categorical, 0, splits.high),
            left_sums=np.where(swap, right_sums, splits.left_sums),
            level_owner=split_idx,
            level_codes=self.layout.slot_code[self.cells.slot[cell_idx]],
        )


def _segmented_cumsum(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute cumulative sums along each row, resetting at each index in ``starts``."""
    adjusted = sums.copy()
    adjusted[:, starts[1:]] -= np.add.reduceat(sums, starts, axis=1)[:, :-1]
    return np.cumsum(adjusted, axis=1)


def _children_score(
    left: np.ndarray, totals: np.ndarray, rule: SplitRule
) -> np.ndarray:
    right_sum = totals[SUM] - left[SUM]
    right_weight = totals[WEIGHT] - left[WEIGHT]
    with np.errstate(divide="ignore", invalid="ignore"):
        score = left[SUM] ** 2 / (left[WEIGHT] + rule.l2) + right_sum**2 / (
            right_weight + rule.l2
        )
    score[np.minimum(left[WEIGHT], right_weight) < rule.min_weight] = -np.inf
    return score


def _sort_levels_by_mean(
    hist: Histogram, layout: HistogramLayout, rule: SplitRule
) -> Histogram:
    """Sort categorical levels by mean within each node and feature, so the best subset is a prefix (Fisher 1958)."""
    feature = layout.slot_feature.take(hist.slot)
    cat_idx = np.flatnonzero(feature < layout.n_text)
    mean = hist.sums[SUM, cat_idx] / (hist.sums[WEIGHT, cat_idx] + rule.l2)
    order = np.arange(len(feature))
    order[cat_idx] = cat_idx[
        np.lexsort((mean, hist.node[cat_idx] * layout.n_text + feature[cat_idx]))
    ]
    return hist.select(order)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def _reduce_per_node(
    ufunc: np.ufunc, values: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` over each node's cells and repeat the result for every cell."""
    starts, lengths = _runs(node)
    return np.repeat(ufunc.reduceat(values, starts), lengths)
