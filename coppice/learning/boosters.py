"""Boosting algorithms: gradient boosting, regularized second-order boosting and AdaBoost."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from coppice.learning.boosting import Booster, ErrorStats, EnsembleMember
from coppice.learning.design import Fold
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.histograms import EXTRA, WEIGHT, HistogramLayout
from coppice.learning.trees.splitting import SplitRule
from coppice.learning.trees.structure import Trees, logistic

_MIN_FRACTION = 1e-12


@dataclass(frozen=True, kw_only=True)
class _GradientBooster(Booster):
    """Base class for boosters that minimize log loss or squared error. The state is the cumulative raw score."""

    subsample: float = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.subsample <= 1:
            raise ValueError(f"subsample must lie in (0, 1], not {self.subsample}")

    @property
    def fits_means(self) -> bool:
        return self.subsample == 1

    def draws_rows(self, fold: Fold) -> bool:
        return self.subsample < 1

    def combiner(self, fold: Fold) -> str:
        return "sum" if fold.regression else "logistic"

    def base_score(self, fold: Fold) -> float:
        if fold.regression:
            return fold.mean
        positive_rate = min(max(fold.mean, _MIN_FRACTION), 1 - _MIN_FRACTION)
        return math.log(positive_rate / (1 - positive_rate))

    def admit(
        self, fold: Fold, tree: Trees, errors: ErrorStats | None, is_first: bool
    ) -> EnsembleMember:
        return EnsembleMember(tree, self.learning_rate)

    def advance(
        self,
        block: ExampleBlock,
        state: np.ndarray,
        member: EnsembleMember,
        predictions: np.ndarray,
    ) -> np.ndarray:
        return state + member.weight * predictions

    def _derivatives(
        self, fold: Fold, block: ExampleBlock, state: np.ndarray, seed: int
    ) -> tuple[np.ndarray, ...]:
        """Return each example's residual, hessian and count, summed over its rows in this tree's subsample."""
        sample_counts = block.subsample(seed, self.subsample)
        if fold.regression:
            return (
                sample_counts * fold.quantize(block.label - state, fold.scale),
                sample_counts,
                sample_counts,
            )
        probability = logistic(state)
        hessian = fold.quantize_weights(probability * (1 - probability))
        return (
            sample_counts * fold.quantize(block.label - probability),
            sample_counts * hessian,
            sample_counts,
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoosting(_GradientBooster):
    """Fits least-squares trees to the residuals, with a Newton step in each leaf (Friedman 2001, 2002)."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3

    def rule(self, fold: Fold) -> SplitRule:
        divisor = WEIGHT if fold.regression else EXTRA
        return SplitRule(
            self.depth, min_weight=1, min_gain=fold.least_gain, divisor=divisor
        )

    def statistics(
        self, fold: Fold, block: ExampleBlock, state: np.ndarray, seed: int
    ) -> np.ndarray:
        residual, hessian, sample_counts = self._derivatives(fold, block, state, seed)
        return np.array(
            [residual, sample_counts]
            if fold.regression
            else [residual, sample_counts, hessian]
        )


@dataclass(frozen=True, kw_only=True)
class NewtonBoosting(_GradientBooster):
    """Second-order boosting with regularized leaf values (Chen and Guestrin 2016).

    Attributes:
        gamma: minimum gain required to split a node.
        reg_lambda: L2 penalty on leaf values.
        min_child_weight: minimum hessian sum in a leaf.
        level_sets: split categorical features into two sets of levels instead of one-vs-rest.
    """

    n_estimators: int = 100
    learning_rate: float = 0.3
    max_depth: int | None = 6
    gamma: float = 0.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    level_sets: bool = False

    def layout(self, fold: Fold) -> HistogramLayout:
        return replace(fold.layout, level_sets=self.level_sets)

    def rule(self, fold: Fold) -> SplitRule:
        min_weight = max(self.min_child_weight, fold.tolerance)
        min_gain = max(self.gamma, fold.least_gain)
        return SplitRule(self.depth, min_weight, min_gain, l2=self.reg_lambda)

    def statistics(
        self, fold: Fold, block: ExampleBlock, state: np.ndarray, seed: int
    ) -> np.ndarray:
        return np.array(self._derivatives(fold, block, state, seed)[:2])


@dataclass(frozen=True, kw_only=True)
class AdaBoost(Booster):
    """Discrete AdaBoost for classification (Freund and Schapire 1997) and AdaBoost.R2 for regression (Drucker 1997).

    The state is the log of an example's weight. The classifier's score is the weighted fraction of trees voting for
    label 1. The regressor fits trees to weighted bootstrap samples and returns their weighted median prediction.
    """

    n_estimators: int = 50
    learning_rate: float = 1.0
    max_depth: int | None = 1

    measures_errors = True

    def draws_rows(self, fold: Fold) -> bool:
        return fold.regression

    def combiner(self, fold: Fold) -> str:
        return "median" if fold.regression else "mean"

    def base_score(self, fold: Fold) -> float:
        return 0.0

    def rule(self, fold: Fold) -> SplitRule:
        return replace(fold.impurity_rule(self.depth), votes=not fold.regression)

    def statistics(
        self, fold: Fold, block: ExampleBlock, state: np.ndarray, seed: int
    ) -> np.ndarray:
        weight = fold.quantize_weights(np.exp(state))
        weight = block.bootstrap(seed, weight) if fold.regression else block.n * weight
        return np.array([weight * fold.centered(block.label), weight])

    def errors(
        self,
        fold: Fold,
        block: ExampleBlock,
        state: np.ndarray,
        predictions: np.ndarray,
    ) -> ErrorStats:
        weight = fold.quantize_weights(np.exp(state))
        abs_error = np.abs(block.label - predictions)
        weighted_error = block.n * fold.quantize(weight * abs_error, fold.scale)
        return ErrorStats(
            float(weighted_error.sum()),
            float((block.n * weight).sum()),
            float(abs_error.max()),
        )

    def admit(
        self, fold: Fold, tree: Trees, errors: ErrorStats | None, is_first: bool
    ) -> EnsembleMember | None:
        if errors.weighted == 0:
            return EnsembleMember(tree, 1.0, is_last=True)
        loss = errors.weighted / errors.weight / errors.worst
        if loss >= 0.5:
            return EnsembleMember(tree, 1.0, is_last=True) if is_first else None
        tree_weight = self.learning_rate * math.log((1 - loss) / loss)
        # The shift keeps the mean example weight near 1, so bootstrap samples stay close to the training set size.
        return EnsembleMember(
            tree,
            tree_weight,
            False,
            errors.worst,
            math.log(errors.weight / fold.n_rows) + tree_weight * loss,
        )

    def advance(
        self,
        block: ExampleBlock,
        state: np.ndarray,
        member: EnsembleMember,
        predictions: np.ndarray,
    ) -> np.ndarray:
        loss = np.abs(block.label - predictions) / member.worst_error
        return state + member.weight * loss - member.shift
