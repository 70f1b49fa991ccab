"""Encoded folds and the interfaces that learners use to fit and score them.

A design holds any number of training sets in one DataFrame, keyed by ``fold``. All folds and all candidates of a
hyperparameter search are fitted and scored in shared Spark jobs; a holdout split is a design with a single fold.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import nested_literal
from coppice.learning.encoding import Encoding, FeatureSpec
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.splitting import SplitRule
from coppice.runtime import run_concurrently, materialize, ship_package

# Statistics are rounded to multiples of this regardless of data size, making sums exact up to about two million rows.
# Larger sums are computed in a fixed order or in two exact parts, so results are still reproducible.
QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True)
class Fold:
    """Metadata and label statistics for one training set, which learners need before reading it."""

    number: int
    layout: HistogramLayout
    regression: bool
    n_rows: int
    n_examples: int
    mean: float
    low: float
    high: float

    @property
    def origin(self) -> float:
        return self.low / 2 + self.high / 2 if self.regression else 0.0

    @property
    def scale(self) -> float:
        """The label range, rounded up to a power of two."""
        return _next_power_of_two(self.high - self.low) if self.high > self.low else 1.0

    @property
    def tolerance(self) -> float:
        """The double-precision rounding error of a sum of unit terms over all rows and features."""
        return _next_power_of_two(4 * self.n_rows * len(self.layout.widths)) * 2.0**-53

    @property
    def least_gain(self) -> float:
        """The minimum split gain. Smaller gains are rounding noise."""
        return 1e-12 * self.scale**2

    def quantize(self, values: np.ndarray, scale: float = 1.0) -> np.ndarray:
        step = QUANTIZATION_STEP * scale
        return np.rint(values * (1 / step)) * step

    def quantize_weights(self, weights: np.ndarray) -> np.ndarray:
        """Quantize weights, keeping them positive so that no example is dropped."""
        return np.maximum(self.quantize(weights), QUANTIZATION_STEP)

    def centered(self, labels: np.ndarray) -> np.ndarray:
        return self.quantize(labels - self.origin, self.scale)

    def impurity_rule(self, max_depth: int) -> SplitRule:
        """Return the split rule: squared error for regression, otherwise Gini impurity until nodes are pure."""
        if self.regression:
            return SplitRule(
                max_depth, self.tolerance, self.least_gain, origin=self.origin
            )
        return SplitRule(max_depth, self.tolerance, -math.inf, binary=True)


class Design:
    """Rows with ``row_id``, ``label``, ``fold`` and ``side``, encoded using only their fold's ``train`` side.

    With multiple folds, the source rows are stored once and encoded on every read, which avoids a copy per fold.
    A forest is as large as its training data, so by default it is trained during scoring and never materialized.
    Pass ``keep_fits`` if a fitted model will be used more than once.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: FeatureSpec,
        regression: bool = False,
        keep_fits: bool = False,
    ):
        self.spark = rows.sparkSession
        self.inputs = inputs
        self.regression = regression
        self.keep_fits = keep_fits
        self.encoding = Encoding.fit(rows.filter(F.col("side") == "train"), inputs)
        self.fold_numbers = sorted(self.encoding.n_levels)
        self.raw_rows = rows.filter(F.col("fold").isin(self.fold_numbers))
        encoded_df = self.encoding.transform(self.raw_rows).drop(
            *set(inputs.text) - set(inputs.numbers)
        )
        self.rows = (
            encoded_df if len(self.fold_numbers) > 1 else materialize(encoded_df)
        )
        ship_package(self.spark)

    def side(self, name: str) -> DataFrame:
        return self.rows.filter(F.col("side") == name)

    @cached_property
    def fingerprint(self) -> str:
        """A row count and checksum that detect changes to the encoded rows, their labels or their folds."""
        n_rows, checksum = self.rows.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*self.rows.columns))
        ).first()
        return f"{n_rows} rows with checksum {checksum}"

    def examples(self, merge_labels: bool = False) -> tuple[DataFrame, list[Fold]]:
        """Return the training rows, deduplicated into *examples* with weight ``n``, and their fold metadata.

        A least-squares fit on all rows depends only on the mean label of identical inputs. Learners with that
        property can pass ``merge_labels`` to get one example per distinct input for regression.
        """
        return (
            self._mean_examples
            if merge_labels and self.regression
            else self._exact_examples
        )

    @cached_property
    def _exact_examples(self) -> tuple[DataFrame, list[Fold]]:
        label = F.col("label").cast("double").alias("label")
        return self._summarize(
            self.side("train")
            .groupBy("fold", "codes", label)
            .agg(F.count("*").alias("n"))
        )

    @cached_property
    def _mean_examples(self) -> tuple[DataFrame, list[Fold]]:
        grouped = self.side("train").groupBy("fold", "codes")
        return self._summarize(
            grouped.agg(F.avg("label").alias("label"), F.count("*").alias("n"))
        )

    def _summarize(self, examples: DataFrame) -> tuple[DataFrame, list[Fold]]:
        # With only categorical features there are far fewer examples than rows, so materializing them is cheaper
        # than encoding and deduplicating the rows again.
        examples = examples if self.inputs.numbers else materialize(examples)
        label = F.col("label")
        is_valid = F.abs(label) < math.inf if self.regression else label.isin(0, 1)
        summary_df = examples.groupBy("fold").agg(
            F.every(is_valid.eqNullSafe(True)),
            F.sum("n"),
            F.count("*"),
            F.sum(label * F.col("n")) / F.sum("n"),
            F.min(label),
            F.max(label),
        )
        folds = []
        for fold_id, all_valid, *statistics in sorted(summary_df.collect()):
            if not all_valid:
                raise ValueError(
                    f"training labels must be {'finite' if self.regression else '0 or 1'}"
                )
            folds.append(
                Fold(
                    fold_id, self.encoding.layout(fold_id), self.regression, *statistics
                )
            )
        max_width = max(
            (width for fold in folds for width in fold.layout.widths), default=0
        )
        codes = F.col("codes").cast(
            "array<smallint>" if max_width < 1 << 15 else "array<int>"
        )
        return (
            examples.withColumns({"key": F.xxhash64("codes", "label"), "codes": codes}),
            folds,
        )


class FittedModels(ABC):
    """Several learners, each fitted on every fold of a design."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``scores`` to encoded rows, holding each learner's probability of label 1 or predicted value."""
        return self.scorer(rows)(rows)

    @abstractmethod
    def scorer(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds ``scores`` to ``rows``, or to the same rows with additional columns."""


class Learner(Protocol):
    """An immutable set of hyperparameters. Learners that share ``fit_all`` are fitted together."""

    @staticmethod
    def fit_all(design: Design, learners: Sequence[Learner]) -> FittedModels: ...


@dataclass(frozen=True)
class CompositeFittedModels(FittedModels):
    """Fitted models from several families. ``order`` maps each learner to its index in the concatenated scores."""

    families: list[FittedModels]
    order: list[int]

    def scorer(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        scorers = run_concurrently(
            rows.sparkSession,
            [partial(family.scorer, rows) for family in self.families],
        )

        def add_scores(df: DataFrame) -> DataFrame:
            scored_df = df
            score_cols = [f"_scores{len(df.columns) + i}" for i in range(len(scorers))]
            for name, scorer in zip(score_cols, scorers):
                scored_df = scorer(scored_df).withColumnRenamed("scores", name)
            reordered = F.transform(
                nested_literal(self.order, "array<int>"), lambda i: F.get("scores", i)
            )
            return (
                scored_df.withColumn("scores", F.concat(*score_cols))
                .withColumn("scores", reordered)
                .drop(*score_cols)
            )

        return add_scores


def fit(design: Design, learners: Sequence[Learner]) -> FittedModels:
    """Fit every learner on every fold of ``design``."""
    families = defaultdict(list)
    for i, learner in enumerate(learners):
        families[learner.fit_all].append(i)
    fit_jobs = [
        partial(fit_all, design, [learners[i] for i in indices])
        for fit_all, indices in families.items()
    ]
    if len(fit_jobs) == 1:
        return fit_jobs[0]()
    concat_order = [i for indices in families.values() for i in indices]
    return CompositeFittedModels(
        run_concurrently(design.spark, fit_jobs),
        [concat_order.index(i) for i in range(len(learners))],
    )


def copy_to_tasks(rows: DataFrame, task_folds: Sequence[int]) -> DataFrame:
    """Replicate each row once per ``task`` assigned to its fold. ``task_folds`` gives each task's fold."""
    tasks_by_fold = [[] for _ in range(max(task_folds, default=0) + 1)]
    for task, fold in enumerate(task_folds):
        tasks_by_fold[fold].append(task)
    return rows.withColumn(
        "task",
        F.explode(F.get(nested_literal(tasks_by_fold, "array<array<int>>"), "fold")),
    )


def _next_power_of_two(value: float) -> float:
    return 2.0 ** math.ceil(math.log2(value))
