"""Training loop shared by the boosting algorithms.

Training is data-parallel by default: examples are sharded regardless of table size, and concurrent fits share one pass
per tree level. A hyperparameter search on a small table already has many independent fits, so it runs task-parallel
instead, with one fit per task. Both strategies produce the same models.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from coppice.learning.design import Design, Fold, copy_to_tasks
from coppice.learning.ensembles import (
    ENSEMBLE_SCHEMA,
    FittedEnsembles,
    ensembles_from_arrow,
    ensembles_to_arrow,
)
from coppice.learning.trees.blocks import ExampleBlock, cache_sized_slices
from coppice.learning.trees.draws import derive_seed
from coppice.learning.trees.growth import (
    FULL_DEPTH,
    TreeGrower,
    validate_max_depth,
    grow_by_columns,
)
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.shards import (
    grow_on_shards,
    reduce_in_order,
    shard_examples,
)
from coppice.learning.trees.splitting import SplitRule
from coppice.learning.trees.structure import Ensemble, Trees
from coppice.operators.skew import group_by_task
from coppice.runtime import ExecutionLimits

# With at least this many fits on a small table, each fit runs in its own task.
SEARCH_FITS = 8

# Number of boosting rounds between checkpoints, which truncate the lineage of the example states.
CHECKPOINT_EVERY = 16

# Limits memory use: a shard stores one state value per example for each active run.
_MAX_CONCURRENT_RUNS = 32

# (fold number, fit index)
_RunKey = tuple[int, int]


class EnsembleMember(NamedTuple):
    """A tree and its ``weight`` in the ensemble. The other fields control early stopping and example reweighting."""

    tree: Trees
    weight: float
    is_last: bool = False
    worst_error: float = 1.0
    shift: float = 0.0


class ErrorStats(NamedTuple):
    """Statistics of a tree's absolute training errors: weighted sum, total weight and maximum error."""

    weighted: float
    weight: float
    worst: float


@dataclass(frozen=True, kw_only=True)
class Booster(ABC):
    """Base class for boosting algorithms. Each example has a scalar ``state`` that is updated after every tree."""

    n_estimators: int
    learning_rate: float
    max_depth: int | None
    seed: int = 42

    measures_errors = False

    def __post_init__(self) -> None:
        validate_max_depth(self.depth)
        if self.n_estimators < 1 or not self.learning_rate > 0:
            raise ValueError(
                f"n_estimators and learning_rate must be positive in {self}"
            )

    @staticmethod
    def fit_all(design: Design, learners: Sequence[Booster]) -> FittedEnsembles:
        return fit_boosters(design, learners)

    @property
    def depth(self) -> int:
        return FULL_DEPTH if self.max_depth is None else self.max_depth

    @property
    def fits_means(self) -> bool:
        """Whether regression only needs the mean label of rows with identical features."""
        return False

    def draws_rows(self, fold: Fold) -> bool:
        """Return whether trees may be fitted to a random sample of rows."""
        return True

    def layout(self, fold: Fold) -> HistogramLayout:
        return fold.layout

    def errors(
        self,
        fold: Fold,
        block: ExampleBlock,
        state: np.ndarray,
        predictions: np.ndarray,
    ) -> ErrorStats | None:
        """Return a new tree's error statistics for one block, or None unless ``measures_errors`` is set."""
        return None

    @abstractmethod
    def combiner(self, fold: Fold) -> str: ...

    @abstractmethod
    def base_score(self, fold: Fold) -> float:
        """Return the ensemble's base score, which is also the initial state of every example."""

    @abstractmethod
    def rule(self, fold: Fold) -> SplitRule: ...

    @abstractmethod
    def statistics(
        self, fold: Fold, block: ExampleBlock, state: np.ndarray, seed: int
    ) -> np.ndarray:
        """Compute the per-example statistics used to fit the next tree."""

    @abstractmethod
    def admit(
        self, fold: Fold, tree: Trees, errors: ErrorStats | None, is_first: bool
    ) -> EnsembleMember | None:
        """Return a new tree as a weighted ensemble member, or None to reject it and stop training."""

    @abstractmethod
    def advance(
        self,
        block: ExampleBlock,
        state: np.ndarray,
        member: EnsembleMember,
        predictions: np.ndarray,
    ) -> np.ndarray:
        """Return the example states after adding ``member``, given its tree's ``predictions``."""


class _BoostingRound(NamedTuple):
    """Task inputs for one boosting round. ``newest`` is the latest member, not yet applied to the example states."""

    booster: Booster
    fold: Fold
    newest: EnsembleMember | None
    seed: int

    def begin(
        self,
        block: ExampleBlock,
        state: np.ndarray | None,
        predictions: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the example states updated with the latest tree, reusing its ``predictions`` if provided."""
        if state is None:
            state = np.full(len(block.label), self.booster.base_score(self.fold))
        if self.newest is None:
            return state
        predictions = (
            block.predict(self.newest.tree) if predictions is None else predictions
        )
        return self.booster.advance(block, state, self.newest, predictions)

    def statistics(self, block: ExampleBlock, state: np.ndarray) -> np.ndarray:
        """Compute the per-example statistics used to fit this round's tree."""
        compute_stats = partial(self.booster.statistics, self.fold, seed=self.seed)
        return np.concatenate(
            [
                compute_stats(block.outcomes(chunk), state[chunk])
                for chunk in cache_sized_slices(len(state))
            ],
            axis=1,
        )


@dataclass
class _BoostingRun:
    """Training state of one booster on one fold."""

    fit: int
    booster: Booster
    fold: Fold
    members: list[EnsembleMember] = field(default_factory=list)
    newest: EnsembleMember | None = None
    n_rounds: int = 0

    def __post_init__(self) -> None:
        self.key = self.fold.number, self.fit
        self.layout = self.booster.layout(self.fold)

    def next_round(self) -> tuple[_BoostingRound, TreeGrower]:
        seed = derive_seed(self.booster.seed, self.n_rounds)
        newest, self.newest, self.n_rounds = self.newest, None, self.n_rounds + 1
        return _BoostingRound(self.booster, self.fold, newest, seed), TreeGrower(
            self.layout, self.booster.rule(self.fold), [seed]
        )

    def end_round(self, grower: TreeGrower, errors: ErrorStats | None) -> bool:
        """Add the new tree if accepted and return whether to continue. An empty bootstrap sample triggers a retry."""
        if self.booster.measures_errors and not grower.has_examples:
            return True
        self.newest = self.booster.admit(
            self.fold, grower.trees, errors, not self.members
        )
        if self.newest is None:
            return False
        self.members.append(self.newest)
        return not self.newest.is_last and len(self.members) < self.booster.n_estimators

    def ensemble(self) -> Ensemble:
        trees = [m.tree for m in self.members]
        weights = [m.weight for m in self.members]
        return Ensemble.of(
            trees,
            weights,
            self.booster.combiner(self.fold),
            self.booster.base_score(self.fold),
        )


def fit_boosters(design: Design, learners: Sequence[Booster]) -> FittedEnsembles:
    """Fit boosters on all folds. Boosters that differ only in ``n_estimators`` share the fit with the most trees."""
    largest_by_config: dict[Booster, Booster] = {}
    for learner in sorted(learners, key=lambda learner: learner.n_estimators):
        largest_by_config[replace(learner, n_estimators=1)] = learner
    boosters = list(largest_by_config.values())
    views = [
        (list(largest_by_config).index(replace(b, n_estimators=1)), b.n_estimators)
        for b in learners
    ]

    merge_labels = all(booster.fits_means for booster in boosters)
    examples_df, folds = design.examples(merge_labels)
    runs = [
        _BoostingRun(fit_index, booster, fold)
        for fit_index, booster in enumerate(boosters)
        for fold in folds
    ]
    if not runs:
        return FittedEnsembles({}, views)
    fits_in_task = (
        max(fold.n_examples for fold in folds)
        <= ExecutionLimits.of(design.spark).task_rows
    )
    # With a single feature, the per-bin label means already form the full histogram, so distributed passes add nothing.
    is_histogram = (
        design.regression and merge_labels and len(folds[0].layout.widths) == 1
    )
    if fits_in_task and (len(runs) >= SEARCH_FITS or is_histogram):
        return FittedEnsembles(_boost_in_tasks(examples_df, runs), views)

    with_keys = any(run.booster.draws_rows(run.fold) for run in runs)
    blocks = shard_examples(examples_df, folds, len(boosters), with_keys).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for run_batch in batched(runs, _MAX_CONCURRENT_RUNS):
            with _ShardedExamples(
                blocks, ExecutionLimits.of(design.spark).broadcast_bytes
            ) as sharded_examples:
                _run_boosting(run_batch, sharded_examples)
    finally:
        blocks.unpersist()
    return FittedEnsembles({run.key: run.ensemble() for run in runs}, views)


def _run_boosting(
    runs: Sequence[_BoostingRun], examples: _ShardedExamples | _LocalExamples
) -> None:
    """Add trees until every run reaches ``n_estimators`` or stops early."""
    while runs:
        rounds, growers = {}, {}
        for run in runs:
            rounds[run.key], growers[run.key] = run.next_round()
        errors = examples.grow(rounds, growers)
        runs = [
            run for run in runs if run.end_round(growers[run.key], errors.get(run.key))
        ]


class _Shard(NamedTuple):
    """A subset of each fold's examples, with the example states and current round of each run."""

    blocks: dict[int, ExampleBlock]
    states: dict[_RunKey, np.ndarray]
    rounds: dict[_RunKey, _BoostingRound]

    def begin(self, rounds: dict[_RunKey, _BoostingRound]) -> _Shard:
        rounds = {
            key: round_
            for key, round_ in rounds.items()
            if round_.fold.number in self.blocks
        }
        states = {
            key: round_.begin(self.blocks[round_.fold.number], self.states.get(key))
            for key, round_ in rounds.items()
        }
        return _Shard(self.blocks, states, rounds)

    def examples_of(self, key: _RunKey) -> tuple[ExampleBlock, Callable] | None:
        if key not in self.rounds:
            return None
        block = self.blocks[key[0]]
        return block, lambda rows: self.rounds[key].statistics(
            block.outcomes(rows), self.states[key][rows]
        )

    def errors(
        self, trees: dict[_RunKey, tuple[_BoostingRound, Trees]]
    ) -> dict[_RunKey, ErrorStats]:
        return {
            key: round_.booster.errors(
                round_.fold, block, self.states[key], block.predict(tree)
            )
            for key, (round_, tree) in trees.items()
            if (block := self.blocks.get(round_.fold.number))
        }


class _ShardedExamples:
    """Training examples sharded and cached on the executors.

    Each round's states are derived from the previous round's and cached uncompressed, because every pass reads them.
    Gradients are computed only for the rows a pass aggregates. The states alone are checkpointed periodically, so
    recovering a lost executor's shards only requires reapplying a few trees.
    """

    def __init__(self, blocks: RDD[tuple[int, dict[int, ExampleBlock]]], budget: int):
        self._blocks = blocks
        self._budget = budget
        self._shards = blocks.mapValues(
            lambda blocks_by_fold: _Shard(blocks_by_fold, {}, {})
        )
        self._cached: list[RDD] = []
        self._n_rounds = 0

    def __enter__(self) -> _ShardedExamples:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def grow(
        self, rounds: dict[_RunKey, _BoostingRound], growers: dict[_RunKey, TreeGrower]
    ) -> dict[_RunKey, ErrorStats]:
        """Grow one tree per run and return error statistics for runs whose booster sets ``measures_errors``."""
        self._n_rounds += 1
        if self._n_rounds % CHECKPOINT_EVERY == 0:
            # Without persisting, the states are pipelined into count() and each task holds two Python workers at once.
            states = self._shards.mapValues(lambda shard: shard.states)
            self._cached.append(states.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            states.checkpoint()
            states.count()
            self._shards = states.union(self._blocks).mapPartitions(
                _pair_states_with_blocks, preservesPartitioning=True
            )
        self._shards = self._shards.mapValues(partial(_Shard.begin, rounds=rounds))
        self._cached.append(self._shards.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        shards = self._shards.values()
        grow_on_shards(shards, growers, _Shard.examples_of, self._budget)
        self._release(keep=1)
        trees = {
            key: (round_, growers[key].trees)
            for key, round_ in rounds.items()
            if round_.booster.measures_errors
        }
        return (
            reduce_in_order(
                shards.map(partial(_Shard.errors, trees=trees)), _merge_errors
            )
            if trees
            else {}
        )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _pair_states_with_blocks(
    halves: Iterable[tuple[int, dict]],
) -> Iterator[tuple[int, _Shard]]:
    """Rebuild shards from one partition of ``states.union(blocks)``, in which states precede their blocks.

    A union of RDDs with the same partitioner merges corresponding partitions. ``zip`` would need three Python workers
    per task.
    """
    states = {}
    for shard_id, states_or_blocks in halves:
        if shard_id in states:
            yield shard_id, _Shard(states_or_blocks, states.pop(shard_id), {})
        else:
            states[shard_id] = states_or_blocks


def _merge_errors(parts: list[dict[_RunKey, ErrorStats]]) -> dict[_RunKey, ErrorStats]:
    merged: dict[_RunKey, ErrorStats] = {}
    for key, errors in (item for part in parts for item in part.items()):
        error_sum, weight_sum, max_error = merged.get(key, (0.0, 0.0, 0.0))
        merged[key] = ErrorStats(
            error_sum + errors.weighted,
            weight_sum + errors.weight,
            max(max_error, errors.worst),
        )
    return merged


class _LocalExamples:
    """Training examples for a single run, held in memory by the task that fits it."""

    def __init__(self, block: ExampleBlock):
        self._block = block
        self._state: np.ndarray | None = None
        self._predicted = np.empty(len(block.label))

    def grow(
        self, rounds: dict[_RunKey, _BoostingRound], growers: dict[_RunKey, TreeGrower]
    ) -> dict[_RunKey, ErrorStats | None]:
        ((key, round_),) = rounds.items()
        self._state = round_.begin(self._block, self._state, self._predicted)
        grow_by_columns(
            growers[key],
            self._block,
            round_.statistics(self._block, self._state),
            self._predicted,
        )
        return {
            key: round_.booster.errors(
                round_.fold, self._block, self._state, self._predicted
            )
        }


def _boost_in_tasks(
    examples_df: DataFrame, runs: list[_BoostingRun]
) -> dict[_RunKey, Ensemble]:
    """Fit each run in its own task on a copy of its fold's examples, scheduling the most expensive runs first."""
    runs = sorted(runs, key=lambda run: -run.booster.n_estimators * run.booster.depth)

    def fit_run(table: pa.Table) -> pa.Table:
        run = replace(runs[table["task"][0].as_py()], members=[])
        _run_boosting(
            [run],
            _LocalExamples(
                ExampleBlock.from_arrow(table.sort_by("key"), run.fold.layout)
            ),
        )
        return ensembles_to_arrow({run.key: run.ensemble()})

    replicated_df = copy_to_tasks(examples_df, [run.fold.number for run in runs])
    ensembles_df = group_by_task(replicated_df, len(runs)).applyInArrow(
        fit_run, ENSEMBLE_SCHEMA
    )
    return ensembles_from_arrow(ensembles_df.toArrow())
