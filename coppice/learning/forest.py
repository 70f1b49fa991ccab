"""Decision trees and random forests (Breiman 2001), trained as in PLANET (Panda et al. 2009).

The top levels of a tree (the *trunk*) are grown in distributed passes until the examples at each open node fit in
one task. The examples are then shuffled by node, and each task grows one subtree (a *branch*). Trees in a *bundle*
share a trunk and therefore one copy of the examples. For many trees on a small table, the trunk is only the root.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.learning.arrays import PackedRows, deserialize
from coppice.learning.branches import (
    BRANCH_SCHEMA,
    TreeBundle,
    FittedForests,
    Trunks,
    ForestView,
)
from coppice.learning.design import Design, Fold
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.draws import derive_seed
from coppice.learning.trees.growth import (
    FULL_DEPTH,
    TreeGrower,
    validate_max_depth,
    grow_in_block,
)
from coppice.learning.trees.passes import GrowthJob, grow_across_partitions
from coppice.learning.trees.splitting import SplitRule
from coppice.learning.trees.structure import TRAVERSAL_BATCH_SIZE, Trees
from coppice.operators.skew import group_by_task
from coppice.runtime import (
    ExecutionLimits,
    materialize,
    get_shuffle_partitions,
    store_batch,
    batch_by_size,
)

# Minimum parallelism. With fewer trees, each is split into at least this many branches regardless of table size.
MIN_TASKS = 4

# On large tables, trees up to this depth are grown entirely in shared distributed passes, with no shuffle to branches.
TRUNK_ONLY_DEPTH = 10

# Maximum trees * examples per bundle. Bounds the number of nodes that one task grows or uses for scoring.
_WALKS_PER_BUNDLE = 1 << 22

# Each trunkless bundle gets a copy of its fold. A batch of bundles holds this many tasks' worth of rows per core.
_COPIES_PER_CORE = 2

# Tree values are quantized to this fraction of the label range, so that sums are exact in any order.
_VALUE_STEP = 2.0**-42

_TRUNK_BYTES_PER_BRANCH_TASK = 512

# Single trees with at most this many possible nodes are materialized, so scoring moves the trees instead of the rows.
_SMALL_TREE_NODES = 1 << 12

# (fold number, forest index, tree index)
_TreeKey = tuple[int, int, int]


@dataclass(frozen=True, kw_only=True)
class RandomForest:
    """A random forest that averages trees split by Gini impurity or squared error.

    Attributes:
        max_features: features sampled per split: ``sqrt`` or ``log2`` of the feature count, or None for all.
        max_samples: size of each bootstrap sample as a fraction of the rows; None for all.
        max_trunks: None to grow each tree independently from the root. If set, deep trees share this many
            trunks regardless of table size, and the examples are shuffled once per trunk (Gieseke and Igel 2018).
            Such trees use their own row and feature samples only below the trunk.
    """

    n_estimators: int = 100
    max_depth: int | None = None
    max_features: str | None = "sqrt"
    max_samples: float | None = None
    bootstrap: bool = True
    max_trunks: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.max_features not in ("sqrt", "log2", None):
            raise ValueError(
                f"max_features must be sqrt, log2 or None, not {self.max_features!r}"
            )
        validate_max_depth(self.depth)
        if self.n_estimators < 1 or not all(
            value is None or value > 0 for value in (self.max_trunks, self.max_samples)
        ):
            raise ValueError(
                f"n_estimators, max_trunks and max_samples must be positive in {self}"
            )

    @staticmethod
    def fit_all(design: Design, learners: Sequence[RandomForest]) -> FittedForests:
        return fit_forests(design, learners)

    @property
    def depth(self) -> int:
        return FULL_DEPTH if self.max_depth is None else self.max_depth

    @property
    def n_trunks(self) -> int:
        shares_trunks = self.max_trunks is not None and self.depth > TRUNK_ONLY_DEPTH
        return (
            min(self.n_estimators, self.max_trunks)
            if shares_trunks
            else self.n_estimators
        )

    def rule(self, fold: Fold) -> SplitRule:
        rule = fold.impurity_rule(self.depth)
        if self.max_features is None:
            return rule
        features_per_split = {"sqrt": math.sqrt, "log2": math.log2}[self.max_features](
            fold.layout.n_inputs
        )
        return replace(rule, drawn_inputs=max(1, int(features_per_split)))

    def member_seed(self, member: int) -> int:
        return derive_seed(self.seed, member)

    def rate(self, fold: Fold) -> float:
        return max(self.max_samples or 1.0, 1 / fold.n_rows)

    def draws(
        self, fold: Fold, member: int, block: ExampleBlock, attempt: int = 0
    ) -> np.ndarray:
        """Return the number of times each example occurs in one tree's training sample."""
        return (
            block.bootstrap(self.member_seed(member), self.rate(fold), attempt)
            if self.bootstrap
            else block.n
        )


@dataclass(frozen=True, kw_only=True)
class DecisionTree(RandomForest):
    """A single decision tree trained on all rows and features (Breiman et al. 1984)."""

    n_estimators: int = 1
    max_features: str | None = None
    bootstrap: bool = False


def fit_forests(design: Design, learners: Sequence[RandomForest]) -> FittedForests:
    """Fit forests on all folds. Learners that differ only in tree count or depth are views of one shared forest."""
    examples, folds = design.examples(
        merge_labels=not any(learner.bootstrap for learner in learners)
    )
    n_cores = design.spark.sparkContext.defaultParallelism
    task_rows = ExecutionLimits.of(design.spark).task_rows
    max_fold_size = max((fold.n_examples for fold in folds), default=1)
    is_large = max_fold_size > task_rows

    def get_base_config(learner: RandomForest) -> RandomForest:
        fit_separately = learner.depth <= TRUNK_ONLY_DEPTH and (
            is_large or learner.max_trunks is not None
        )
        return replace(learner, n_estimators=1, max_depth=1 if fit_separately else None)

    configs = list(dict.fromkeys(map(get_base_config, learners)))
    views = [
        ForestView(
            configs.index(get_base_config(learner)),
            0,
            learner.n_estimators,
            learner.depth,
        )
        for learner in learners
    ]
    forests = [
        replace(
            forest,
            n_estimators=max(
                view.end_member for view in views if view.forest == forest_id
            ),
            max_depth=max(view.depth for view in views if view.forest == forest_id),
        )
        for forest_id, forest in enumerate(configs)
    ]
    shares_trunks = bool(folds) and any(
        forest.n_trunks < forest.n_estimators for forest in forests
    )
    if (
        is_large
        or shares_trunks
        or 0 < len(folds) * sum(forest.n_estimators for forest in forests) < MIN_TASKS
    ):
        examples = examples.repartition(
            get_shuffle_partitions(design.spark), "key"
        ).sortWithinPartitions("key", "fold")
        bundles, retry_counts = _grow_trunks(examples, forests, folds, is_large)
    else:
        bundles = _plan_trunkless_bundles(forests, folds, n_cores)
        retry_counts = {}
    trunks = Trunks(
        bundles, _COPIES_PER_CORE * n_cores * max(1, task_rows // max_fold_size)
    )
    grow_batch = _make_branch_grower(
        forests, {fold.number: fold for fold in folds}, trunks, retry_counts
    )
    value_step = _VALUE_STEP * max((fold.scale for fold in folds), default=1.0)
    if trunks.are_bare:
        examples = PackedRows.of(examples).frame
    max_nodes = len(folds) * sum(2.0 ** (forest.depth + 1) for forest in forests)
    is_stored = design.keep_fits or (
        all(forest.n_estimators == 1 for forest in forests)
        and 0 < max_nodes <= _SMALL_TREE_NODES
    )
    if trunks.are_bare and not is_stored:
        grow = partial(
            grow_batch,
            rows=(
                store_batch(examples)
                if len(bundles) > trunks.bare_at_once
                else examples
            ),
        )
        return FittedForests(
            trunks, grow(trunks), views, value_step, is_stored=False, grow=grow
        )
    branches = trunks.in_batches(examples, grow_batch)
    branches = materialize(branches) if is_stored else branches
    return FittedForests(trunks, branches, views, value_step, is_stored=is_stored)


def _plan_trunkless_bundles(
    forests: Sequence[RandomForest], folds: Sequence[Fold], n_cores: int
) -> list[TreeBundle]:
    """Group whole trees into bundles that are small enough to keep all cores busy."""
    n_trees = len(folds) * sum(forest.n_estimators for forest in forests)
    root, bundles = Trees.of_leaves(1), []
    for fold, (forest_id, forest) in itertools.product(folds, enumerate(forests)):
        max_bundle_size = max(
            1, min(math.ceil(n_trees / n_cores), _WALKS_PER_BUNDLE // fold.n_examples)
        )
        for members in np.array_split(
            np.arange(forest.n_estimators),
            math.ceil(forest.n_estimators / max_bundle_size),
        ):
            members = range(members[0], members[-1] + 1)
            bundles.append(
                TreeBundle(
                    fold.number,
                    forest_id,
                    members,
                    len(bundles),
                    root,
                    np.zeros(1, int),
                )
            )
    return bundles


def _grow_trunks(
    examples: DataFrame,
    forests: Sequence[RandomForest],
    folds: Sequence[Fold],
    is_large: bool,
) -> tuple[list[TreeBundle], dict[_TreeKey, int]]:
    """Grow the trunks in batches that fit the broadcast limit.

    Returns the bundles and the number of times each bundle's first tree was resampled after an empty sample.
    """
    limits = ExecutionLimits.of(examples.sparkSession)
    folds_by_id = {fold.number: fold for fold in folds}

    def is_trunk_only(forest: RandomForest) -> bool:
        return is_large and forest.depth <= TRUNK_ONLY_DEPTH

    def get_branch_size(forest: RandomForest, fold: Fold) -> int:
        if is_trunk_only(forest):
            return 0
        if forest.n_trunks == forest.n_estimators:
            return min(limits.task_rows, math.ceil(fold.n_examples / MIN_TASKS))
        # A trunk counts only its first tree's in-bag examples, but a shared branch also receives the out-of-bag ones.
        in_bag_fraction = -math.expm1(-forest.rate(fold)) if forest.bootstrap else 1
        return math.ceil(
            in_bag_fraction * min(limits.task_rows, fold.n_examples) / MIN_TASKS
        )

    def create_job(key: _TreeKey, attempt: int) -> GrowthJob:
        fold = folds_by_id[key[0]]
        forest = forests[key[1]]
        member = key[2]
        grower = TreeGrower(
            fold.layout,
            forest.rule(fold),
            [forest.member_seed(member)],
            1,
            get_branch_size(forest, fold),
        )
        return GrowthJob(
            fold, grower, partial(_trunk_statistics, forest, fold, member, attempt)
        )

    pending = [
        (fold_id, i, tree)
        for fold_id in folds_by_id
        for i, forest in enumerate(forests)
        for tree in range(forest.n_trunks)
    ]
    trunk_bytes = (
        _TRUNK_BYTES_PER_BRANCH_TASK
        * MIN_TASKS
        * max(fold.n_examples for fold in folds)
        // limits.task_rows
    )
    packed, jobs, retry_counts = PackedRows.of(examples), {}, Counter()
    packed.frame.persist()
    try:
        while pending:
            jobs |= {key: create_job(key, retry_counts[key]) for key in pending}
            for job_batch in batch_by_size(
                map(jobs.get, pending), lambda _: trunk_bytes, limits.broadcast_bytes
            ):
                grow_across_partitions(packed, job_batch)
            pending = [key for key in pending if not jobs[key].growth.has_examples]
            retry_counts.update(pending)
    finally:
        packed.frame.unpersist()

    bundles, n_tasks = [], 0
    for (fold_id, forest_id, first_member), (_, grower, _) in jobs.items():
        members = range(
            first_member, forests[forest_id].n_estimators, forests[forest_id].n_trunks
        )
        bundles.append(
            TreeBundle(fold_id, forest_id, members, n_tasks, grower.trees, grower.forks)
        )
        n_tasks += len(grower.forks)
    return bundles, retry_counts


def _trunk_statistics(
    forest: RandomForest, fold: Fold, member: int, attempt: int, block: ExampleBlock
) -> np.ndarray:
    sample_counts = forest.draws(fold, member, block, attempt)
    return np.array(
        [sample_counts * fold.centered(block.label), sample_counts, sample_counts > 0]
    )


def _make_branch_grower(
    forests: Sequence[RandomForest],
    folds: dict[int, Fold],
    trunks: Trunks,
    retry_counts: dict[_TreeKey, int],
) -> Callable[[Trunks, DataFrame], DataFrame]:
    """Return a function that grows the branches for a batch of ``trunks`` from the examples.

    Trunkless bundles all receive the same copy of their fold, so their examples must already be packed.
    """
    first_tasks = [bundle.first_task for bundle in trunks.bundles]
    is_packed = trunks.are_bare
    bundle_members = [(bundle.forest, bundle.members) for bundle in trunks.bundles]

    def get_sample_counts(
        fold_id: int, forest_id: int, member: int, block: ExampleBlock
    ) -> np.ndarray:
        return forests[forest_id].draws(
            folds[fold_id],
            member,
            block,
            retry_counts.get((fold_id, forest_id, member), 0),
        )

    def is_in_bag(table: pa.Table, bundle: TreeBundle) -> np.ndarray:
        block = ExampleBlock.from_arrow(table, folds[bundle.fold].layout)
        return (
            sum(
                get_sample_counts(bundle.fold, bundle.forest, member, block)
                for member in bundle.members
            )
            > 0
        )

    def grow_branch(table: pa.Table) -> pa.Table:
        task, fold_id, root_path = (
            table[name][0].as_py() for name in ("task", "fold", "root_path")
        )
        forest_id, all_members = bundle_members[
            bisect.bisect_right(first_tasks, task) - 1
        ]
        forest, fold = forests[forest_id], folds[fold_id]
        if is_packed:
            table = pa.concat_tables(
                deserialize(packed.as_py()) for packed in table["rows"]
            )
        block = ExampleBlock.from_arrow(
            table.sort_by("key"), fold.layout, is_whole=True
        )
        centered_labels = fold.centered(block.label)
        records = []
        for members in itertools.batched(
            all_members, max(1, TRAVERSAL_BATCH_SIZE // len(table))
        ):
            grower = TreeGrower(
                fold.layout,
                forest.rule(fold),
                [*map(forest.member_seed, members)],
                root_path,
            )
            sample_counts = [
                get_sample_counts(fold_id, forest_id, member, block)
                for member in members
            ]
            trees = grow_in_block(
                grower,
                block,
                [
                    np.array([counts * centered_labels, counts])
                    for counts in sample_counts
                ],
            )
            metadata = {
                "task": task,
                "forest": forest_id,
                "members": members,
                "root_path": root_path,
            }
            records.append(metadata | trees.to_record())
        return pa.Table.from_pylist(records)

    def grow_batch(batch: Trunks, rows: DataFrame) -> DataFrame:
        return group_by_task(batch.send(rows, is_in_bag), batch.n_tasks).applyInArrow(
            grow_branch, BRANCH_SCHEMA
        )

    return grow_batch
