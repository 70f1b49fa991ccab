"""Fitted random forests and distributed scoring.

Fully grown trees are as large as their training data. Only their top levels (trunks) are broadcast; the subtrees
below (branches) stay in a DataFrame, and a row is scored by shuffling it to the branches it reaches. A materialized
forest whose measured size fits within the broadcast limit is broadcast in full instead.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.learning.arrays import map_folds, matrix_to_list_array, to_matrix
from coppice.learning.design import FittedModels, copy_to_tasks
from coppice.learning.trees.structure import TREE_SCHEMA, TRAVERSAL_BATCH_SIZE, Trees
from coppice.operators.skew import bounded_cogroup, prepare_for_skew_join
from coppice.runtime import (
    ExecutionLimits,
    materialize,
    ship_package,
    store_batch,
    batch_by_size,
)

BRANCH_SCHEMA = (
    f"task long, forest long, members array<long>, root_path long, {TREE_SCHEMA}"
)
_SUM_SCHEMA = "fold int, codes array<int>, forest long, sums array<double>"
_NO_FORKS = np.empty(0, int)

# Rows are replicated once per trunk, so this limits how many copies are on disk at a time.
_TRUNK_BATCH_SIZE = 10


class ForestView(NamedTuple):
    """Defines one score: the mean value or leaf path over a range of a forest's trees, truncated at ``depth``."""

    forest: int
    first_member: int
    end_member: int
    depth: int
    of_paths: bool = False


class TreeBundle(NamedTuple):
    """Trees of one forest and fold that share a trunk. Task ``first_task + i`` holds the subtrees at ``forks[i]``."""

    fold: int
    forest: int
    members: range
    first_task: int
    trunk: Trees
    forks: np.ndarray

    def route(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that continue below the trunk, and each one's index into ``forks``."""
        leaves = self.trunk.leaves(codes)[0]
        routed_rows = np.flatnonzero(np.isin(leaves, self.forks))
        return routed_rows, np.searchsorted(self.forks, leaves[routed_rows])


@dataclass(frozen=True)
class Trunks:
    """The tree bundles of all forests and folds, in task order.

    If the trunks have no splits, rows are replicated to ``bare_at_once`` bundles at a time, or to all of them at
    once if it is unset.
    """

    bundles: Sequence[TreeBundle]
    bare_at_once: int | None = None

    @property
    def first_task(self) -> int:
        return self.bundles[0].first_task if self.bundles else 0

    @property
    def n_tasks(self) -> int:
        return sum(len(bundle.forks) for bundle in self.bundles)

    @property
    def are_bare(self) -> bool:
        """Whether the trunks have no splits, so that every tree is a single branch starting at the root."""
        return all(0 in bundle.forks for bundle in self.bundles)

    def in_batches(
        self,
        rows: DataFrame,
        func: Callable[[Trunks, DataFrame], DataFrame],
        is_stored: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each batch of trunks and the rows of their folds, and union the results.

        If there are several batches, their results are materialized one at a time.
        """
        batch_size = (
            (self.bare_at_once or len(self.bundles))
            if self.are_bare
            else _TRUNK_BATCH_SIZE
        )
        batches = list(
            batch_by_size(
                self.bundles, lambda bundle: len(bundle.forks) > 0, batch_size
            )
        )
        if len(batches) <= 1:
            return func(self, rows)
        rows = rows if is_stored else store_batch(rows)
        results = (
            func(
                Trunks(batch), rows.filter(F.col("fold").isin({b.fold for b in batch}))
            )
            for batch in batches
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(store_batch, results),
        )

    def send(
        self,
        rows: DataFrame,
        row_filter: Callable[[pa.Table, TreeBundle], np.ndarray] | None = None,
    ) -> DataFrame:
        """Replicate each row once per branch it reaches, adding that branch's ``task`` and ``root_path``."""
        if self.are_bare:
            replicated_df = copy_to_tasks(
                rows, [bundle.fold for bundle in self.bundles]
            )
            task = F.col("task").cast("long") + self.first_task
            return replicated_df.withColumns(
                {"task": task, "root_path": F.lit(1).cast("long")}
            )

        def assign_tasks(
            table: pa.Table, bundles: Sequence[TreeBundle]
        ) -> Iterator[pa.Table]:
            for bundle in bundles:
                if len(bundle.forks) and (
                    selected := (
                        table.filter(row_filter(table, bundle)) if row_filter else table
                    )
                ):
                    routed_rows, fork_ids = bundle.route(to_matrix(selected["codes"]))
                    task = bundle.first_task + fork_ids
                    root_path = bundle.trunk.paths()[bundle.forks[fork_ids]]
                    yield selected.take(routed_rows).append_column(
                        "task", [task]
                    ).append_column("root_path", [root_path])

        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
        return self.map(
            rows, assign_tasks, f"{input_schema}, task long, root_path long"
        )

    def map(self, rows: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each fold's rows and bundles, scanning ``rows`` once per size-limited broadcast."""
        spark = rows.sparkSession
        ship_package(spark)

        def scan(batch: list[TreeBundle]) -> DataFrame:
            broadcast = spark.sparkContext.broadcast(batch)
            return map_folds(
                rows,
                lambda fold, table: func(
                    table, [b for b in broadcast.value if b.fold == fold]
                ),
                schema,
            )

        batches = batch_by_size(
            self.bundles,
            lambda bundle: bundle.trunk.nbytes,
            ExecutionLimits.of(spark).broadcast_bytes,
        )
        return reduce(DataFrame.unionByName, map(scan, batches))


@dataclass(frozen=True)
class FittedForests(FittedModels):
    """Fitted forests with one view per learner. Tree values are rounded to multiples of ``value_step`` for summing.

    If ``is_stored`` is false, ``branches`` is lazy and reading it trains the trees. ``grow`` then builds the branches
    for one batch of trunks, so that each batch is scored and released before the next one is trained.
    """

    trunks: Trunks
    branches: DataFrame
    views: Sequence[ForestView]
    value_step: float
    is_stored: bool = True
    grow: Callable[[Trunks], DataFrame] | None = None

    def with_views(self, views: Sequence[ForestView]) -> FittedForests:
        return replace(self, views=views)

    def scorer(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        view_scorer = _ViewScorer(self.views, self.value_step)
        if (
            self.is_stored
            and self._bytes() <= ExecutionLimits.of(rows.sparkSession).broadcast_bytes
        ):
            return self._broadcast_scorer(view_scorer)
        return self._shuffle_scorer(view_scorer, rows)

    def _bytes(self) -> int:
        size = F.sum(
            4 * F.size("nodes").cast("long")
            + 8 * F.size("node_values").cast("long")
            + F.size("level_masks")
        )
        return (self.branches.agg(size).first()[0] or 0) + sum(
            bundle.trunk.nbytes for bundle in self.trunks.bundles
        )

    def _broadcast_scorer(
        self, view_scorer: _ViewScorer
    ) -> Callable[[DataFrame], DataFrame]:
        spark = self.branches.sparkSession
        ship_package(spark)
        broadcast = spark.sparkContext.broadcast(
            (self.trunks.bundles, self.branches.toArrow().sort_by("task"))
        )

        def score_batch(fold: pa.Array, codes: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                view_scorer.read_forests(
                    fold.to_numpy(), to_matrix(codes), *broadcast.value
                )
            )

        # The UDF is deterministic. Marking it otherwise only stops Spark from re-evaluating it in pushed-down filters.
        scores = F.arrow_udf(score_batch, "array<double>").asNondeterministic()(
            "fold", "codes"
        )
        return lambda df: df.withColumn("scores", scores)

    def _shuffle_scorer(
        self, view_scorer: _ViewScorer, rows: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a scorer that scores each distinct input once and joins the scores back to the rows."""
        points = materialize(rows.select("fold", "codes").distinct())
        max_fold_rows = (
            points.groupBy("fold").count().agg(F.max("count")).first()[0] or 0
        )
        sum_cols = [f"sum_{i}" for i in range(len(self.views))]

        def sum_by_point(sums: DataFrame, trunks: Trunks = self.trunks) -> DataFrame:
            forest_ids = {bundle.forest for bundle in trunks.bundles} & {
                view.forest for view in self.views
            }
            agg_exprs = [
                f"sum(if(forest = {view.forest}, sums[{view_scorer.views_of(view.forest).index(view)}], 0d)) AS {name}"
                for view, name in zip(self.views, sum_cols)
                if view.forest in forest_ids or not forest_ids
            ]
            return sums.groupBy("fold", "codes").agg(*map(F.expr, agg_exprs))

        def score_branches(trunks: Trunks, batch_df: DataFrame) -> DataFrame:
            routed_df = trunks.send(batch_df)
            first_task = trunks.first_task
            n_tasks = trunks.n_tasks
            in_batch = F.col("task").between(first_task, first_task + n_tasks - 1)
            branches = (
                self.grow(trunks) if self.grow else self.branches.filter(in_batch)
            )
            sums = bounded_cogroup(
                routed_df,
                branches,
                view_scorer.read_branches,
                _SUM_SCHEMA,
                n_tasks,
                max_fold_rows,
            )
            return sum_by_point(sums, trunks)

        sums = self.trunks.in_batches(points, score_branches, is_stored=True)
        if not self.trunks.are_bare:
            sums = sums.unionByName(
                sum_by_point(
                    self.trunks.map(points, view_scorer.read_trunks, _SUM_SCHEMA)
                )
            )
        means = [
            F.sum(name) / (view.end_member - view.first_member)
            for view, name in zip(self.views, sum_cols)
        ]
        scores_df = sums.groupBy("fold", "codes").agg(F.array(*means).alias("scores"))
        # Using a hash as the first join key avoids most array comparisons during the sort, which are slow.
        key_hash = F.xxhash64(F.col("fold").cast("int"), "codes")
        join_keys = ["_hash", "fold", "codes"]
        scores_df = prepare_for_skew_join(scores_df.withColumn("_hash", key_hash))
        return (
            lambda df: df.withColumn("_hash", key_hash)
            .join(scores_df, join_keys)
            .select(*df.columns, "scores")
        )


@dataclass(frozen=True)
class _ViewScorer:
    """Computes the partial sums that trunks and branches contribute to each view.

    For each row and tree, the value comes from the trunk or branch that holds the row's node at the view's depth.
    """

    views: Sequence[ForestView]
    value_step: float

    def views_of(self, forest: int) -> list[ForestView]:
        return [view for view in self.views if view.forest == forest]

    def read_trunks(
        self, points: pa.Table, bundles: Sequence[TreeBundle]
    ) -> Iterator[pa.Table]:
        codes = to_matrix(points["codes"])
        for forest, group in itertools.groupby(bundles, lambda bundle: bundle.forest):
            sums = sum(
                self._read(
                    codes, forest, bundle.trunk, [bundle.members], 1, bundle.forks
                )
                for bundle in group
            )
            yield _build_sum_table(points, forest, sums)

    def read_branches(self, points: pa.Table, branches: pa.Table) -> pa.Table:
        return _build_sum_table(
            points,
            branches["forest"][0].as_py(),
            self._read_task(to_matrix(points["codes"]), branches),
        )

    def read_forests(
        self,
        folds: np.ndarray,
        codes: np.ndarray,
        bundles: Sequence[TreeBundle],
        branches: pa.Table,
    ) -> np.ndarray:
        """Return each row's score for every view, given all trunks and all branches sorted by task."""
        sums = np.zeros((len(self.views), len(codes)))
        tasks = branches["task"].to_numpy()
        for bundle in bundles:
            rows = np.flatnonzero(folds == bundle.fold)
            bundle_sums = self._read(
                codes[rows],
                bundle.forest,
                bundle.trunk,
                [bundle.members],
                1,
                bundle.forks,
            )
            routed_rows, fork_ids = bundle.route(codes[rows])
            for fork_id in np.unique(fork_ids):
                start, end = np.searchsorted(
                    tasks, bundle.first_task + fork_id + np.arange(2)
                )
                branch_rows = routed_rows[fork_ids == fork_id]
                bundle_sums[:, branch_rows] += self._read_task(
                    codes[rows[branch_rows]], branches[start:end]
                )
            sums[
                np.ix_([view.forest == bundle.forest for view in self.views], rows)
            ] += bundle_sums
        return sums.T / [view.end_member - view.first_member for view in self.views]

    def _read_task(self, codes: np.ndarray, branches: pa.Table) -> np.ndarray:
        sums = 0
        for i, metadata in enumerate(
            branches.select(["forest", "members", "root_path"]).to_pylist()
        ):
            trees = Trees.from_arrow(branches, i)
            roots = [[member] for member in metadata["members"]]
            sums += self._read(
                codes,
                metadata["forest"],
                trees,
                roots,
                metadata["root_path"],
                _NO_FORKS,
            )
        return sums

    def _read(
        self,
        codes: np.ndarray,
        forest: int,
        trees: Trees,
        roots: list[Sequence[int]],
        root_path: int,
        forks: np.ndarray,
    ) -> np.ndarray:
        """Return the contribution of ``trees`` to each view of ``forest``, for every row.

        ``roots`` lists, for each root of ``trees``, the forest members that share it. All roots are at ``root_path``.
        """
        views = self.views_of(forest)
        paths = trees.paths(len(roots), root_path)
        rounded = np.rint(trees.values / self.value_step) * self.value_step
        node_values = {
            (depth, of_paths): _truncate_node_values(
                trees,
                len(roots),
                paths if of_paths else rounded,
                paths >> depth > 1,
                forks,
            )
            for depth, of_paths in {(view.depth, view.of_paths) for view in views}
        }
        weights = [
            [
                bisect_left(ids, v.end_member) - bisect_left(ids, v.first_member)
                for ids in roots
            ]
            for v in views
        ]
        sums = np.zeros((len(views), len(codes)))
        batch_size = max(1, TRAVERSAL_BATCH_SIZE // len(roots))
        for start in range(0, len(codes), batch_size):
            leaves = trees.leaves(codes[start : start + batch_size], range(len(roots)))
            leaf_values = {
                key: values.take(leaves) for key, values in node_values.items()
            }
            for i, view in enumerate(views):
                sums[i, start : start + batch_size] = np.einsum(
                    "r,rc->c", weights[i], leaf_values[view.depth, view.of_paths]
                )
        return sums


def _truncate_node_values(
    trees: Trees,
    n_roots: int,
    values: np.ndarray,
    is_pruned: np.ndarray,
    forks: np.ndarray,
) -> np.ndarray:
    """Give each pruned node its deepest unpruned ancestor's value; use 0 where another trunk or branch supplies it."""
    truncated = np.where(is_pruned, 0.0, values)
    if is_pruned.any():
        for parents, *children in trees.generations(n_roots):
            for child in children:
                truncated[child] = np.where(
                    is_pruned[child], truncated[parents], truncated[child]
                )
    truncated[forks[~is_pruned[forks]]] = 0
    return truncated


def _build_sum_table(points: pa.Table, forest: int, sums: np.ndarray) -> pa.Table:
    columns = {
        "fold": points["fold"],
        "codes": points["codes"],
        "forest": np.full(len(points), forest),
    }
    return pa.table({**columns, "sums": matrix_to_list_array(sums.T)})
