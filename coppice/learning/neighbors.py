"""Nearest neighbours by Euclidean distance over unscaled numeric and one-hot encoded categorical features.

To avoid a cross join, the labelled rows are partitioned into spatial cells. A query searches its own cell first,
and searches others only if its radius crosses a cell boundary. The top-level partitioning has a bounded size;
cells that are still too large are subdivided by second-level partitionings that stay on the executors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.randomness import uniform
from coppice.learning.arrays import map_folds
from coppice.learning.cells import (
    QUERY_BATCH_SIZE,
    CellTree,
    Points,
    find_nearest_within_radius,
)
from coppice.learning.design import Design, FittedModels
from coppice.learning.encoding import FeatureSpec
from coppice.learning.trees.draws import splitmix64
from coppice.operators.ordered import top_per_group
from coppice.operators.skew import bounded_cogroup, group_by_task, prepare_for_skew_join
from coppice.runtime import (
    ExecutionLimits,
    materialize,
    ship_package,
    get_shuffle_partitions,
)

# The top-level partitioning is built from a sample of at most about MAX_CELLS * _SAMPLES_PER_CELL rows.
MAX_CELLS = 1 << 14
_SAMPLES_PER_CELL = 64
_MIN_CELL_ROWS = 4096
# Task ids of a subdivided cell start at a multiple of this prime, which spreads them across partitions.
_CELL_TASK_STRIDE = 16_777_259

_POINT = ["fold", "levels", "numbers"]
_POINT_SCHEMA = "fold int, levels array<int>, numbers array<double>"
_NEIGHBOR_FIELDS = {
    "squared_distance": pa.float64(),
    "row_id": pa.int64(),
    "label": pa.float64(),
}
_NEIGHBORS_COLUMN_DDL = (
    "neighbors array<struct<squared_distance: double, row_id: long, label: double>>"
)


@dataclass(frozen=True, kw_only=True)
class NearestNeighbors:
    """Predict the mean label of the ``n_neighbors`` nearest training rows, breaking ties by lowest ``row_id``."""

    n_neighbors: int = 3

    @staticmethod
    def fit_all(
        design: Design, learners: Sequence[NearestNeighbors]
    ) -> FittedNeighbors:
        k_values = [learner.n_neighbors for learner in learners]
        return FittedNeighbors(NeighborIndex.build(design, max(k_values)), k_values)


@dataclass(frozen=True)
class FittedNeighbors(FittedModels):
    index: NeighborIndex
    sizes: Sequence[int]

    def scorer(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        neighbors_df = self.index.find(rows)
        scores = F.array(*[mean_label(F.slice("neighbors", 1, k)) for k in self.sizes])
        return (
            lambda df: self.index.attach(df, neighbors_df)
            .withColumn("scores", scores)
            .drop("neighbors")
        )


def mean_label(neighbors: Column) -> Column:
    label_sum = F.aggregate(
        neighbors, F.lit(0.0), lambda acc, neighbor: acc + neighbor["label"]
    )
    return F.try_divide(label_sum, F.size(neighbors))


class NeighborIndex:
    """A spatial index over ``known`` (point columns, ``row_id`` and ``label``) for ``k``-nearest-neighbour search."""

    def __init__(self, known: DataFrame, feature_spec: FeatureSpec, k: int):
        ship_package(known.sparkSession)
        self.known = known
        self.inputs = feature_spec
        self.k = k
        partitionings = _build_fold_partitionings(known)
        self._n_tasks = sum(
            int(partitioning.n_tasks.sum()) for partitioning in partitionings.values()
        )
        self._n_known = known.count()
        has_oversized_cells = any(
            partitioning.n_tasks.max() > 1 for partitioning in partitionings.values()
        )
        self._maps = known.sparkSession.sparkContext.broadcast(
            {fold: p.undivided() for fold, p in partitionings.items()}
        )
        self._finer_maps = (
            materialize(self._divide_cells()) if has_oversized_cells else None
        )

    @classmethod
    def build(cls, design: Design, k: int) -> NeighborIndex:
        """Index a design's training rows. Among duplicate points, only the ``k`` lowest ids can be neighbours."""
        id_and_label = F.col("row_id").cast("long"), F.col("label").cast("double")
        train_df = (
            design.side("train")
            .select(*_point(design.inputs), *id_and_label)
            .withColumn("_hash", _hash())
        )
        top_k_df = top_per_group(
            train_df, ["_hash", *_keys(design.inputs)], ["row_id"], k
        ).drop("_hash", "place")
        return cls(materialize(top_k_df), design.inputs, k)

    def search(self, rows: DataFrame, slack: float = 0.0) -> DataFrame:
        """Add ``neighbors`` to encoded rows: ``squared_distance``, ``row_id`` and ``label``, nearest first.

        A positive ``slack`` makes the search approximate: each neighbour may be up to ``1 + slack`` times as far
        as the true neighbour of the same rank, which prunes cells near the edge of the radius (Arya et al. 1998).
        """
        return self.attach(rows, self.find(rows, slack))

    def attach(self, rows: DataFrame, neighbors_df: DataFrame) -> DataFrame:
        point_cols = _point(self.inputs)
        join_keys = {
            "_hash": _hash(*point_cols[1:]),
            "_point": F.struct(*_keys(self.inputs, point_cols)),
        }
        return (
            rows.withColumns(join_keys)
            .join(prepare_for_skew_join(neighbors_df), list(join_keys), "left")
            .drop(*join_keys)
        )

    def find(self, rows: DataFrame, slack: float = 0.0) -> DataFrame:
        """Return the neighbours of each distinct point in ``rows``."""
        points = materialize(
            rows.select(*_keys(self.inputs, _point(self.inputs))).distinct()
        )
        points = (
            points
            if self.inputs.numbers
            else points.withColumn("numbers", self.inputs.coordinates())
        )
        shrink = (1 + slack) ** -2
        n_rows = max(
            (n for _, n in points.groupBy("fold").count().collect()), default=0
        )
        indexed_df = self._route(self.known, _FoldPartitioning.place, self._n_known)

        def search_cells(queries: DataFrame, least: int = 0) -> DataFrame:
            search_fn = partial(_with_neighbors, k=self.k, shrink=shrink, least=least)
            schema = f"{_POINT_SCHEMA}, {_NEIGHBORS_COLUMN_DDL}, visited long"
            return bounded_cogroup(
                queries, indexed_df, search_fn, schema, self._n_tasks, n_rows
            )

        local_df = materialize(
            search_cells(
                self._route(
                    points.withColumn("radius", F.lit(math.inf)),
                    _FoldPartitioning.home,
                    n_rows,
                )
            )
        )
        radius = F.coalesce(
            F.get("neighbors", self.k - 1)["squared_distance"], F.lit(math.inf)
        ).alias("radius")
        bounded_queries = local_df.select(*_POINT, radius, "visited")
        routed_queries = self._route(
            bounded_queries, partial(_FoldPartitioning.reach, shrink=shrink), n_rows
        )
        candidates_df = local_df.union(
            search_cells(routed_queries.filter("task != visited"), least=1)
        )
        nearest = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, self.k
        )
        by_point = candidates_df.groupBy(
            _hash().alias("_hash"), F.struct(*_keys(self.inputs)).alias("_point")
        )
        return by_point.agg(nearest.alias("neighbors"))

    def _divide_cells(self) -> DataFrame:
        """Build each cell's second-level partitioning in that cell's task, from a sample of its rows."""
        task_rows = ExecutionLimits.of(self.known.sparkSession).task_rows
        fraction = min(1.0, 4 * _SAMPLES_PER_CELL / task_rows)
        sample = self._send(
            self.known.filter(uniform("finer cells", 0, "fold", "row_id") < fraction),
            _FoldPartitioning.place,
        )

        def subdivide_cell(cell_sample: pa.Table) -> pa.Table:
            task = cell_sample["task"][0].as_py()
            points = Points.from_arrow(cell_sample.sort_by("row_id"))
            partitioning = _FoldPartitioning.of(
                points, fraction * task_rows, task * _CELL_TASK_STRIDE
            )
            return pa.table({"task": [task], "map": [pickle.dumps(partitioning)]})

        return group_by_task(sample, self._n_tasks).applyInArrow(
            subdivide_cell, "task long, map binary"
        )

    def _route(self, points: DataFrame, route_fn: Callable, n_points: int) -> DataFrame:
        """Assign points to tasks with :meth:`_send`, then apply the second-level partitionings, if any."""
        routed_df = self._send(points, route_fn)
        if self._finer_maps is None:
            return routed_df
        columns = points.columns

        def route_to_subcells(table: pa.Table, partitionings: pa.Table) -> pa.Table:
            row_indices = np.arange(len(table))
            tasks = table["task"].to_numpy() * _CELL_TASK_STRIDE
            if partitionings:
                row_indices, tasks = route_fn(
                    pickle.loads(partitionings["map"][0].as_py()), table
                )
            return (
                table.select(columns).take(row_indices).append_column("task", [tasks])
            )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in routed_df.dtypes)
        return materialize(
            bounded_cogroup(
                routed_df,
                self._finer_maps,
                route_to_subcells,
                schema,
                self._n_tasks,
                n_points,
            )
        )

    def _send(self, points: DataFrame, route_fn: Callable) -> DataFrame:
        """Return one row per (point, ``task``) pair produced by ``route_fn(partitioning, points)``."""
        partitionings_bc = self._maps

        def assign_tasks(fold: int, table: pa.Table) -> Iterator[pa.Table]:
            if fold in partitionings_bc.value:
                row_indices, tasks = route_fn(partitionings_bc.value[fold], table)
                yield table.take(row_indices).append_column("task", [tasks])

        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in points.dtypes)
        return map_folds(
            points, assign_tasks, f"{input_schema}, task long", QUERY_BATCH_SIZE
        )


class _FoldPartitioning(NamedTuple):
    """Spatial partitioning of one fold. A cell too large for one task is split over ``n_tasks`` consecutive tasks."""

    cells: CellTree
    first_task: np.ndarray
    n_tasks: np.ndarray

    @classmethod
    def of(
        cls, sample: Points, samples_per_task: float, first_task: int
    ) -> _FoldPartitioning:
        cells = CellTree.grow(sample, _SAMPLES_PER_CELL, is_sample=True)
        n_tasks = np.where(
            cells.left == 0, np.ceil(cells.sizes / samples_per_task), 0
        ).astype(int)
        return cls(cells, first_task + np.cumsum(n_tasks) - n_tasks, n_tasks)

    def undivided(self) -> _FoldPartitioning:
        """Return a copy in which each cell uses only its first task."""
        return self._replace(n_tasks=self.n_tasks.clip(max=1))

    def place(self, known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Assign each labelled row to one of its cell's tasks by hashing its ``row_id``."""
        cell_ids = self.cells.homes(Points.from_arrow(known))
        salts = (
            splitmix64(known["row_id"].to_numpy().view(np.uint64)).view(np.int64)
            % self.n_tasks[cell_ids]
        )
        return np.arange(len(known)), self.first_task[cell_ids] + salts

    def home(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Route each query to the first task of its cell. One task is enough to bound the search radius."""
        return (
            np.arange(len(queries)),
            self.first_task[self.cells.homes(Points.from_arrow(queries))],
        )

    def reach(self, queries: pa.Table, shrink: float) -> tuple[np.ndarray, np.ndarray]:
        """Route each query to all tasks of its own cell and of every other cell within its radius."""
        points = Points.from_arrow(queries)
        query_cells = self.cells.homes(points)
        rows, cells = self.cells.within(points, queries["radius"].to_numpy() * shrink)
        is_other_cell = cells != query_cells[rows]
        rows = np.concatenate([np.arange(len(query_cells)), rows[is_other_cell]])
        cells = np.concatenate([query_cells, cells[is_other_cell]])
        n_copies = self.n_tasks[cells]
        task_offsets = np.arange(n_copies.sum()) - np.repeat(
            np.cumsum(n_copies) - n_copies, n_copies
        )
        return (
            rows.repeat(n_copies),
            self.first_task[cells].repeat(n_copies) + task_offsets,
        )


def _point(feature_spec: FeatureSpec) -> list[Column]:
    levels = (
        F.slice("codes", 1, len(feature_spec.text))
        if feature_spec.numbers
        else F.col("codes")
    )
    return [
        F.col("fold"),
        levels.alias("levels"),
        feature_spec.coordinates().alias("numbers"),
    ]


def _keys(feature_spec: FeatureSpec, point_cols: list = _POINT) -> list:
    """Return a point's key columns. Omits empty ``numbers``, as Spark normalises double arrays in every comparison."""
    return point_cols if feature_spec.numbers else point_cols[:-1]


def _hash(levels: Column | str = "levels", numbers: Column | str = "numbers") -> Column:
    """Hash a point for use as a leading sort key, which avoids most of the slow array comparisons."""
    return F.xxhash64(F.col("fold").cast("int"), levels, numbers)


def _build_fold_partitionings(known: DataFrame) -> dict[int, _FoldPartitioning]:
    """Partition each fold's feature space into cells of similar size. Sampling affects only load balancing."""
    spark = known.sparkSession
    fold_stats = (
        known.groupBy("fold")
        .agg(F.count("*").alias("size"), F.min("row_id").alias("first_row"))
        .collect()
    )
    task_rows = ExecutionLimits.of(spark).task_rows
    n_rows = sum(stats.size for stats in fold_stats)
    rows_per_cell = min(
        max(2 * n_rows / get_shuffle_partitions(spark), _MIN_CELL_ROWS), task_rows / 4
    )
    fraction = min(1.0, _SAMPLES_PER_CELL / max(rows_per_cell, n_rows / MAX_CELLS))
    is_first_row = F.col("row_id").isin([stats.first_row for stats in fold_stats])
    sample = (
        known.filter(is_first_row | (uniform("cells", 0, "fold", "row_id") < fraction))
        .toArrow()
        .sort_by("row_id")
    )
    partitionings, next_task = {}, 0
    for fold, _, _ in sorted(fold_stats):
        points = Points.from_arrow(sample.filter(pc.equal(sample["fold"], fold)))
        partitionings[fold] = _FoldPartitioning.of(
            points, fraction * task_rows, next_task
        )
        next_task += partitionings[fold].n_tasks.sum()
    return partitionings


def _with_neighbors(
    queries: pa.Table, known: pa.Table, k: int, shrink: float, least: int
) -> pa.Table:
    """Add the ``k`` nearest in-radius neighbours and the ``visited`` task. Drop queries with fewer than ``least``."""
    counts = np.zeros(len(queries), int)
    neighbors = pa.array([], pa.struct(_NEIGHBOR_FIELDS))
    if known:
        known, radius = known.sort_by("row_id"), queries["radius"].to_numpy()
        distances, indices = find_nearest_within_radius(
            Points.from_arrow(queries), Points.from_arrow(known), k, radius, shrink
        )
        is_match = (distances < np.inf) & (distances <= radius[:, None])
        ids_and_labels = [
            known[name].to_numpy()[indices[is_match]] for name in ("row_id", "label")
        ]
        counts = is_match.sum(axis=1)
        neighbors = pa.StructArray.from_arrays(
            [distances[is_match], *ids_and_labels], list(_NEIGHBOR_FIELDS)
        )
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    result = queries.select(_POINT).append_column(
        "neighbors", pa.ListArray.from_arrays(offsets, neighbors)
    )
    return result.append_column("visited", queries["task"]).filter(counts >= least)
