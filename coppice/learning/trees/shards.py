"""Distributed training of shallow trees from per-shard histograms, with one reduce per tree level.

Boosting makes hundreds of passes over the data, so per-pass overhead must be minimal. Shards are therefore stored as
NumPy blocks in a cached RDD, which avoids query planning and data conversion on each pass, and histograms are computed
only for the lighter child of each split. A shard's rows and their order depend only on the examples, and shards are
merged in a fixed order, so floating-point sums are reproducible across runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Hashable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import replace
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coppice.learning.arrays import deserialize, serialize
from coppice.learning.design import Fold
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.growth import TreeGrower, Sample, SiblingSubtraction
from coppice.learning.trees.histograms import WEIGHT, Histogram, histogram
from coppice.learning.trees.splitting import Splits
from coppice.runtime import ExecutionLimits, batch_by_size

MIN_SHARDS = 4
# Maximum number of partial results merged in one reduce step: the default, and a higher limit for small results.
FAN_IN, _SMALL_FAN_IN = 16, 64
# With more than MIN_TASKS shards, a task may process several, up to _SHARDS_PER_TASK divided by the number of fits.
MIN_TASKS, _SHARDS_PER_TASK = 24, 10
_CELL_BYTES = 32


class _HistogramRequest(NamedTuple):
    """A request for one tree's histograms at the given frontier ``positions``."""

    tree: Hashable
    growth: TreeGrower
    positions: np.ndarray

    def size(self) -> int:
        """Return an upper bound on the size of the request and its result, in bytes."""
        return (
            self.growth.trees.nbytes
            + len(self.positions) * self.growth.layout.n_slots * _CELL_BYTES
        )


def shard_examples(
    examples: DataFrame, folds: Sequence[Fold], n_fits: int, with_keys: bool
) -> RDD[tuple[int, dict[int, ExampleBlock]]]:
    """Split the examples into bounded-size shards with one block per fold, partitioned and sorted by shard ID."""
    rows_per_shard = ExecutionLimits.of(examples.sparkSession).task_rows / 4
    n_shards = max(
        MIN_SHARDS, math.ceil(sum(fold.n_examples for fold in folds) / rows_per_shard)
    )
    n_tasks = max(
        min(n_shards, MIN_TASKS),
        math.ceil(n_shards / max(1, _SHARDS_PER_TASK // n_fits)),
    )
    sharded = examples.withColumn(
        "shard", F.pmod("key", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")

    def serialize_shard(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": rows["shard"][:1], "rows": [serialize(rows.sort_by("key"))]}
        )

    def deserialize_shard(record: Row) -> dict[int, ExampleBlock]:
        rows = deserialize(record.rows)
        by_fold = (
            (fold, rows.filter(pc.equal(rows["fold"], fold.number))) for fold in folds
        )
        blocks = {
            fold.number: ExampleBlock.from_arrow(table, fold.layout).compact()
            for fold, table in by_fold
            if table
        }
        return (
            blocks
            if with_keys
            else {
                fold_id: replace(block, key=None) for fold_id, block in blocks.items()
            }
        )

    serialized = sharded.groupBy("shard").applyInArrow(
        serialize_shard, "shard int, rows binary"
    )
    shards = serialized.rdd.map(
        lambda row: (row.shard, deserialize_shard(row))
    ).partitionBy(n_tasks, int)
    return shards.mapPartitions(
        partial(sorted, key=itemgetter(0)), preservesPartitioning=True
    )


def reduce_in_order[T](
    rdd: RDD[T], merge: Callable[[list[T]], T], fan_in: int = FAN_IN
) -> T:
    """Tree-reduce an RDD with few elements per partition in a fixed order, regardless of task completion order."""

    def merge_partition(index: int, items: Iterable[T]) -> list[tuple[int, T]]:
        items = list(items)
        return [(index, merge(items) if len(items) > 1 else items[0])] if items else []

    indexed = rdd.mapPartitionsWithIndex(merge_partition)
    n_partitions = rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        grouped = indexed.groupBy(lambda pair: pair[0] // fan_in, n_partitions, int)
        indexed = grouped.mapValues(
            lambda pairs: merge(
                [value for _, value in sorted(pairs, key=itemgetter(0))]
            )
        )
    return merge(indexed.values().collect())


def grow_on_shards[S](
    shards: RDD[S],
    growers: Mapping[Hashable, TreeGrower],
    examples_of: Callable[[S, Hashable], tuple[ExampleBlock, Callable] | None],
    budget: int,
) -> None:
    """Grow each grower's single tree to completion, sharing passes over the data between trees.

    At most ``budget`` bytes are collected to the driver at a time. ``examples_of(shard, tree)`` returns the shard's
    block for a tree and a function mapping rows to their statistics, or ``None`` if there is no such block.
    """
    budget //= FAN_IN
    coroutines = {
        tree: _grow_stepwise(grower, budget) for tree, grower in growers.items()
    }
    requests = [
        _HistogramRequest(tree, growers[tree], next(coroutine))
        for tree, coroutine in coroutines.items()
    ]
    while requests:
        pending, requests = requests, []
        for batch in batch_by_size(pending, _HistogramRequest.size, budget):
            partials = shards.map(
                partial(
                    _compute_shard_histograms, requests=batch, examples_of=examples_of
                )
            )
            slot_counts = [request.growth.layout.n_slots for request in batch]
            is_small = (
                sum(map(_HistogramRequest.size, batch)) * _SMALL_FAN_IN
                <= budget * FAN_IN
            )
            results = reduce_in_order(
                partials, _merge, _SMALL_FAN_IN if is_small else FAN_IN
            )
            for request, n_slots, (keys, sums) in zip(batch, slot_counts, results):
                positions = coroutines[request.tree].send(
                    Histogram(*np.divmod(keys, n_slots), sums)
                )
                if len(positions):
                    requests.append(request._replace(positions=positions))


def _grow_stepwise(grower: TreeGrower, budget: int) -> Generator[np.ndarray, Histogram]:
    """Grow a tree by yielding frontier positions and receiving their histograms. Yield an empty array when done."""
    max_nodes = max(1, budget // (grower.layout.n_slots * _CELL_BYTES))
    hist = yield np.zeros(1, int)
    grower.weigh(
        hist.sums[:, hist.slot < grower.layout.widths[0]].sum(axis=1, keepdims=True)
    )
    splits = grower.best_splits(hist, grower.frontier.totals)
    while True:
        n_parents = len(grower.frontier.node)
        grower.apply(splits)
        frontier = np.arange(len(grower.frontier.node))
        totals = grower.frontier.totals
        if hist is not None and 0 < len(frontier) <= max_nodes:
            subtraction = SiblingSubtraction(hist, n_parents, splits, grower)
            hist = subtraction.from_lighter((yield subtraction.lighter))
            splits = grower.best_splits(hist, totals)
        else:
            hist, batch_splits = None, []
            for positions in np.split(frontier, frontier[max_nodes::max_nodes]):
                batch_splits.append(grower.best_splits((yield positions), totals))
            splits = Splits.concatenate(batch_splits)


def _compute_shard_histograms(
    shard: object, requests: Sequence[_HistogramRequest], examples_of: Callable
) -> list[tuple | None]:
    """For each request, return the keys and sums of the shard's non-empty cells, or ``None`` if it has no block."""
    results = []
    for tree, grower, positions in requests:
        if (examples := examples_of(shard, tree)) is None:
            results.append(None)
            continue
        block, get_statistics = examples
        row_positions = block.locate(grower.trees, grower.frontier.node[positions])
        rows = np.flatnonzero(row_positions < len(positions))
        sample = Sample(
            block,
            rows,
            get_statistics(rows if len(rows) < len(row_positions) else slice(None)),
        )
        if not (is_sampled := sample.statistics[WEIGHT] > 0).all():
            sample = sample.select(np.flatnonzero(is_sampled))
        request_grower = copy(grower)
        request_grower.frontier = grower.frontier.select(positions)
        hist = request_grower.histogram(
            sample, row_positions.take(sample.rows).astype(np.intp)
        )
        results.append(
            (positions[hist.node] * grower.layout.n_slots + hist.slot, hist.sums)
        )
    return results


def _merge(shards: list[list[tuple | None]]) -> list[tuple | None]:
    def sum_by_key(partials: list[tuple]) -> tuple:
        keys, sums = (np.concatenate(field, axis=-1) for field in zip(*partials))
        merged = histogram(keys, sums, 1)
        return merged.node, merged.sums

    return [
        sum_by_key(partials) if (partials := [*filter(None, results)]) else None
        for results in zip(*shards)
    ]
