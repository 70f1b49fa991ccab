"""Distributed growth of the upper levels of deep trees, whose histograms may not fit in a single process."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from coppice.learning.arrays import PackedRows, matrix_to_list_array
from coppice.learning.design import Fold
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.growth import TreeGrower, Sample
from coppice.learning.trees.histograms import SUM, WEIGHT, Histogram, sum_by_index
from coppice.learning.trees.splitting import Splits

_STATISTICS = ("sum", "weight", "extra")
_NODES_PER_SEARCH = 64

# Sentinel slot for the histogram cell that holds a node's totals.
_TOTALS_SLOT = -1

_CELL_SCHEMA = "job int, node long, slot long, whole double, sum double, weight double, extra double"
_DECISION_SCHEMA = """job int, node long, totals array<double>, feature long, low long, high long,
    left_sums array<double>, level_codes array<long>"""


class GrowthJob(NamedTuple):
    """A single tree to grow on one fold. ``statistics`` maps a block to the tree's statistics."""

    fold: Fold
    growth: TreeGrower
    statistics: Callable[[ExampleBlock], np.ndarray]


def grow_across_partitions(examples: PackedRows, jobs: Sequence[GrowthJob]) -> None:
    """Grow the trees of all ``jobs`` on a dataset of any size, sharing one pass over the data per level."""
    while open_jobs := [job for job in jobs if job.growth.is_open]:
        decisions = _find_level_splits(examples, open_jobs).sort_by(
            [("job", "ascending"), ("node", "ascending")]
        )
        bounds = np.searchsorted(
            decisions["job"].to_numpy(), np.arange(len(open_jobs) + 1)
        )
        for job, start, end in zip(open_jobs, bounds, bounds[1:]):
            _apply_decisions(job.growth, decisions[start:end])


def _find_level_splits(examples: PackedRows, jobs: Sequence[GrowthJob]) -> pa.Table:
    """Return one split decision per open node.

    Each partition builds partial histograms, Spark sums them by cell, and the split search runs on small batches
    of nodes. Neither shuffle can have hot keys, and only the decisions are collected to the driver.
    """
    broadcast_jobs = examples.frame.sparkSession.sparkContext.broadcast(jobs)
    try:
        return (
            examples.map(
                lambda fold_number, table: _partial_histograms(
                    fold_number, table, broadcast_jobs.value
                ),
                _CELL_SCHEMA,
            )
            .groupBy("job", "node", "slot")
            .agg(
                (F.sum("whole") + F.sum("sum")).alias("sum"),
                *[F.sum(name).alias(name) for name in _STATISTICS[1:]],
            )
            .groupBy("job", F.expr(f"node div {_NODES_PER_SEARCH}"))
            .applyInArrow(
                lambda cells: _find_node_splits(cells, broadcast_jobs.value),
                _DECISION_SCHEMA,
            )
            .toArrow()
        )
    finally:
        broadcast_jobs.destroy()


def _partial_histograms(
    fold_number: int, table: pa.Table, jobs: Sequence[GrowthJob]
) -> Iterator[pa.Table]:
    get_block = cache(partial(ExampleBlock.from_arrow, table))
    for job_index, job in enumerate(jobs):
        if job.fold.number != fold_number:
            continue
        grower = job.growth
        block = get_block(job.growth.layout)
        statistics = job.statistics(block)
        positions = grower.positions().take(grower.trees.leaves(block.codes)[0])
        rows = np.flatnonzero((positions >= 0) & (statistics[WEIGHT] > 0))
        positions = positions.take(rows)
        statistics = statistics.take(rows, axis=1)
        totals = sum_by_index(positions, statistics, len(grower.frontier.node))
        nonempty_nodes = np.flatnonzero(totals[WEIGHT])
        node_totals = Histogram(
            nonempty_nodes,
            np.full(len(nonempty_nodes), _TOTALS_SLOT),
            totals[:, nonempty_nodes],
        )
        for hist in (
            node_totals,
            grower.histogram(Sample(block, rows, statistics), positions),
        ):
            yield _build_cell_table(job_index, hist, job.fold.scale)


def _build_cell_table(job_index: int, hist: Histogram, scale: float) -> pa.Table:
    """Convert a histogram to an Arrow table with one row per cell.

    Each sum is split into its nearest multiple of ``scale`` (``whole``) and a remainder, so that both parts
    aggregate exactly in any order.
    """
    stat_columns = dict(zip(_STATISTICS, hist.sums))
    rounded_sums = np.rint(hist.sums[SUM] / scale) * scale
    key_columns = {
        "job": np.full(len(rounded_sums), job_index, np.int32),
        "node": hist.node,
        "slot": hist.slot,
    }
    return pa.table(
        {
            **key_columns,
            "whole": rounded_sums,
            **stat_columns,
            "sum": hist.sums[SUM] - rounded_sums,
        }
    )


def _find_node_splits(cells: pa.Table, jobs: Sequence[GrowthJob]) -> pa.Table:
    """Return one row per node in ``cells`` with its totals and best split. ``feature`` is -1 if there is no split."""
    cells = cells.sort_by([("node", "ascending"), ("slot", "ascending")])
    grower = jobs[cells["job"][0].as_py()].growth
    sums = np.array([cells[name].to_numpy() for name in _STATISTICS])
    hist = Histogram(cells["node"].to_numpy(), cells["slot"].to_numpy(), sums)
    nodes, _, node_totals = hist.select(np.flatnonzero(hist.slot == _TOTALS_SLOT))
    totals = np.zeros((len(sums), len(grower.frontier.node)))
    totals[:, nodes] = node_totals
    splits = grower.best_splits(
        hist.select(np.flatnonzero(hist.slot != _TOTALS_SLOT)), totals
    )

    split_rows = np.searchsorted(nodes, splits.node)
    split_fields = np.full((3, len(nodes)), -1)
    left_sums = np.zeros_like(node_totals)
    split_fields[:, split_rows], left_sums[:, split_rows] = (
        splits.feature,
        splits.low,
        splits.high,
    ), splits.left_sums
    level_offsets = np.searchsorted(
        split_rows[splits.level_owner], np.arange(len(nodes) + 1)
    ).astype(np.int32)
    return pa.table(
        {
            "job": cells["job"][: len(nodes)],
            "node": nodes,
            "totals": matrix_to_list_array(node_totals.T),
            **dict(zip(("feature", "low", "high"), split_fields)),
            "left_sums": matrix_to_list_array(left_sums.T),
            "level_codes": pa.ListArray.from_arrays(level_offsets, splits.level_codes),
        }
    )


def _apply_decisions(grower: TreeGrower, decisions: pa.Table) -> None:
    def to_stats_matrix(column: pa.ChunkedArray) -> np.ndarray:
        return (
            np.asarray(pc.list_flatten(column), float).reshape(-1, len(_STATISTICS)).T
        )

    totals = np.zeros((len(_STATISTICS), len(grower.frontier.node)))
    totals[:, decisions["node"].to_numpy()] = to_stats_matrix(decisions["totals"])
    grower.weigh(totals)
    valid_splits = decisions.filter(pc.greater_equal(decisions["feature"], 0))
    split_fields = [
        valid_splits[name].to_numpy() for name in ("node", "feature", "low", "high")
    ]
    levels = valid_splits["level_codes"].combine_chunks()
    split_indices = pc.list_parent_indices(levels).to_numpy()
    level_codes = pc.list_flatten(levels).to_numpy()
    grower.apply(
        Splits(
            *split_fields,
            to_stats_matrix(valid_splits["left_sums"]),
            split_indices,
            level_codes,
        )
    )
