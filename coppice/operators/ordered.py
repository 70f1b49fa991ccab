"""Skew-resistant ranks and running aggregates within groups of any size.

A plain window sorts a whole group in one task. Here, large groups are first range-partitioned into slices by sort key.
The window runs per slice and is then merged with one pre-aggregated row covering the group's other slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coppice.runtime import ExecutionLimits

MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 8
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate that evaluates to 0 on empty input."""
    return MergeableAggregate(
        _to_column(value),
        F.sum,
        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    )


def row_count() -> MergeableAggregate:
    return total(F.lit(1))


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(_to_column(value), F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(_to_column(value), F.min, F.least)


class _SliceBoundaries(NamedTuple):
    """A sorted array of ``size`` slice upper bounds, and the hashes of the groups that they split."""

    keys: Column
    size: int
    groups: set[int]

    def with_slice(self, frame: DataFrame, key: Column) -> DataFrame:
        """Add ``_slice``, the number of boundaries below ``key``. The binary search is unrolled to stay in codegen."""
        frame = frame.withColumns({"_key": key, "_slice": F.lit(0)})
        slice_index = F.col("_slice")
        for stride in (1 << bit for bit in reversed(range(self.size.bit_length()))):
            is_below = F.get(self.keys, slice_index + (stride - 1)) < F.col("_key")
            frame = frame.withColumn(
                "_slice", slice_index + F.when(is_below, stride).otherwise(0)
            )
        return frame.drop("_key")


class OrderedGroups:
    """The groups of a DataFrame, each sorted ascending by ``order``, which must be unique within a group.

    The constructor counts the input unless ``n_rows`` is given, and samples large inputs to choose slice boundaries.
    The boundaries only affect load balancing; results are always exact. Materialize an expensive input first.
    """

    def __init__(
        self,
        frame: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[Column | str],
        n_rows: int | None = None,
    ):
        self._groups = list(group_cols)
        self._order = [_to_column(column) for column in order]
        self._group_hash = F.xxhash64(*group_cols)
        order_fields = [
            column.alias(f"order{i}") for i, column in enumerate(self._order)
        ]
        self._key = F.struct(self._group_hash.alias("group"), *order_fields)
        self._cuts = self._find_cuts(frame, frame.count() if n_rows is None else n_rows)

    def annotate(
        self,
        frame: DataFrame,
        before: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add aggregates over the preceding rows in each group (``before``) and over the whole group (``overall``)."""
        before = before or {}
        aggregates = {**before, **(overall or {})}

        def aggregate_over(window: WindowSpec, name: str) -> Column:
            value, aggregate, _ = aggregates[name]
            window_end = -1 if name in before else _END
            return aggregate(value).over(
                window.orderBy(*self._order).rowsBetween(_START, window_end)
            )

        if self._cuts is None:
            group_window = Window.partitionBy(*self._groups)
            return frame.withColumns(
                {
                    name: agg.merge(aggregate_over(group_window, name), F.lit(None))
                    for name, agg in aggregates.items()
                }
            )

        # Slice indices increase with the sort order in split groups, and are 0 in all other groups.
        is_split = self._group_hash.isin(self._cuts.groups)
        sliced = self._cuts.with_slice(frame, F.when(is_split, self._key)).withColumn(
            "_group", F.struct(*self._groups)
        )
        slice_window = Window.partitionBy(*self._groups, "_slice")
        partials = sliced.withColumns(
            {name: aggregate_over(slice_window, name) for name in aggregates}
        )
        # Safe to broadcast: one row per slice of a split group is at most about 2 * MAX_SLICES rows.
        other_slices = F.broadcast(
            _aggregate_other_slices(sliced.filter(is_split), aggregates, set(before))
        )
        merged = partials.join(other_slices, ["_group", "_slice"], "left").withColumns(
            {
                name: agg.merge(F.col(name), F.col(f"_other_{name}"))
                for name, agg in aggregates.items()
            }
        )
        return merged.select(*frame.columns, *aggregates)

    def _find_cuts(self, frame: DataFrame, n_rows: int) -> _SliceBoundaries | None:
        """Use every n-th key of a bounded, sorted sample as a boundary if the previous n keys are in its group."""
        max_slice_rows = ExecutionLimits.of(frame.sparkSession).slice_rows
        step = _SAMPLES_PER_SLICE
        if n_rows <= max_slice_rows:
            return None
        n_samples = step * min(MAX_SLICES, 4 * n_rows // max_slice_rows)
        sample = frame.select(self._key.alias("key")).sample(
            min(1.0, n_samples / n_rows), seed=0
        )
        sorted_keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))

        def is_boundary(candidate: Column, i: Column) -> Column:
            return (i % step == 0) & (
                F.get("keys", i - step)["group"] == candidate["group"]
            )

        boundaries_json = sorted_keys.select(
            F.to_json(F.filter("keys", is_boundary))
        ).first()[0]
        group_hashes = [boundary["group"] for boundary in json.loads(boundaries_json)]
        boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), sorted_keys.schema["keys"].dataType)
        )
        return (
            _SliceBoundaries(boundaries, len(group_hashes), set(group_hashes))
            if group_hashes
            else None
        )


def _aggregate_other_slices(
    sliced: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    running_names: set[str],
) -> DataFrame:
    """For each slice, aggregate the group's earlier slices, plus its later ones for names not in ``running_names``."""
    partials = sliced.groupBy("_group", "_slice").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")

    def merge_partials(name: str, agg: MergeableAggregate) -> Column:
        preceding = agg.aggregate(F.col(name)).over(
            group_window.rowsBetween(_START, -1)
        )
        if name in running_names:
            return preceding
        following = agg.aggregate(F.col(name)).over(
            group_window.orderBy(F.desc("_slice")).rowsBetween(_START, -1)
        )
        return agg.merge(preceding, following)

    return partials.select(
        "_group",
        "_slice",
        *[
            merge_partials(name, agg).alias(f"_other_{name}")
            for name, agg in aggregates.items()
        ],
    )


def with_position(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return OrderedGroups(frame, group_cols, order).annotate(
        frame, before={output_col: row_count()}
    )


def top_per_group(
    frame: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``.

    Spark also applies the limit before the shuffle, so even a very large group sends only ``k`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return frame.withColumn("place", row_number).filter(F.col("place") <= k)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
