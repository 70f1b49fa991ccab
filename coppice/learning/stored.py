"""Scoring with a table of pretrained tree models.

Each row of the table is a model whose ``members`` are weighted trees over raw feature names. The models are
loaded and broadcast in size-bounded batches, and each batch scores the input in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import nested_literal
from coppice.learning.arrays import matrix_to_list_array
from coppice.learning.trees.structure import (
    FEATURE,
    HIGH,
    LEFT,
    LOW,
    RIGHT,
    Ensemble,
    Trees,
)
from coppice.operators.profile import split_features_by_type
from coppice.runtime import ExecutionLimits, ship_package, batch_by_size

# A probability must exceed 0.5 by this margin, so that floating-point summation order cannot decide a tie.
DECISION_MARGIN = 1e-9

_NULL_CODE = 0
_OTHER_LEVEL_CODE = 1

# Maps a model's member count to the [first, end) member ranges, each of which is combined into one score.
MemberRanges = Callable[[int], Sequence[tuple[int, int]]]


def all_members(n_members: int) -> list[tuple[int, int]]:
    return [(0, n_members)]


@dataclass(frozen=True)
class SplitEncoder:
    """Encodes features using only the levels and thresholds that appear in splits. Categorical features come first."""

    levels: dict[str, list[str]]
    thresholds: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, models: Sequence[dict], categorical: Sequence[str], numbers: Sequence[str]
    ) -> SplitEncoder:
        splits = {name: [] for name in (*categorical, *numbers)}
        for model in models:
            for node in (
                node for member in model["members"] for node in member["nodes"]
            ):
                if node["feature"] is None:
                    continue
                if node["feature"] not in splits:
                    raise ValueError(
                        f"model {model['model_id']} reads {node['feature']}, which the rows lack"
                    )
                splits[node["feature"]].append(node)
        return cls(
            {
                name: sorted(
                    {level for n in splits[name] for level in n["left_levels"] or ()}
                    - {None}
                )
                for name in categorical
            },
            {
                name: np.array(sorted({n["threshold"] for n in splits[name]} - {None}))
                for name in numbers
            },
        )

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        codes = []
        for column, levels in zip(columns, self.levels.values()):
            level_index = (
                pc.index_in(column, pa.array(levels, column.type))
                .fill_null(-1)
                .to_numpy()
            )
            codes.append(
                np.where(
                    column.is_null(), _NULL_CODE, _OTHER_LEVEL_CODE + 1 + level_index
                )
            )
        for column, thresholds in zip(
            columns[len(self.levels) :], self.thresholds.values()
        ):
            values = column.to_numpy(zero_copy_only=False)
            codes.append(
                np.where(
                    np.isnan(values),
                    _NULL_CODE,
                    1 + np.searchsorted(thresholds, values),
                )
            )
        return np.column_stack(codes).astype(np.int32)

    def tree(self, nodes: Sequence[dict]) -> Trees:
        tree = Trees.of_leaves(len(nodes))
        features = [*self.levels, *self.thresholds]
        for i, node in enumerate(nodes):
            name = node["feature"]
            if name is None:
                tree.values[i] = node["leaf_value"]
                continue
            tree.nodes[[FEATURE, LEFT, RIGHT], i] = (
                features.index(name),
                node["left_node"],
                node["right_node"],
            )
            tree.nodes[LOW, i] = _NULL_CODE if node["missing_left"] else _NULL_CODE + 1
            if name in self.levels:
                left_levels = set(node["left_levels"] or ())
                mask = np.array(
                    [
                        False,
                        False,
                        *(level in left_levels for level in self.levels[name]),
                    ]
                )
                tree.add_masks([i], np.array([len(mask)]), 0, np.flatnonzero(mask))
            elif node["threshold"] is not None:
                tree.nodes[HIGH, i] = 1 + np.searchsorted(
                    self.thresholds[name], node["threshold"]
                )
        return tree

    def ensemble(self, model: dict) -> Ensemble:
        trees = [self.tree(member["nodes"]) for member in model["members"]]
        weights = [member["weight"] for member in model["members"]]
        return Ensemble.of(trees, weights, model["combiner"], model["base_score"])


def score_with_stored_models(
    rows: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    member_ranges: MemberRanges = all_members,
) -> DataFrame:
    """Score ``rows``, returning one row per input row, model and member range. Supports streaming DataFrames.

    Adds ``model_id``, ``n_members``, ``first_member``, ``end_member``, the combined ``score`` and ``last_value``,
    the leaf value of the range's last member. Raises ValueError if a model uses a feature not in ``features``.
    """
    return reduce(
        DataFrame.unionByName,
        [
            _score_model_batch(rows, batch, features, member_ranges)
            for batch in iter_model_batches(models)
        ],
    )


def iter_model_batches(models: DataFrame) -> Iterator[list[dict]]:
    """Yield the models in batches small enough to broadcast. Always yields at least one batch."""
    model_sizes = sorted(
        models.select("model_id", F.octet_length(F.to_json("members"))).collect()
    )
    batches = batch_by_size(
        model_sizes,
        lambda row: row[1],
        ExecutionLimits.of(models.sparkSession).broadcast_bytes,
    )
    for batch_df in [
        models.filter(F.col("model_id").between(batch[0][0], batch[-1][0]))
        for batch in batches
    ] or [models]:
        yield batch_df.toArrow().to_pylist()


def _score_model_batch(
    rows: DataFrame,
    models: Sequence[dict],
    features: Sequence[str],
    member_ranges: MemberRanges,
) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    categorical, numeric = split_features_by_type(rows, features)
    encoder = SplitEncoder.of(models, categorical, numeric)
    scoring_plan = [
        (encoder.ensemble(model), member_ranges(len(model["members"])))
        for model in models
    ]
    models_bc = spark.sparkContext.broadcast((encoder, scoring_plan))

    def evaluate(*columns: pa.Array) -> pa.Array:
        encoder, scoring_plan = models_bc.value
        codes, results = encoder.encode(columns), []
        for ensemble, ranges in scoring_plan:
            values = ensemble.member_values(codes)
            for first, end in ranges:
                results += [ensemble.combine(values, first, end), values[:end][-1]]
        return matrix_to_list_array(np.reshape(results, (-1, len(codes))).T)

    metadata = [
        {
            "model_id": model["model_id"],
            "n_members": len(model["members"]),
            "first_member": first,
            "end_member": end,
        }
        for model, (_, ranges) in zip(models, scoring_plan)
        for first, end in ranges
    ]
    metadata_type = "array<struct<model_id: long, n_members: int, first_member: int, end_member: int>>"
    feature_cols = [F.col(name).cast("string") for name in categorical] + [
        F.col(name).cast("double") for name in numeric
    ]
    scored_df = rows.withColumn(
        "_results", F.arrow_udf(evaluate, "array<double>")(*feature_cols)
    )
    return scored_df.select(
        "*", F.posexplode(nested_literal(metadata, metadata_type)).alias("_i", "_head")
    ).select(
        *rows.columns,
        "_head.*",
        F.get("_results", 2 * F.col("_i")).alias("score"),
        F.get("_results", 2 * F.col("_i") + 1).alias("last_value"),
    )
