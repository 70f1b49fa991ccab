"""Permutation importance (Breiman 2001) of stored classifiers, for all models and features in one shuffle.

Rows are hashed into randomly ordered groups, and each feature in turn is cyclically shifted within its group. As in
a full-column permutation, each row gets values from uniformly random other rows, and all values are used equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import ratio_or_zero
from coppice.learning.stored import DECISION_MARGIN, SplitEncoder, iter_model_batches
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.structure import FEATURE, LEFT, RIGHT, Ensemble
from coppice.operators.profile import split_features_by_type
from coppice.operators.skew import group_by_task
from coppice.runtime import ship_package

_PERMUTATION_GROUP_ROWS = 2048
_COUNT_COLUMNS = ("n_positive", "tp", "predicted", "shuffled_tp", "shuffled_predicted")

# Leaf bitmasks are faster than traversal up to this many nodes per tree, and fit in a task up to this many bits.
_MASKED_NODES, _MASK_BITS = 1 << 9, 1 << 28

# Maps (row indices, replacement codes for one feature) to the new scores of those rows.
_Rescorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def permutation_importance(
    rows: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    n_shuffles: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Compute ``n_positive``, ``f1``, expected ``shuffled_f1`` and ``importance`` per ``model_id`` and ``feature``.

    Rows need a unique ``row_id`` and a ``label``. The standard error of ``shuffled_f1`` is below
    ``0.5 / sqrt(n_shuffles * n_positive)``, and the result does not depend on the order of the rows.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    ship_package(spark)
    categorical, numeric = split_features_by_type(rows, features)
    n_groups, n_shuffles = max(1, math.ceil(n_rows / _PERMUTATION_GROUP_ROWS)), max(
        1, min(n_shuffles, n_rows - 1)
    )
    feature_cols = [F.col(name).cast("string") for name in categorical] + [
        F.col(name).cast("double") for name in numeric
    ]
    row_hash = F.xxhash64(F.lit(seed), "row_id")
    bucketed_df = rows.select(
        *feature_cols,
        "label",
        row_hash.alias("turn"),
        F.pmod(row_hash, F.lit(n_groups)).alias("task"),
    )

    def count_predictions(batch: list[dict]) -> DataFrame:
        encoder = SplitEncoder.of(batch, categorical, numeric)
        models_bc = spark.sparkContext.broadcast(
            (encoder, {model["model_id"]: encoder.ensemble(model) for model in batch})
        )

        def count_group(group: pa.Table) -> pa.Table:
            (task_encoder, ensembles), group = models_bc.value, group.sort_by("turn")
            codes = task_encoder.encode(
                [group[name].combine_chunks() for name in (*categorical, *numeric)]
            )
            records = [
                {
                    "model_id": model_id,
                    "feature": feature,
                    **dict(zip(_COUNT_COLUMNS, counts)),
                }
                for model_id, ensemble in ensembles.items()
                for feature, counts in zip(
                    (*categorical, *numeric),
                    _compute_permutation_counts(
                        ensemble, codes, group["label"], n_shuffles
                    ),
                )
            ]
            return pa.Table.from_pylist(records)

        schema = f"model_id long, feature string, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}"
        return group_by_task(bucketed_df, n_groups).applyInArrow(count_group, schema)

    all_pairs_df = models.select(
        "model_id", F.explode(F.lit(list(features))).alias("feature")
    )
    counts_df = reduce(
        DataFrame.union, map(count_predictions, iter_model_batches(models))
    ).unionByName(all_pairs_df, allowMissingColumns=True)
    totals_df = (
        counts_df.fillna(0)
        .groupBy("model_id", "feature")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )

    def expected_count(name: str) -> Column:
        # Under a uniform permutation, a row keeps its own value with probability 1 / n.
        return F.col(name) + (F.col(f"shuffled_{name}") / n_shuffles - F.col(name)) * (
            1 - 1 / max(n_rows, 1)
        )

    f1, shuffled_f1 = (
        ratio_or_zero(2 * count_fn("tp"), count_fn("predicted") + F.col("n_positive"))
        for count_fn in (F.col, expected_count)
    )
    metrics = (
        f1.alias("f1"),
        shuffled_f1.alias("shuffled_f1"),
        (f1 - shuffled_f1).alias("importance"),
    )
    return totals_df.select("model_id", "feature", "n_positive", *metrics)


def _compute_permutation_counts(
    ensemble: Ensemble, codes: np.ndarray, labels: pa.Array, n_shuffles: int
) -> Iterator[tuple]:
    """Yield the ``_COUNT_COLUMNS`` values for each feature. Only rows whose code changes are rescored."""
    n_nodes = len(ensemble.trees.values)
    n_masks = codes.size + 8 * int(codes.max(axis=0).sum())
    is_small = (
        n_nodes <= _MASKED_NODES * len(ensemble.roots)
        and n_nodes * n_masks <= _MASK_BITS
    )
    scores, rescorers = (
        _score_by_bitmasks
        if is_small and ensemble.combiner != "median"
        else _score_by_traversal
    )(ensemble, codes)
    is_positive = labels.to_numpy() == 1
    predicted = scores - 0.5 > DECISION_MARGIN
    for column, rescore in zip(codes.T, rescorers):
        shuffled = np.tile(predicted, (n_shuffles, 1))
        for shift, predictions in enumerate(shuffled, 1):
            permuted_codes = np.roll(column, shift)
            if len(changed_rows := np.flatnonzero(permuted_codes != column)):
                predictions[changed_rows] = (
                    rescore(changed_rows, permuted_codes[changed_rows]) - 0.5
                    > DECISION_MARGIN
                )
        flags = (
            is_positive,
            predicted & is_positive,
            predicted,
            shuffled & is_positive,
            shuffled,
        )
        yield tuple(map(np.count_nonzero, flags))


def _score_by_traversal(
    ensemble: Ensemble, codes: np.ndarray
) -> tuple[np.ndarray, list[_Rescorer]]:
    """Return the baseline scores and, per feature, a rescorer that traverses only the trees that split on it."""
    nodes = ensemble.trees.nodes
    values = ensemble.member_values(codes)

    def rescore(
        feature: int, rows: np.ndarray, permuted_codes: np.ndarray
    ) -> np.ndarray:
        uses_feature = np.logical_or.reduceat(
            (nodes[FEATURE] == feature) & (nodes[LEFT] != nodes[RIGHT]), ensemble.roots
        )
        new_codes = codes[rows]
        new_values = values.take(rows, axis=1)
        new_codes[:, feature] = permuted_codes
        if uses_feature.any():
            new_values[uses_feature] = ensemble._replace(
                roots=ensemble.roots[uses_feature]
            ).member_values(new_codes)
        return ensemble.combine(new_values)

    return ensemble.combine(values), [
        partial(rescore, feature) for feature in range(codes.shape[1])
    ]


def _score_by_bitmasks(
    ensemble: Ensemble, codes: np.ndarray
) -> tuple[np.ndarray, list[_Rescorer]]:
    """Like :func:`_score_by_traversal`, but find leaves by ANDing per-feature bitmasks (Lucchese et al. 2015)."""
    layout = HistogramLayout(tuple((codes.max(axis=0) + 1).tolist()), 0)
    masks, byte_sums = _build_leaf_masks(ensemble, layout)
    feature_masks = masks[(codes + layout.offsets).T]
    all_ones = np.full((len(codes), masks.shape[1]), 0xFF, np.uint8)
    prefix_masks, suffix_masks = (
        [*accumulate(ordered, np.bitwise_and, initial=all_ones)]
        for ordered in (feature_masks, feature_masks[::-1])
    )
    contributions = byte_sums.take(prefix_masks[-1] + 256 * np.arange(masks.shape[1]))
    sums = contributions.sum(axis=1)

    def rescore(
        feature: int, rows: np.ndarray, permuted_codes: np.ndarray
    ) -> np.ndarray:
        new_masks = (prefix_masks[feature] & suffix_masks[-2 - feature])[rows] & masks[
            layout.offsets[feature] + permuted_codes
        ]
        changed = np.flatnonzero(new_masks != prefix_masks[-1][rows])
        row = changed // masks.shape[1]
        byte = changed - row * masks.shape[1]
        delta = byte_sums.take(
            new_masks.take(changed) + 256 * byte
        ) - contributions.take(rows.take(row) * masks.shape[1] + byte)
        return ensemble.from_sum(
            sums[rows] + np.bincount(row, delta, len(rows)), ensemble.weights
        )

    return ensemble.from_sum(sums, ensemble.weights), [
        partial(rescore, feature) for feature in range(len(feature_masks))
    ]


def _build_leaf_masks(
    ensemble: Ensemble, layout: HistogramLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmask of reachable leaves per slot, and the weighted leaf sum per (mask byte, byte value)."""
    trees = ensemble.trees
    frontier = ensemble.roots
    weights = ensemble.weights
    reachable = np.ones((len(frontier), layout.n_slots), bool)
    leaf_masks = []
    values = []
    while len(frontier):
        is_leaf = trees.nodes[LEFT, frontier] == frontier
        leaf_masks.append(reachable[is_leaf])
        values.append((weights * trees.values[frontier])[is_leaf])
        parents = frontier[~is_leaf]
        weights = np.tile(weights[~is_leaf], 2)
        reachable = np.tile(reachable[~is_leaf], (2, 1))
        split_slots = np.flatnonzero(
            trees.nodes[FEATURE, parents, None] == layout.slot_feature.astype(np.int32)
        )
        parent, slot = np.divmod(split_slots, layout.n_slots)
        goes_left = (
            trees.follow(layout.slot_code[slot], parents[parent])
            == trees.nodes[LEFT, parents][parent]
        )
        reachable[parent + goes_left * len(parents), slot] = False
        frontier = trees.nodes[LEFT:, parents].ravel()
    values = np.concatenate(values)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
    byte_sums = np.einsum(
        "lb,bv->lv", np.pad(values, (0, -len(values) % 8)).reshape(-1, 8), bits
    )
    return (
        np.ascontiguousarray(np.packbits(np.concatenate(leaf_masks), axis=0).T),
        byte_sums.ravel(),
    )
