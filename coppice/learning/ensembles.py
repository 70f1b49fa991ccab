"""Fitted boosted ensembles. Model size depends on the hyperparameters, not on the number of training rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.learning.arrays import matrix_to_list_array, to_matrix
from coppice.learning.design import FittedModels
from coppice.learning.trees.shortcuts import TraversalLookupTables
from coppice.learning.trees.structure import TREE_SCHEMA, Ensemble, Trees
from coppice.runtime import ExecutionLimits, ship_package, batch_by_size

ENSEMBLE_SCHEMA = f"""fold long, fit long, roots array<long>, weights array<double>, combiner string,
    base_score double, {TREE_SCHEMA}"""

# Ensembles keyed by (fold, fit).
Ensembles = Mapping[tuple[int, int], Ensemble]

# Per-task memory budget for lookup tables. Ensembles that do not fit fall back to traversal from the root.
_SHORTCUT_BYTES = 96 << 20


class _TaskLookupCache:
    """Per-task cache of traversal lookup tables, reused across record batches."""

    def __init__(self) -> None:
        self._known: dict[tuple[int, int], TraversalLookupTables] = {}

    def member_values(
        self, ensembles: Ensembles, key: tuple[int, int], codes: np.ndarray
    ) -> np.ndarray:
        max_codes = codes.max(axis=0)
        lookup = self._known.pop(key, None)
        if lookup is None or (max_codes >= lookup.widths).any():
            lookup = TraversalLookupTables(
                ensembles[key],
                (
                    max_codes
                    if lookup is None
                    else np.maximum(max_codes, lookup.widths - 1)
                ),
            )
            if (
                lookup.nbytes + sum(cached.nbytes for cached in self._known.values())
                > _SHORTCUT_BYTES
            ):
                return ensembles[key].member_values(codes)
        self._known[key] = lookup
        return lookup.member_values(codes)


@dataclass(frozen=True)
class FittedEnsembles(FittedModels):
    """Fitted ensembles, with one ``(fit index, number of trees used)`` entry in ``views`` per learner."""

    ensembles: Ensembles
    views: Sequence[tuple[int, int]]

    def scorer(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``scores`` without a shuffle, broadcasting ensembles in size-bounded batches."""
        spark = rows.sparkSession
        bytes_by_fit = Counter()
        for (_, fit), ensemble in self.ensembles.items():
            bytes_by_fit[fit] += ensemble.trees.nbytes
        batches = batch_by_size(
            self.views,
            lambda view: bytes_by_fit[view[0]],
            ExecutionLimits.of(spark).broadcast_bytes,
        )
        scores = F.concat(*[self._scores(spark, views) for views in batches])
        return lambda df: df.withColumn("scores", scores)

    def member_values(self, rows: DataFrame, fit: int = 0) -> DataFrame:
        """Add a ``member_values`` column with the unweighted prediction of each tree in ``fit``, in tree order."""
        n_members = max(
            (
                len(e.roots)
                for (_, fit_id), e in self.ensembles.items()
                if fit_id == fit
            ),
            default=0,
        )
        lookup_cache = _TaskLookupCache()

        def predict_fold(
            ensembles: Ensembles, fold: int, codes: np.ndarray
        ) -> np.ndarray:
            return lookup_cache.member_values(ensembles, (fold, fit), codes)

        return rows.withColumn(
            "member_values",
            self._by_fold(rows.sparkSession, {fit}, predict_fold, n_members),
        )

    def _scores(self, spark: SparkSession, views: Sequence[tuple[int, int]]) -> Column:
        fits = {fit for fit, _ in views}
        lookup_cache = _TaskLookupCache()

        def score_fold(
            ensembles: Ensembles, fold: int, codes: np.ndarray
        ) -> np.ndarray:
            scores = np.empty((len(views), len(codes)))
            for fit in fits:
                values = lookup_cache.member_values(ensembles, (fold, fit), codes)
                for i, (view_fit, n_members) in enumerate(views):
                    if view_fit == fit:
                        scores[i] = ensembles[fold, fit].combine(values, end=n_members)
            return scores

        return self._by_fold(spark, fits, score_fold, len(views))

    def _by_fold(
        self, spark: SparkSession, fits: set[int], of_fold: Callable, width: int
    ) -> Column:
        """Build an array column by applying ``of_fold(ensembles, fold, codes)`` per fold and transposing the result."""
        ship_package(spark)
        ensembles_bc = spark.sparkContext.broadcast(
            {key: e for key, e in self.ensembles.items() if key[1] in fits}
        )

        def evaluate(fold: pa.Array, codes: pa.Array) -> pa.Array:
            fold_ids = fold.to_numpy()
            code_matrix = to_matrix(codes)
            result = np.full((len(fold_ids), width), np.nan)
            for fold_id in np.unique(fold_ids).tolist():
                row_indices = np.flatnonzero(fold_ids == fold_id)
                values = of_fold(ensembles_bc.value, fold_id, code_matrix[row_indices])
                result[row_indices, : len(values)] = values.T
            return matrix_to_list_array(result)

        # The UDF is deterministic. It is marked otherwise only to stop Spark re-evaluating it for pushed-down filters.
        return F.arrow_udf(evaluate, "array<double>").asNondeterministic()(
            "fold", "codes"
        )


def ensembles_to_arrow(ensembles: Ensembles) -> pa.Table:
    """Convert ensembles to an Arrow table with one ``ENSEMBLE_SCHEMA`` row each."""
    records = [
        {
            "fold": fold,
            "fit": fit,
            "roots": roots,
            "weights": weights,
            "combiner": combiner,
            "base_score": base_score,
        }
        | trees.to_record()
        for (fold, fit), (
            trees,
            roots,
            weights,
            combiner,
            base_score,
        ) in ensembles.items()
    ]
    return pa.Table.from_pylist(records)


def ensembles_from_arrow(table: pa.Table) -> Ensembles:
    ensembles = {}
    for i, metadata in enumerate(
        table.select(["fold", "fit", "combiner", "base_score"]).to_pylist()
    ):
        roots, weights = (
            np.asarray(table[name][i].values) for name in ("roots", "weights")
        )
        ensemble = Ensemble(
            Trees.from_arrow(table, i),
            roots,
            weights,
            metadata["combiner"],
            metadata["base_score"],
        )
        ensembles[metadata["fold"], metadata["fit"]] = ensemble
    return ensembles
