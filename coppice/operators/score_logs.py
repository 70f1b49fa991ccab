"""Operators for the fold score and row prediction logs written by cross-validation workers.

Delivery is at-least-once, so both logs may contain duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import nan_to_null
from coppice.functions.trial_scores import STUDY_KEYS
from coppice.runtime import ExecutionLimits

PREDICTION_KEY = ["eval_id", "model", "fold", "row_id"]
FOLD_SCORE_KEY = ["trial_id", "fold", "side", "metric"]


def get_latest_attempts(fold_scores: DataFrame) -> DataFrame:
    """Return the latest attempt of each fold score, converting NaN to null. Supports streaming input."""
    attempt = F.struct("attempt", *STUDY_KEYS, nan_to_null("score").alias("score"))
    latest = fold_scores.groupBy(*FOLD_SCORE_KEY).agg(F.max(attempt).alias("latest"))
    return latest.select(*FOLD_SCORE_KEY, "latest.*")


def summarize_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Compute train and test count, mean and population stddev per trial and ``metric``, plus the train-test ``gap``."""

    def build_side_aggregates(side: str) -> list[Column]:
        score = F.when(F.col("side") == side, F.col("score"))
        return [
            F.count(score).alias(f"n_{side}_folds"),
            F.avg(score).alias(f"mean_{side}"),
            F.stddev_pop(score).alias(f"std_{side}"),
        ]

    scores = get_latest_attempts(fold_scores).dropna(subset="score")
    summary = scores.groupBy(*STUDY_KEYS, "trial_id", "metric").agg(
        *build_side_aggregates("test"), *build_side_aggregates("train")
    )
    return summary.withColumn("gap", F.col("mean_train") - F.col("mean_test"))


def join_prediction_labels(
    predictions: DataFrame, labelled_rows: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Deduplicate rows with a non-null ``prediction_col`` and join them to their ``label``. Supports streaming input."""
    valid_predictions = predictions.dropna(subset=prediction_col)
    labels = labelled_rows.select("row_id", "label")
    if not valid_predictions.isStreaming:
        # Repartition once for both the deduplication and the join. Both hold a partition's rows in memory.
        spark = valid_predictions.sparkSession
        n_partitions = math.ceil(
            predictions.count() / ExecutionLimits.of(spark).task_rows
        )
        valid_predictions = valid_predictions.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), "row_id"
        )
        # Force a sort-merge join: two columns of a wide table look small enough to broadcast, but grow with the table.
        labels = labels.hint("merge")
    return valid_predictions.distinct().join(labels, "row_id")


def held_out_probabilities(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot test probabilities to one column per model, keyed by ``eval_id`` and ``row_id``.

    Only rows scored by every model are kept. If a model scored a row in several folds, the lowest fold is used.
    """
    held_out = predictions.filter(
        (F.col("side") == "test") & F.col("model").isin(*models)
    )
    probability_cols = [
        F.min_by("probability", F.when(F.col("model") == model, F.col("fold"))).alias(
            model
        )
        for model in models
    ]
    return (
        held_out.dropna(subset="probability")
        .groupBy("eval_id", "row_id")
        .agg(*probability_cols)
        .dropna()
    )
