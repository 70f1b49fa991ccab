"""Holdout evaluation and cross-validation of multiple candidate models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.metrics import (
    SCORERS,
    Scorer,
    predicted_label,
    confusion_total,
    score_predictions,
)
from coppice.learning.design import Design, FittedModels, Learner, fit

BOTH_SIDES = ("train", "test")


def evaluate(
    design: Design,
    fitted: FittedModels,
    sides: Sequence[str] = BOTH_SIDES,
    scorers: Mapping[str, Scorer] = SCORERS,
) -> DataFrame:
    """Compute confusion counts and scores per ``candidate`` (learner index), ``fold`` and ``side``."""
    rows = design.rows.filter(F.col("side").isin(*sides))
    scored = fitted.score(rows).select(
        "fold", "side", "label", F.posexplode("scores").alias("candidate", "score")
    )
    predictions = scored.withColumn("prediction", predicted_label(F.col("score")))
    return score_predictions(predictions, ["candidate", "fold", "side"], scorers)


def cross_validate(
    design: Design,
    learners: Sequence[Learner],
    sides: Sequence[str] = BOTH_SIDES,
    scorers: Mapping[str, Scorer] = SCORERS,
) -> DataFrame:
    """Fit the learners on every fold of ``design`` and :func:`evaluate` them."""
    return evaluate(design, fit(design, learners), sides, scorers)


def validation_curve(design: Design, learners: Sequence[Learner]) -> DataFrame:
    """Return the train and test row counts and accuracies for each ``candidate`` on a holdout design."""

    def value_for_side(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    return (
        cross_validate(design, learners)
        .groupBy("candidate")
        .agg(
            *[
                F.coalesce(value_for_side(side, confusion_total()), F.lit(0)).alias(
                    f"n_{side}"
                )
                for side in BOTH_SIDES
            ],
            *[
                value_for_side(side, F.col("accuracy")).alias(f"{side}_accuracy")
                for side in BOTH_SIDES
            ],
        )
    )


def holdout_accuracy(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute ``n_test``, ``n_correct`` and ``accuracy`` per ``model`` from scored test rows.

    ``model_names`` must be in the same order as the ``scores`` array.
    """
    scores = scored.select("label", F.posexplode("scores").alias("i", "score"))
    is_correct = predicted_label(F.col("score")) == F.col("label")
    return (
        scores.groupBy(F.lit(list(model_names))[F.col("i")].alias("model"))
        .agg(F.count("*").alias("n_test"), F.count_if(is_correct).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )
