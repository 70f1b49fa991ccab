"""Binary classification metrics.

Every metric on predicted labels is derived from the four confusion matrix counts, so rows are aggregated
only once, with map-side combining, regardless of the number of scorers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import ratio_or_zero


class Confusion(NamedTuple):
    """Confusion matrix counts, as doubles so their products cannot overflow. The positive class is 1."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column


Scorer = Callable[[Confusion], Column]


def accuracy(c: Confusion) -> Column:
    return ratio_or_zero(c.tp + c.tn, c.tp + c.fp + c.fn + c.tn)


def precision(c: Confusion) -> Column:
    return ratio_or_zero(c.tp, c.tp + c.fp)


def recall(c: Confusion) -> Column:
    return ratio_or_zero(c.tp, c.tp + c.fn)


def f1(c: Confusion) -> Column:
    return ratio_or_zero(2 * c.tp, 2 * c.tp + c.fp + c.fn)


def specificity(c: Confusion) -> Column:
    return ratio_or_zero(c.tn, c.tn + c.fp)


def balanced_accuracy(c: Confusion) -> Column:
    return (recall(c) + specificity(c)) / 2


SCORERS: Mapping[str, Scorer] = {
    "accuracy": accuracy,
    "precision": precision,
    "recall": recall,
    "f1": f1,
}


def predicted_label(probability: Column, margin: float = 0.0) -> Column:
    """Return 1 where the probability exceeds 0.5 by more than ``margin``, otherwise 0."""
    return (probability - 0.5 > margin).cast("int")


def confusion_total() -> Column:
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def score_predictions(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    scorers: Mapping[str, Scorer] = SCORERS,
) -> DataFrame:
    """Aggregate ``label`` and ``prediction`` into confusion counts per group, and add one column per scorer."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    count_exprs = [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in cells.items()
    ]
    confusion = Confusion(*(F.col(name).cast("double") for name in cells))
    score_exprs = {name: scorer(confusion) for name, scorer in scorers.items()}
    return (
        predictions_df.groupBy(*group_cols).agg(*count_exprs).withColumns(score_exprs)
    )


def summarize_folds(
    fold_scores_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = tuple(SCORERS),
) -> DataFrame:
    """Aggregate scores per ``fold`` and ``side`` into one row per group, in the trial table format.

    Returns ``n_folds`` and, for each metric, the unweighted ``mean_test_*`` and ``mean_train_*`` and the
    population standard deviation ``std_test_*``. Scores are summed in fold order, so identical fold scores give
    bit-identical means and floating-point error cannot break ties between candidates.
    """
    sorted_df = fold_scores_df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, "fold"
    )

    def when_side(side: str, col_name: str) -> Column:
        return F.when(F.col("side") == side, F.col(col_name))

    return sorted_df.groupBy(*group_cols).agg(
        F.count(when_side("test", "fold")).alias("n_folds"),
        *[
            F.avg(when_side(side, name)).alias(f"mean_{side}_{name}")
            for side in ("test", "train")
            for name in metrics
        ],
        *[
            F.stddev_pop(when_side("test", name)).alias(f"std_test_{name}")
            for name in metrics
        ],
    )
