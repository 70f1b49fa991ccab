"""Precision-recall curves over every distinct probability, and decision threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.metrics import Confusion, f1, precision, recall
from coppice.operators.ordered import OrderedGroups, total
from coppice.runtime import materialize


def precision_recall_curves(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts and metrics per group and ``threshold``, predicting 1 where ``probability >= threshold``.

    Rows are pre-aggregated by probability, and the cumulative sums of a large group are distributed across tasks.
    """
    by_threshold = scored.groupBy(*group_cols, F.col("probability").alias("threshold"))
    by_threshold = materialize(
        by_threshold.agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
    )
    cumulative = OrderedGroups(
        by_threshold, group_cols, [-F.col("threshold")]
    ).annotate(
        by_threshold,
        before={"rows_above": total("rows"), "positives_above": total("positives")},
        overall={"n": total("rows"), "n_positive": total("positives")},
    )
    tp = F.col("positives_above") + F.col("positives")
    fp = F.col("rows_above") + F.col("rows") - tp
    fn = F.col("n_positive") - tp
    confusion = Confusion(tp, fp, fn, F.col("n") - tp - fp - fn)
    metric_cols = [
        scorer(confusion).alias(scorer.__name__) for scorer in (precision, recall, f1)
    ]
    return cumulative.select(
        *group_cols,
        "n",
        "n_positive",
        "positives",
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        *metric_cols,
    )


def best_thresholds(
    curves: DataFrame, group_cols: Sequence[str], min_precision: float
) -> DataFrame:
    """Select each group's best-F1 threshold with precision above ``min_precision``, and compute ``average_precision``.

    Ties are broken by the highest threshold.
    """
    curve_point = F.struct("f1", "threshold", "tp", "fp", "precision", "recall")
    summary = curves.groupBy(*group_cols, "n", "n_positive").agg(
        F.max(F.when(F.col("precision") > min_precision, curve_point)).alias("best"),
        F.try_divide(
            F.sum(F.col("precision") * F.col("positives")), F.col("n_positive")
        ).alias("average_precision"),
    )
    best_cols = [
        f"best.{name}"
        for name in ("threshold", "tp", "fp", "precision", "recall", "f1")
    ]
    return summary.select(
        *group_cols, "n", "n_positive", *best_cols, "average_precision"
    )
