"""Jobs that compute metrics from cross-validation logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.columns import ratio_or_zero
from coppice.functions.metrics import (
    Confusion,
    Scorer,
    f1,
    confusion_total,
    score_predictions,
    specificity,
    summarize_folds,
)
from coppice.functions.trial_scores import (
    ROUNDING_MARGIN,
    SELECTION_CRITERIA,
    TEST_MEANS,
    TEST_STDS,
    with_overfit,
)
from coppice.operators import score_logs
from coppice.operators.statistics import describe_approximately
from coppice.operators.thresholds import best_thresholds, precision_recall_curves
from coppice.plans.datasets import load_labelled_census
from coppice.runtime import resolve_output_dir
from coppice.sources.files import write_table
from coppice.sources.tables import read_table


def matthews_correlation(c: Confusion) -> Column:
    marginal_product = (c.tp + c.fp) * (c.tp + c.fn) * (c.tn + c.fp) * (c.tn + c.fn)
    return ratio_or_zero(c.tp * c.tn - c.fp * c.fn, F.sqrt(marginal_product))


IMBALANCE_SCORERS: Mapping[str, Scorer] = {
    "f1": f1,
    "specificity": specificity,
    "correlation": matthews_correlation,
}


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "cv_predictions").select(
        *score_logs.PREDICTION_KEY, "side", "prediction"
    )
    return score_logs.join_prediction_labels(
        predictions, load_labelled_census(spark, data_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test confusion counts, accuracy, precision, recall and F1 for every logged fit."""
    return score_predictions(
        _load_labelled_predictions(spark, data_dir),
        ["eval_id", "model", "fold", "side"],
    )


def custom_scorers(
    spark: SparkSession,
    data_dir: str,
    scorers: Mapping[str, Scorer] = IMBALANCE_SCORERS,
) -> DataFrame:
    """Score each evaluation's pooled test predictions with custom named functions of the confusion counts."""
    held_out = _load_labelled_predictions(spark, data_dir).filter(
        F.col("side") == "test"
    )
    scored = score_predictions(held_out, ["eval_id", "model"], scorers).withColumn(
        "n", confusion_total()
    )
    unpivoted = scored.unpivot(
        ["eval_id", "model", "n"], [f"`{name}`" for name in scorers], "scorer", "score"
    )
    return unpivoted.select("eval_id", "model", "scorer", "n", "score")


def summarize_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trial row per logged evaluation and model, with fold means, standard deviations and the overfit flag."""
    summary = summarize_folds(
        classification_metrics(spark, data_dir), ["eval_id", "model"]
    )
    return with_overfit(summary, margin=ROUNDING_MARGIN).select(
        "eval_id",
        "model",
        "n_folds",
        *TEST_MEANS,
        *TEST_STDS,
        "mean_train_f1",
        "overfit",
        "overfit_flg",
    )


def decision_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_precision: float = SELECTION_CRITERIA.min_precision,
) -> DataFrame:
    """Select each evaluated model's threshold that maximizes held-out F1 with precision above ``min_precision``.

    Folds are pooled. The threshold and its metrics are null if no threshold qualifies. Writes the full
    precision-recall curves to ``curves``.
    """
    group_cols = ["eval_id", "model"]
    predictions = read_table(spark, data_dir, "cv_predictions").filter(
        F.col("side") == "test"
    )
    held_out = predictions.select(*score_logs.PREDICTION_KEY, "probability")
    scored = score_logs.join_prediction_labels(
        held_out, load_labelled_census(spark, data_dir), "probability"
    )
    path = f"{resolve_output_dir(spark, output_dir, 'decision_thresholds')}/curves"
    return best_thresholds(
        write_table(precision_recall_curves(scored, group_cols), path),
        group_cols,
        min_precision,
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of fold scores per trial and metric, using only the latest attempts."""
    return score_logs.summarize_fold_scores(read_table(spark, data_dir, "fold_scores"))


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest fold scores per model family, ``side`` and metric, with approximate quartiles."""
    scores = score_logs.get_latest_attempts(
        read_table(spark, data_dir, "fold_scores")
    ).dropna(subset="score")
    return describe_approximately(
        scores.withColumnRenamed("score", "value"), ["model", "side", "metric"]
    )
