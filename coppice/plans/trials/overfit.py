"""Overfitting diagnostics for the trials of completed searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.trial_scores import SELECTION_CRITERIA, STUDY_KEYS, TEST_MEANS
from coppice.operators import diagnostics
from coppice.operators.ordered import with_position
from coppice.operators.selection import within_quota
from coppice.operators.statistics import melt
from coppice.plans.datasets import load_adaptive_trials
from coppice.plans.trials.selection import save_selection
from coppice.runtime import run_concurrently, resolve_output_dir
from coppice.sources.files import write_table


def family_counts(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """List each run's model families in order, with counts of failed, overfit and passing trials."""
    return diagnostics.family_counts(load_adaptive_trials(spark, data_dir, run))


def describe_gated_trials(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Summarise the scores of trials that meet the selection criteria, per model family across experiments."""
    return diagnostics.describe_scores(
        load_adaptive_trials(spark, data_dir, run).filter(SELECTION_CRITERIA.passes()),
        ["model"],
    )


def trial_series(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Return each study's train and test F1 in trial order, to show whether overfitting grows during the search."""
    return diagnostics.trial_series(load_adaptive_trials(spark, data_dir, run))


def melt_scores(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Unpivot each trial's train and test F1 to long format for grouped box plots."""
    trials = load_adaptive_trials(spark, data_dir, run)
    return melt(
        trials, ["trial_id", *STUDY_KEYS], ["mean_train_f1", "mean_test_f1"], "measure"
    )


def overfit_tradeoff(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Return each trial's test scores and its distance from the overfit threshold."""
    return diagnostics.overfit_tradeoff(load_adaptive_trials(spark, data_dir, run))


def overfit_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compute box plot statistics of each study's test scores, train F1 and overfit gap.

    Writes them to ``summary``, and also writes the ``trial_series`` and ``tradeoff`` reports.
    """
    output_path = resolve_output_dir(spark, output_dir, "overfit_analysis")
    trials = load_adaptive_trials(spark, data_dir, run)
    metric_cols = (*TEST_MEANS, "mean_train_f1", "overfit")
    actions = [
        lambda: write_table(
            diagnostics.score_boxes(trials, STUDY_KEYS, metric_cols),
            f"{output_path}/summary",
        ),
        lambda: write_table(
            diagnostics.trial_series(trials), f"{output_path}/trial_series"
        ),
        lambda: write_table(
            diagnostics.overfit_tradeoff(trials), f"{output_path}/tradeoff"
        ),
    ]
    return run_concurrently(spark, actions)[0]


def experiment_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Return each trial's index in the search, overfit zone, selection criteria result, rank and selected flag.

    Writes score ``distributions`` per model family, ``selected_models`` as CSV, and parameter ``slices`` for the
    XGBoost trials that meet the criteria.
    """
    output_path = resolve_output_dir(spark, output_dir, "experiment_review")
    trials = load_adaptive_trials(spark, data_dir, run)
    metric_cols = ("mean_train_f1", "mean_test_f1", "overfit")
    booster_params = {"XGBoost": diagnostics.TUNED_PARAMS["XGBoost"]}
    actions = [
        lambda: _assess_overfit(trials),
        lambda: write_table(
            diagnostics.score_boxes(trials, STUDY_KEYS, metric_cols),
            f"{output_path}/distributions",
        ),
        lambda: save_selection(trials, f"{output_path}/selected_models"),
        lambda: write_table(
            diagnostics.param_slices(trials, booster_params, SELECTION_CRITERIA),
            f"{output_path}/slices",
        ),
    ]
    return run_concurrently(spark, actions)[0]


def _assess_overfit(trials: DataFrame) -> DataFrame:
    meets_criteria = F.coalesce(SELECTION_CRITERIA.passes(), F.lit(False))
    score_cols = ("mean_train_f1", "mean_test_f1", "mean_test_accuracy", "overfit")
    robust_f1 = F.when(meets_criteria, SELECTION_CRITERIA.robust_f1())
    flagged = trials.select(
        "trial_id",
        *STUDY_KEYS,
        *score_cols,
        meets_criteria.alias("passes"),
        robust_f1.alias("robust_f1"),
    )
    indexed = with_position(flagged, STUDY_KEYS, ["trial_id"], "trial_index")
    ranked = with_position(
        indexed, STUDY_KEYS, [~F.col("passes"), -F.col("robust_f1"), "trial_id"]
    )
    return ranked.withColumn(
        "place", F.when(F.col("passes"), F.col("position") + 1)
    ).select(
        "trial_id",
        *STUDY_KEYS,
        "trial_index",
        *score_cols,
        diagnostics.overfit_zone().alias("zone"),
        "passes",
        "robust_f1",
        "place",
        within_quota().alias("selected"),
    )
