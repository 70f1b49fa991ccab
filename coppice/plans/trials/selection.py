"""Ranking and model selection for completed trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.params import BOOSTING_PARAMS, param_columns, with_param_entries
from coppice.functions.trial_scores import (
    MEAN_SCORES,
    SELECTION_CRITERIA,
    STUDY_KEYS,
    TEST_MEANS,
    TEST_STDS,
)
from coppice.operators import diagnostics, selection
from coppice.plans.datasets import (
    load_adaptive_trials,
    load_grid_trials,
    read_run_table,
)
from coppice.runtime import run_concurrently, materialize, resolve_output_dir
from coppice.sources.files import write_experiment_csv, write_table, write_tables


def save_selection(trials: DataFrame, path: str) -> DataFrame:
    """Select trials by model family quota, write them as CSV with their parameters as columns, and return them."""
    selected = with_param_entries(selection.select_by_quota(trials)).select(
        "trial_id",
        *STUDY_KEYS,
        "place",
        *MEAN_SCORES,
        "overfit",
        "robust_f1",
        *param_columns(BOOSTING_PARAMS),
    )
    selected = materialize(selected)
    write_experiment_csv(selected, path)
    return selected


def model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Select each experiment's models for refinement.

    Models must meet the precision and overfit criteria, and are ranked by robust F1 within their family.
    Writes ``selected_models`` as CSV, and the reports ``passing_scores`` and ``shortlist``.
    """
    output_path = resolve_output_dir(spark, output_dir, "model_selection")
    trials = load_adaptive_trials(spark, data_dir, run)

    def write_reports() -> None:
        passing_scores = diagnostics.describe_scores(
            trials.filter(SELECTION_CRITERIA.passes()), STUDY_KEYS
        )
        write_tables(
            output_path,
            passing_scores=passing_scores,
            shortlist=top_k_per_family(spark, data_dir, run=run),
        )

    return run_concurrently(
        spark,
        [
            lambda: save_selection(trials, f"{output_path}/selected_models"),
            write_reports,
        ],
    )[0]


def top_k_per_family(
    spark: SparkSession, data_dir: str, k: int = 3, run: str | None = None
) -> DataFrame:
    """Return each study's top ``k`` passing trials by robust F1, with their margin over the minimum precision."""
    margin = (F.col("mean_test_precision") - SELECTION_CRITERIA.min_precision).alias(
        "precision_margin"
    )
    return selection.shortlist(load_adaptive_trials(spark, data_dir, run), k).select(
        *STUDY_KEYS,
        "place",
        "trial_id",
        "robust_f1",
        "overfit",
        "mean_test_precision",
        "mean_test_accuracy",
        margin,
    )


def best_trial(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Return each study's trial with the highest test F1 and its tie count, ignoring the selection criteria."""
    return selection.best_trials(load_adaptive_trials(spark, data_dir, run))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each refined experiment improved on its parent's robust F1, precision and overfit gap."""
    return selection.compare_with_parents(
        read_run_table(spark, data_dir, "experiments"),
        load_adaptive_trials(spark, data_dir),
    )


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every grid candidate within its search on each of the four test metrics."""
    return selection.rank_trials(load_grid_trials(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each grid experiment's top ``k`` candidates across model families, excluding those that overfit."""
    return selection.leaderboard(load_grid_trials(spark, data_dir), k).select(
        "experiment_id",
        "place",
        "trial_id",
        "model",
        "params",
        "mean_test_f1",
        "std_test_f1",
        "overfit",
    )


def metric_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each grid experiment's best non-overfit candidate per metric, and write the results to ``winners``."""
    winners = selection.metric_winners(load_grid_trials(spark, data_dir)).select(
        *("experiment_id", "metric_winner", "trial_id", "model"),
        *TEST_MEANS,
        *TEST_STDS,
        *("params", "mean_train_f1", "overfit"),
    )
    report = with_param_entries(winners).select(*winners.columns, *param_columns())
    return write_table(
        report, f"{resolve_output_dir(spark, output_dir, 'metric_winners')}/winners"
    ).select(*winners.columns)


def winner_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation across folds of all four metrics for each metric's best candidate."""
    return diagnostics.winner_matrices(
        selection.metric_winners(load_grid_trials(spark, data_dir))
    )
