"""Streaming jobs for model scoring, trial leaderboards and evaluation metrics.

Late data is never dropped, so there are no watermarks: every aggregate is a count or a maximum, which is independent
of arrival order. Rerun a job with the same ``output_dir`` to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.metrics import predicted_label, score_predictions
from coppice.functions.trial_scores import (
    OBJECTIVE,
    ROUNDING_MARGIN,
    STUDY_KEYS,
    with_overfit,
)
from coppice.learning.stored import DECISION_MARGIN, score_with_stored_models
from coppice.operators.score_logs import (
    FOLD_SCORE_KEY,
    PREDICTION_KEY,
    join_prediction_labels,
    get_latest_attempts,
)
from coppice.plans.datasets import load_labelled_census, load_stored_models
from coppice.runtime import materialize, resolve_output_dir, get_shuffle_partitions
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.tables import FEATURES, read_table
from coppice.streaming.upserts import stream_table, upsert_available


def stream_score_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Score incoming records with the latest stored classifier and upsert the latest score for each person."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_score_prospects")
    latest_model = (
        load_stored_models(spark, data_dir, "classify")
        .orderBy(F.desc("model_id"))
        .limit(1)
    )
    scored = score_with_stored_models(
        stream_table(spark, data_dir, "prospects", job_dir, n_batches),
        latest_model,
        FEATURES,
    )
    latest_record = F.max(
        F.struct(
            "recorded_at", "record_id", "model_id", F.col("score").alias("probability")
        )
    )
    latest_scores = (
        scored.groupBy("person_id")
        .agg(latest_record.alias("latest"))
        .select("person_id", "latest.*")
    )
    latest_scores = latest_scores.withColumn(
        "prediction", predicted_label(F.col("probability"), DECISION_MARGIN)
    )
    return upsert_available(
        latest_scores.drop("recorded_at"),
        KeyedTable(spark, f"{job_dir}/scores", ["person_id"]),
    )


def stream_best_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Maintain a leaderboard with the trial count, overfit count and current best trial of each running study."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_best_trial")
    trials = with_overfit(stream_table(spark, data_dir, "trials", job_dir, n_batches))
    ranking_key = F.when(
        F.col(OBJECTIVE).isNotNull(), F.struct(-F.col(OBJECTIVE), "trial_id")
    )
    leaderboard = trials.groupBy(*STUDY_KEYS).agg(
        F.count("*").alias("n_trials"),
        F.count(OBJECTIVE).alias("n_scored"),
        F.count_if("overfit_flg").alias("n_overfit"),
        F.min(ranking_key)["trial_id"].alias("best_trial_id"),
        F.max(OBJECTIVE).alias("best_f1"),
    )
    return upsert_available(
        leaderboard, KeyedTable(spark, f"{job_dir}/scoreboard", STUDY_KEYS)
    )


def stream_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Maintain daily held-out metrics for each base model from a stream of cross-validation predictions."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_prediction_metrics")
    held_out = stream_table(
        spark, data_dir, "cv_predictions", job_dir, n_batches
    ).filter(F.col("side") == "test")
    predictions = held_out.select(
        *PREDICTION_KEY, "prediction", F.to_date("scored_at").alias("day")
    )
    # Partition and sort the labels by the join key once, so each micro-batch shuffles only its own rows.
    labels = load_labelled_census(spark, data_dir).select("row_id", "label")
    labels = (
        labels.repartition(get_shuffle_partitions(spark), "row_id")
        .sortWithinPartitions("row_id")
        .persist()
    )
    try:
        metrics = score_predictions(
            join_prediction_labels(predictions, labels), ["day", "model"]
        )
        return upsert_available(
            metrics, KeyedTable(spark, f"{job_dir}/metrics", ["day", "model"])
        )
    finally:
        labels.unpersist()


def stream_fold_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Aggregate streamed fold scores into trial rows, recompute them after reruns, and flag completed trials."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_fold_summary")
    planned_folds = read_table(spark, data_dir, "experiments").select(
        "experiment_id", "cv_folds"
    )
    f1_scores = stream_table(spark, data_dir, "fold_scores", job_dir, n_batches).filter(
        F.col("metric") == "f1"
    )
    folds_table = KeyedTable(spark, f"{job_dir}/folds", FOLD_SCORE_KEY)

    def recompute_trials(changed_folds: DataFrame, batch_id: int) -> DataFrame:
        changed_folds = materialize(changed_folds)
        folds_table.upsert(changed_folds, version=batch_id)
        # Running trials have nearby ids, so this range predicate lets the scan skip the files of completed trials.
        in_id_range = F.col("trial_id").between(
            *changed_folds.agg(F.min("trial_id"), F.max("trial_id")).first()
        )
        updated_trials = _build_trial_rows(
            folds_table.read()
            .filter(in_id_range)
            .join(changed_folds, "trial_id", "left_semi"),
            planned_folds,
        )
        # A rerun may log a fold under a different study, so all rows of a trial are replaced together.
        return updated_trials.groupBy("trial_id").agg(
            F.collect_list(F.struct("*")).alias("studies")
        )

    trials_table = KeyedTable(spark, f"{job_dir}/trials", ["trial_id"])
    return upsert_available(
        get_latest_attempts(f1_scores), trials_table, recompute_trials
    ).select(F.inline("studies"))


def _build_trial_rows(folds: DataFrame, planned_folds: DataFrame) -> DataFrame:
    def score_for_side(side: str) -> Column:
        return F.when(F.col("side") == side, F.col("score"))

    summary = folds.groupBy(*STUDY_KEYS, "trial_id").agg(
        *[
            F.count(score_for_side(side)).alias(f"n_{side}_folds")
            for side in ("test", "train")
        ],
        *[
            F.avg(score_for_side(side)).alias(f"mean_{side}_f1")
            for side in ("test", "train")
        ],
    )
    is_complete = F.col("n_test_folds").eqNullSafe(F.col("cv_folds")) & (
        F.col("n_train_folds") == F.col("n_test_folds")
    )
    flagged = with_overfit(summary, margin=ROUNDING_MARGIN).join(
        planned_folds, "experiment_id", "left"
    )
    return flagged.select(
        *summary.columns,
        is_complete.alias("complete"),
        F.when(is_complete, F.col("overfit_flg")).alias("overfit_flg"),
    )
