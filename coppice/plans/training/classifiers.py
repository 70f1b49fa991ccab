"""Jobs that train and score individual classifiers on a stratified holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.metrics import predicted_label
from coppice.learning.boosters import AdaBoost, GradientBoosting, NewtonBoosting
from coppice.learning.design import Design, Learner, fit
from coppice.learning.forest import DecisionTree, RandomForest, fit_forests
from coppice.learning.validation import holdout_accuracy
from coppice.operators.splits import make_holdout_split
from coppice.plans.datasets import (
    ALL_INPUTS,
    TEXT_INPUTS,
    holdout_design,
    load_labelled_census,
    select_model_columns,
    load_census,
)
from coppice.runtime import run_concurrently, materialize


def holdout_output_columns(score_name: str = "probability") -> list[Column]:
    """Return the output columns of a holdout job for rows scored by a single learner."""
    score = F.col("scores")[0]
    split = F.col("side").alias("split")
    return [
        F.col("row_id"),
        F.col("label"),
        split,
        score.alias(score_name),
        predicted_label(score).alias("prediction"),
    ]


def _fit_and_score(
    design: Design, learner: Learner, score_name: str = "probability"
) -> DataFrame:
    return (
        fit(design, [learner])
        .score(design.rows)
        .select(*holdout_output_columns(score_name))
    )


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test rows with one fully grown tree, the baseline for the ensembles."""
    design = holdout_design(load_labelled_census(spark, data_dir), TEXT_INPUTS)
    tree = fit_forests(design, [DecisionTree()])
    (view,) = tree.views
    scored = tree.with_views([view, view._replace(of_paths=True)]).score(design.rows)
    return scored.select(
        *holdout_output_columns(), F.col("scores")[1].cast("bigint").alias("leaf")
    )


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test rows with a random forest of 100 fully grown trees."""
    return _fit_and_score(
        holdout_design(load_labelled_census(spark, data_dir), TEXT_INPUTS),
        RandomForest(),
    )


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test rows by the weighted vote of 50 AdaBoost stumps."""
    return _fit_and_score(
        holdout_design(load_labelled_census(spark, data_dir), TEXT_INPUTS),
        AdaBoost(),
        "vote",
    )


def gboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test rows with 100 gradient-boosted trees of depth 3."""
    return _fit_and_score(
        holdout_design(load_labelled_census(spark, data_dir), TEXT_INPUTS),
        GradientBoosting(),
    )


def native_split_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score train and test rows with a second-order booster that uses native categorical splits."""
    return _fit_and_score(
        holdout_design(load_census(spark, data_dir), ALL_INPUTS),
        NewtonBoosting(level_sets=True),
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of a tree, a forest and three boosters with default settings on the same split."""
    rows = make_holdout_split(
        select_model_columns(load_labelled_census(spark, data_dir), ALL_INPUTS)
    )
    one_hot_learners = {
        "tree": DecisionTree(),
        "forest": RandomForest(),
        "adaboost": AdaBoost(),
        "gradient_boosting": GradientBoosting(),
    }
    native_learners = {"native_booster": NewtonBoosting(level_sets=True)}

    def evaluate_learners(design: Design, learners: dict[str, Learner]) -> DataFrame:
        return holdout_accuracy(
            fit(design, list(learners.values())).score(design.side("test")),
            list(learners),
        )

    one_hot_results, native_results, n_train = run_concurrently(
        spark,
        [
            lambda: materialize(
                evaluate_learners(
                    Design(rows.drop(*ALL_INPUTS.numbers), TEXT_INPUTS),
                    one_hot_learners,
                )
            ),
            lambda: materialize(
                evaluate_learners(Design(rows, ALL_INPUTS), native_learners)
            ),
            rows.filter(F.col("side") == "train").count,
        ],
    )
    n_train_col = F.lit(n_train).cast("bigint").alias("n_train")
    return one_hot_results.unionByName(native_results).select(
        "model", n_train_col, "n_test", "n_correct", "accuracy"
    )
