"""Prediction curves of tree ensembles that regress y on x, evaluated on an evenly spaced probe grid.

A smaller ensemble is a prefix of a larger one with the same seed, so all sizes come from one fit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.learning.boosters import AdaBoost, GradientBoosting, NewtonBoosting
from coppice.learning.boosting import Booster, fit_boosters
from coppice.learning.design import Design
from coppice.learning.encoding import FeatureSpec
from coppice.learning.forest import DecisionTree, RandomForest, fit_forests
from coppice.operators.sampling import probe_grid
from coppice.operators.splits import make_train_only_split
from coppice.plans.datasets import load_finite_points
from coppice.runtime import materialize

ENSEMBLE_SIZES = [1, 2, 5, 10, 20, 50]


def tree_regressor(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Fit a regression tree and return the x range and mean y of each leaf, numbered from left to right."""
    design = _build_regression_design(spark, data_dir)
    tree = fit_forests(design, [DecisionTree(max_depth=max_depth)])
    leaf_assignments = tree.with_views(
        [view._replace(of_paths=True) for view in tree.views]
    ).score(design.rows)
    leaves = leaf_assignments.groupBy("fold", "scores").agg(
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.count("*").alias("n"),
        F.avg("label").alias("prediction"),
    )
    leaf_number = F.row_number().over(Window.partitionBy("fold").orderBy("x_min"))
    return leaves.select(leaf_number.alias("leaf"), "x_min", "x_max", "n", "prediction")


def bagging_seed_curves(
    spark: SparkSession, data_dir: str, max_depth: int = 3, max_samples: float = 0.01
) -> DataFrame:
    """Return the curves of six trees fit on small bootstrap samples, to show the variance that bagging reduces."""
    design = _build_regression_design(spark, data_dir)
    tree = RandomForest(
        n_estimators=1, max_depth=max_depth, max_features=None, max_samples=max_samples
    )
    scored = fit_forests(
        design, [replace(tree, seed=seed) for seed in range(1, 7)]
    ).score(_build_probe_grid(design))
    curves = scored.select(
        "probe", "x", F.posexplode("scores").alias("i", "prediction")
    )
    return curves.select((F.col("i") + 1).alias("seed"), "probe", "x", "prediction")


def forest_size_curves(
    spark: SparkSession, data_dir: str, max_depth: int = 3, max_samples: float = 0.01
) -> DataFrame:
    """Return the curve of every bagged tree for each ensemble size, with the ensemble mean as member 0."""
    design = _build_regression_design(spark, data_dir)
    forest = RandomForest(
        max_depth=max_depth, max_features=None, max_samples=max_samples
    )
    fitted = fit_forests(
        design, [replace(forest, n_estimators=size) for size in ENSEMBLE_SIZES]
    )
    tree_views = [
        fitted.views[0]._replace(first_member=i, end_member=i + 1)
        for i in range(max(ENSEMBLE_SIZES))
    ]
    scored = fitted.with_views([*fitted.views, *tree_views]).score(
        _build_probe_grid(design)
    )
    size_curves = _explode_by_size(
        scored.withColumn(
            "member_values",
            F.slice("scores", len(ENSEMBLE_SIZES) + 1, max(ENSEMBLE_SIZES)),
        )
    )
    return _explode_by_member(size_curves, _get_member_value(F.col("member"))).select(
        "size", "member", "probe", "x", "prediction"
    )


def adaboost_size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AdaBoost's weighted median prediction and the last tree's prediction for each ensemble size."""
    curves = _boosted_curves(
        _build_regression_design(spark, data_dir), AdaBoost(max_depth=3)
    )
    return curves.select("size", "probe", "x", "n_members", "prediction", "last_member")


def gboost_size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient boosting curve and the last tree's correction before shrinkage for each ensemble size."""
    curves = _boosted_curves(
        _build_regression_design(spark, data_dir), GradientBoosting()
    )
    return curves.select(
        "size", "probe", "x", "base_score", "prediction", "last_member"
    )


def newton_boost_size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second-order boosting curves for each ensemble size.

    Each tree's curve is the base score plus that tree's update. Member 0 is the full ensemble prediction.
    """
    booster = NewtonBoosting(max_depth=2)
    member_prediction = F.col("base_score") + booster.learning_rate * _get_member_value(
        F.col("member")
    )
    curves = _explode_by_member(
        _boosted_curves(_build_regression_design(spark, data_dir), booster),
        member_prediction,
    )
    return curves.select("size", "member", "probe", "x", "base_score", "prediction")


def _build_regression_design(spark: SparkSession, data_dir: str) -> Design:
    points = load_finite_points(spark, data_dir).select("x", F.col("y").alias("label"))
    return Design(
        make_train_only_split(points), FeatureSpec(numbers=("x",)), regression=True
    )


def _build_probe_grid(design: Design) -> DataFrame:
    return materialize(
        design.encoding.transform(
            probe_grid(design.rows, "x").withColumn("fold", F.lit(0))
        )
    )


def _boosted_curves(design: Design, booster: Booster) -> DataFrame:
    fitted = fit_boosters(
        design, [replace(booster, n_estimators=size) for size in ENSEMBLE_SIZES]
    )
    ensemble = fitted.ensembles.get((0, 0))
    n_members = F.least("size", F.lit(len(ensemble.roots) if ensemble else 0))
    return _explode_by_size(
        fitted.member_values(fitted.score(_build_probe_grid(design)))
    ).withColumns(
        {
            "base_score": F.lit(ensemble.base_score if ensemble else 0.0),
            "n_members": n_members,
            "last_member": _get_member_value(n_members),
        }
    )


def _explode_by_size(scored: DataFrame) -> DataFrame:
    exploded = scored.select(
        "*", F.posexplode(F.lit(ENSEMBLE_SIZES)).alias("i", "size")
    )
    return exploded.withColumn("prediction", F.get("scores", "i"))


def _explode_by_member(size_curves: DataFrame, member_prediction: Column) -> DataFrame:
    members = size_curves.withColumn("member", F.explode(F.sequence(F.lit(0), "size")))
    return members.withColumn(
        "prediction",
        F.when(F.col("member") > 0, member_prediction).otherwise(F.col("prediction")),
    )


def _get_member_value(member: Column) -> Column:
    return F.get("member_values", member - 1)
