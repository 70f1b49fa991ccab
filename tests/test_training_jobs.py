"""Tests for jobs with no SQL equivalent, validated using held-out metrics and invariants across output rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from coppice.plans.data.sampling import stratified_split
from coppice.plans.datasets import (
    TEXT_INPUTS,
    load_distinct_prospects,
    load_finite_points,
    load_labelled_census,
)
from coppice.plans.search import spaces
from coppice.plans.training import classifiers, neighbors, production, regression
from coppice.sources.tables import TEXT_FEATURES, read_table
from tests import brute_force


def held_out_f1(rows):
    test_rows = rows[rows.split == "test"]
    return (
        2
        * (test_rows.label * test_rows.prediction).sum()
        / (test_rows.label + test_rows.prediction).sum()
    )


@pytest.mark.parametrize(
    "job, least_f1",
    [
        (classifiers.forest_classifier, 0.60),
        (classifiers.adaboost_classifier, 0.60),
        (classifiers.gboost_classifier, 0.65),
        (classifiers.native_split_booster, 0.68),
    ],
)
def test_classifiers_exceed_minimum_held_out_f1(spark, medium_data, job, least_f1):
    predictions = job(spark, medium_data).toPandas()
    assert predictions.row_id.is_unique and held_out_f1(predictions) > least_f1


def test_leaf_probability_equals_training_positive_rate(spark, medium_data):
    predictions = classifiers.tree_classifier(spark, medium_data).toPandas()
    positive_rates = (
        predictions[predictions.split == "train"].groupby("leaf").label.mean()
    )
    np.testing.assert_allclose(
        predictions.probability, positive_rates[predictions.leaf], atol=1e-12
    )
    assert held_out_f1(predictions) > 0.58


def test_all_ensembles_outperform_single_tree(spark, medium_data):
    metrics = (
        classifiers.compare_model_families(spark, medium_data)
        .toPandas()
        .set_index("model")
    )
    assert len(metrics) == 5 and metrics.n_test.nunique() == 1
    assert metrics.accuracy.idxmin() == "tree" and metrics.accuracy.min() > 0.8


def test_model_round_trip_preserves_prospect_scores(spark, small_data):
    scores = production.model_roundtrip(spark, small_data).join(
        load_distinct_prospects(spark, small_data), "record_id"
    )
    scores = scores.toPandas()
    assert (
        scores.probability_fitted.equals(scores.probability_loaded)
        and 0.05 < scores.prediction.mean() < 0.3
    )
    assert scores.groupby(list(TEXT_FEATURES)).probability_loaded.nunique().max() == 1


def test_approx_neighbors_closely_match_brute_force(spark, small_data):
    matches = (
        neighbors.approx_neighbors(spark, small_data)
        .orderBy("record_id", "place")
        .toPandas()
    )
    census = load_labelled_census(spark, small_data).orderBy("row_id").toPandas()
    prospects = (
        load_distinct_prospects(spark, small_data).orderBy("record_id").toPandas()
    )
    distances = np.sqrt(brute_force.squared_distances(prospects, census, TEXT_INPUTS))
    neighbor_indices = np.searchsorted(census.row_id, matches.row_id).reshape(-1, 3)
    np.testing.assert_allclose(
        matches.distance,
        np.take_along_axis(distances, neighbor_indices, axis=1).ravel(),
    )
    assert (matches.distance == np.sort(distances)[:, :3].ravel()).mean() > 0.98


@pytest.fixture(scope="module")
def points(spark, medium_data):
    return load_finite_points(spark, medium_data).toPandas()


def curve_r2_score(curve, points):
    nearest_probe = np.rint(99 * (points.x - points.x.min()) / np.ptp(points.x)).astype(
        int
    )
    return (
        1
        - np.mean(
            (points.y - curve.sort_values("probe").prediction.to_numpy()[nearest_probe])
            ** 2
        )
        / points.y.var()
    )


def test_regression_leaves_partition_the_points(spark, medium_data, points):
    leaves = regression.tree_regressor(spark, medium_data).orderBy("leaf").toPandas()
    targets_by_leaf = [
        points.y[points.x.between(leaf.x_min, leaf.x_max)]
        for leaf in leaves.itertuples()
    ]
    assert (
        leaves.n.tolist() == [*map(len, targets_by_leaf)]
        and leaves.n.sum() == len(points)
        and len(leaves) == 8
    )
    np.testing.assert_allclose(leaves.prediction, [y.mean() for y in targets_by_leaf])


def test_bagging_averages_members_and_outperforms_single_trees(
    spark, medium_data, points
):
    seed_curves = regression.bagging_seed_curves(spark, medium_data).toPandas()
    r2_scores = [
        curve_r2_score(curve, points) for _, curve in seed_curves.groupby("seed")
    ]
    curves = (
        regression.forest_size_curves(spark, medium_data)
        .toPandas()
        .sort_values(["size", "probe"])
    )
    forests = curves[curves.member == 0]
    trees = curves[curves.member > 0]
    np.testing.assert_allclose(
        forests.prediction, trees.groupby(["size", "probe"]).prediction.mean()
    )
    assert len(set(r2_scores)) == 6 and min(r2_scores) >= 0.5
    assert max(r2_scores) < curve_r2_score(forests[forests["size"] == 50], points)


def test_boosted_curves_are_consistent_with_member_predictions(
    spark, medium_data, points
):
    adaboost = regression.adaboost_size_curves(spark, medium_data).toPandas()
    gradient = regression.gboost_size_curves(spark, medium_data).toPandas()
    newton = (
        regression.newton_boost_size_curves(spark, medium_data)
        .toPandas()
        .sort_values(["size", "probe"])
    )
    assert adaboost.query("size == 1").eval("prediction == last_member").all()
    np.testing.assert_allclose(
        gradient.query("size == 1").eval("prediction - 0.1 * last_member"),
        points.y.mean(),
    )
    steps = newton.query("member > 0").eval("step = prediction - base_score")
    totals = newton.query("member == 0")
    np.testing.assert_allclose(
        totals.prediction, points.y.mean() + steps.groupby(["size", "probe"]).step.sum()
    )
    assert all(
        curve_r2_score(curves.query("size == 50"), points) > 0.93
        for curves in (adaboost, gradient, totals)
    )


@pytest.mark.parametrize("job", [spaces.sample_space, spaces.propose_trials])
def test_sampled_values_are_within_search_space(spark, medium_data, job):
    search_spaces_df = read_table(spark, medium_data, "search_spaces")
    samples = (
        job(spark, medium_data)
        .join(search_spaces_df, ["experiment_id", "model", "param"])
        .toPandas()
    )
    numeric = samples.dropna(subset="number_value")
    categorical = samples.dropna(subset="choice_index")
    assert len(numeric) + len(categorical) == len(samples) > 0
    assert numeric.number_value.between(numeric.low, numeric.high).all()
    assert (numeric.query("param_type == 'int'").number_value % 1 == 0).all()
    assert (categorical.choice_index < categorical.choices.map(len)).all()
