from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coppice.learning import boosting, forest
from coppice.learning.boosters import AdaBoost, GradientBoosting, NewtonBoosting
from coppice.learning.branches import Trunks, ForestView
from coppice.learning.design import Design, fit
from coppice.learning.encoding import FeatureSpec
from coppice.learning.forest import DecisionTree, RandomForest
from coppice.learning.neighbors import NearestNeighbors
from coppice.learning.trees import shards
from coppice.learning.validation import evaluate
from coppice.operators.splits import expand_kfold_splits, make_train_only_split
from coppice.runtime import get_shared_dir
from tests import brute_force
from tests.support import PEOPLE_INPUTS, frame, make_people, collect_scores

PEOPLE = make_people(600).sort_values("row_id", ignore_index=True)
SPLITS = brute_force.all_splits(PEOPLE, PEOPLE_INPUTS)


@pytest.fixture(scope="module", params=["label", "value"])
def task(spark, request):
    """Return a Design over all of PEOPLE and its classification or regression targets."""
    df = frame(spark, PEOPLE).withColumn("label", F.col(request.param))
    design = Design(
        make_train_only_split(df), PEOPLE_INPUTS, regression=request.param == "value"
    )
    return design, PEOPLE[request.param].to_numpy(float)


def fitted_scores(design, *learners):
    return collect_scores(fit(design, learners).score(design.rows))


def tiny_design(spark, regression=False, **columns):
    df = frame(spark, pd.DataFrame(columns).rename_axis("row_id").reset_index())
    return Design(
        make_train_only_split(df),
        FeatureSpec.by_type(df, [name for name in columns if name != "label"]),
        regression,
    )


def test_trees_match_exhaustive_search(task):
    design, target = task
    expected = np.column_stack(
        [brute_force.tree(SPLITS, target, depth) for depth in (1, 3)]
    )
    np.testing.assert_allclose(
        fitted_scores(design, DecisionTree(max_depth=1), DecisionTree(max_depth=3)),
        expected,
    )


def test_gradient_boosting_matches_reference(task):
    design, target = task
    boosters = [
        GradientBoosting(n_estimators=n_trees, max_depth=2) for n_trees in (8, 3)
    ]
    expected = [
        brute_force.gradient_boosting(SPLITS, target, design.regression, booster)
        for booster in boosters
    ]
    np.testing.assert_allclose(fitted_scores(design, *boosters).T, expected, rtol=1e-7)


@pytest.mark.parametrize("level_sets", [False, True])
def test_newton_boosting_matches_reference(task, level_sets):
    design, target = task
    booster = NewtonBoosting(
        n_estimators=5,
        max_depth=3,
        gamma=2,
        level_sets=level_sets,
        reg_lambda=1 - level_sets,
    )
    booster = replace(booster, min_child_weight=1e-6 if level_sets else 3)
    splits = brute_force.all_splits(PEOPLE, PEOPLE_INPUTS, level_sets)
    expected = brute_force.newton_boosting(splits, target, design.regression, booster)
    np.testing.assert_allclose(
        fitted_scores(design, booster)[:, 0], expected, rtol=1e-7
    )


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_adaboost_matches_reference(task):
    design, label = task
    boosters = [
        AdaBoost(n_estimators=12),
        AdaBoost(n_estimators=4, max_depth=2, learning_rate=0.5),
    ]
    expected = [
        brute_force.adaboost_votes(SPLITS, label, booster) for booster in boosters
    ]
    np.testing.assert_allclose(fitted_scores(design, *boosters).T, expected, atol=1e-8)


@pytest.mark.parametrize("task", ["value"], indirect=True)
def test_adaboost_regression_weights_trees_by_loss_and_predicts_weighted_median(task):
    design, target = task
    fitted = fit(design, [AdaBoost(n_estimators=6, max_depth=3)])
    scored_pdf = (
        fitted.member_values(fitted.score(design.rows)).toPandas().sort_values("row_id")
    )
    predictions = np.stack(scored_pdf.member_values)
    tree_weights = fitted.ensembles[0, 0].weights
    sample_weights = np.ones(len(target))
    for tree_predictions, tree_weight in zip(predictions.T, tree_weights):
        loss = (
            np.abs(target - tree_predictions) / np.abs(target - tree_predictions).max()
        )
        beta = np.average(loss, weights=sample_weights) / (
            1 - np.average(loss, weights=sample_weights)
        )
        assert tree_weight == pytest.approx(np.log(1 / beta))
        sample_weights *= beta ** (1 - loss)
    median = np.stack(scored_pdf.scores)
    assert ((predictions <= median) @ tree_weights >= tree_weights.sum() / 2).all()
    assert ((predictions < median) @ tree_weights < tree_weights.sum() / 2).all()


def test_forest_score_is_mean_of_distinct_trees(task):
    design, _ = task
    fitted = fit(design, [RandomForest(n_estimators=7)])
    tree_views = [ForestView(0, i, i + 1, 30) for i in range(7)]
    scores = collect_scores(
        fitted.with_views([*fitted.views, *tree_views]).score(design.rows)
    )
    np.testing.assert_allclose(scores[:, 0], scores[:, 1:].mean(axis=1))
    assert np.unique(scores[:, 1:], axis=1).shape[1] == 7


def test_forests_sharing_trees_match_separate_fits(task):
    design, _ = task
    small = RandomForest(n_estimators=3, max_depth=2)
    large = RandomForest(n_estimators=9)
    np.testing.assert_array_equal(
        fitted_scores(design, large, small)[:, 1], fitted_scores(design, small)[:, 0]
    )


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_feature_subsampling_still_grows_trees_fully(task):
    design, _ = task
    features = [*PEOPLE_INPUTS.text, *PEOPLE_INPUTS.numbers]
    group_positive_rate = PEOPLE.groupby(features, dropna=False).label.transform("mean")
    scores = fitted_scores(design, DecisionTree(), DecisionTree(max_features="log2"))
    np.testing.assert_allclose(scores.T, [group_positive_rate] * 2, atol=1e-12)


@pytest.mark.parametrize("target", ["label", "value"])
def test_partitioned_training_matches_in_task_training(
    spark, limits, monkeypatch, target
):
    df = expand_kfold_splits(frame(spark, PEOPLE), 2).withColumn("label", F.col(target))
    design = Design(df, PEOPLE_INPUTS, regression=target == "value")
    learners = [
        GradientBoosting(n_estimators=3, subsample=0.7),
        NewtonBoosting(n_estimators=3, max_depth=3, level_sets=True, subsample=0.4),
        NewtonBoosting(n_estimators=12, max_depth=1),
        AdaBoost(n_estimators=3, max_depth=2),
        DecisionTree(),
        RandomForest(n_estimators=3, max_samples=0.8),
        RandomForest(n_estimators=2, max_samples=0.8, max_depth=2),
        RandomForest(n_estimators=2, max_features="log2", max_depth=1),
    ]
    monkeypatch.setattr(boosting, "SEARCH_FITS", 1)
    in_task_scores = fitted_scores(design, *learners)
    with limits(taskRows=100, broadcastBytes=200_000):
        np.testing.assert_array_equal(fitted_scores(design, *learners), in_task_scores)


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_partitioned_boosting_recovers_from_cache_eviction(spark, monkeypatch, task):
    design, _ = task
    booster = GradientBoosting(n_estimators=5, max_depth=1, subsample=0.5)
    expected = fitted_scores(design, booster)

    def evict_cache_and_grow(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                cached_rdd.id(), True
            )
        shards.grow_on_shards(*args)

    monkeypatch.setattr(boosting, "grow_on_shards", evict_cache_and_grow)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 3)
    np.testing.assert_array_equal(fitted_scores(design, booster), expected)


@pytest.mark.parametrize("family", [GradientBoosting, NewtonBoosting, AdaBoost])
def test_single_booster_merges_histograms_from_multiple_shards(
    monkeypatch, task, family
):
    original_merge, shard_counts = shards._merge, []

    def spy_merge(partials):
        shard_counts.append(sum(len(keys) > 0 for ((keys, _),) in partials))
        return original_merge(partials)

    monkeypatch.setattr(shards, "_merge", spy_merge)
    fit(task[0], [family(n_estimators=2, max_depth=1)])
    assert shard_counts == [shards.MIN_SHARDS] * 2


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_growing_wide_tree_level_in_multiple_passes_gives_same_tree(limits, task):
    booster = NewtonBoosting(n_estimators=1, max_depth=4, level_sets=True)
    with limits(broadcastBytes=70_000):
        multi_pass_scores = fitted_scores(task[0], booster)
    np.testing.assert_array_equal(multi_pass_scores, fitted_scores(task[0], booster))


def test_single_tree_is_trained_across_multiple_tasks(task):
    assert fit(task[0], [DecisionTree()]).branches.count() >= forest.MIN_TASKS


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_deep_forest_scores_are_independent_of_size_limits(limits, task):
    design, _ = task
    forests = [RandomForest(n_estimators=12)]
    expected = collect_scores(fit(design, forests).score(design.rows))
    with limits(taskRows=300):
        fitted = fit(design, forests)
    assert [len(bundle.members) for bundle in fitted.trunks.bundles] == [1] * 12
    np.testing.assert_array_equal(collect_scores(fitted.score(design.rows)), expected)
    with limits(broadcastBytes=10_000):
        np.testing.assert_array_equal(
            collect_scores(fitted.score(design.rows)), expected
        )


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_max_trunks_also_applies_to_small_tables(task):
    trunks = fit(task[0], [RandomForest(n_estimators=12, max_trunks=3)]).trunks
    assert len(trunks.bundles) == 3 and not trunks.are_bare


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_large_table_is_replicated_per_trunk_not_per_tree(limits, task):
    design, label = task
    with limits(taskRows=300):
        fitted = fit(design, [RandomForest(n_estimators=12, max_trunks=3)])
        shallow = fit(
            design, [RandomForest(n_estimators=12, max_trunks=3, max_depth=2)]
        )
    assert fitted.trunks.send(design.rows.select("fold", "codes")).count() <= 3 * len(
        label
    )
    assert (len(shallow.trunks.bundles), shallow.trunks.n_tasks) == (12, 0)
    tree_views = [ForestView(0, i, i + 1, 30) for i in range(12)]
    scores = collect_scores(
        fitted.with_views([*fitted.views, *tree_views]).score(design.rows)
    )
    np.testing.assert_allclose(scores[:, 0], scores[:, 1:].mean(axis=1))
    assert (
        np.unique(scores[:, 1:], axis=1).shape[1] == 12
        and ((scores[:, 0] > 0.5) == label).mean() > 0.9
    )


def test_hyperparameter_search_trains_and_scores_trees_in_batches(
    spark, limits, monkeypatch
):
    design = Design(expand_kfold_splits(frame(spark, PEOPLE), 2), PEOPLE_INPUTS)
    n_cores = spark.sparkContext.defaultParallelism
    forests = [
        RandomForest(n_estimators=n_cores, max_depth=4, max_features=strategy)
        for strategy in ("sqrt", "log2", None)
    ]
    expected = fitted_scores(design, *forests)
    original_send = Trunks.send
    task_counts = []

    def spy_send(trunks, *args):
        task_counts.append(trunks.n_tasks)
        return original_send(trunks, *args)

    monkeypatch.setattr(forest, "_WALKS_PER_BUNDLE", 1)
    with limits(taskRows=400):
        fitted = fit(design, forests)
    monkeypatch.setattr(Trunks, "send", spy_send)
    np.testing.assert_array_equal(collect_scores(fitted.score(design.rows)), expected)
    assert task_counts == [2 * n_cores] * 6


def test_frequent_value_uses_one_bin_without_reducing_bin_count(spark):
    values = np.concatenate([np.zeros(50_000), np.arange(1, 3001), np.full(400, 1500)])
    (edges,) = tiny_design(spark, x=values, label=0).encoding.edges[0]
    assert (
        254 <= len(edges) <= 255
        and {0.5, 1499.5, 1500.5} <= set(edges)
        and np.diff(edges).max() <= 12
    )


def test_high_cardinality_column_does_not_prevent_broadcasting_other_lookups(
    spark, limits
):
    ids = np.arange(6000)
    design = tiny_design(
        spark,
        wide=np.where(ids % 3, ids, 0).astype(str),
        narrow=(ids % 2).astype(str),
        label=0,
    )
    with limits(broadcastBytes=10_000):
        encoded_df = design.encoding.transform(design.raw_rows)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)
    assert dict(encoded_df.select("row_id", "codes").collect()) == dict(
        design.rows.select("row_id", "codes").collect()
    )


def test_vocabulary_too_large_to_broadcast_keeps_all_categories(spark, limits):
    ids = np.arange(40_000)
    with limits(broadcastBytes=10_000, sliceRows=5_000):
        design = tiny_design(
            spark, name=[f"n{i:05d}" for i in ids], label=(ids == 39_998).astype(int)
        )
        scores = fitted_scores(
            design, DecisionTree(), GradientBoosting(n_estimators=1, max_depth=2)
        )
    assert design.encoding.n_levels == {0: [40_000]}
    assert np.argwhere(scores > 0.5).tolist() == [[39_998, 0], [39_998, 1]]


@pytest.mark.parametrize("task", ["label"], indirect=True)
def test_evaluation_scores_each_row_once(task, capsys):
    design, _ = task
    evaluate(design, fit(design, [AdaBoost(n_estimators=2)])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_fit_is_independent_of_held_out_rows_and_partitioning(spark):
    people = PEOPLE.assign(
        fold=np.int32(0), side=np.where(PEOPLE.index % 3 == 0, "test", "train")
    )
    is_train = people.side == "train"
    perturbed = people.assign(
        label=1 - people.label, age=people.age * 7, job="acrobat"
    ).where(~is_train, people)
    learners = [
        RandomForest(n_estimators=5),
        NewtonBoosting(n_estimators=5, subsample=0.8, level_sets=True),
        NearestNeighbors(),
    ]
    feature_spec = replace(PEOPLE_INPUTS, max_bins=8)
    before = fitted_scores(Design(frame(spark, people), feature_spec), *learners)
    after = fitted_scores(
        Design(frame(spark, perturbed.iloc[::-1]).repartition(5), feature_spec),
        *learners,
    )
    np.testing.assert_array_equal(before[is_train], after[is_train])


def test_rows_are_stored_once_regardless_of_fold_count(spark):
    people_df = frame(spark, make_people(20_000))
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)

    def measure_stored_bytes(n_folds):
        existing_paths = set(shared_dir.iterdir())
        design = Design(expand_kfold_splits(people_df, n_folds), PEOPLE_INPUTS)
        n_bytes = sum(
            file.stat().st_size
            for subdir in set(shared_dir.iterdir()) - existing_paths
            for file in subdir.glob("*")
        )
        assert len(design.fold_numbers) == n_folds
        return n_bytes

    assert measure_stored_bytes(8) < 1.2 * measure_stored_bytes(2)


def test_l2_penalty_and_min_split_gain_match_worked_example(spark):
    design = tiny_design(
        spark, regression=True, x=[0, 0, 1, 1], label=[0.0, 0.0, 6.0, 6.0]
    )
    stump = NewtonBoosting(n_estimators=1, learning_rate=1, max_depth=1)
    scores = fitted_scores(design, replace(stump, gamma=24), replace(stump, gamma=25))
    assert scores.T.tolist() == [[1, 1, 5, 5], [3, 3, 3, 3]]


def test_tree_takes_zero_gain_split_to_fit_xor(spark):
    design = tiny_design(spark, a=list("ppqq"), b=[0, 1, 0, 1], label=[0, 1, 1, 0])
    assert fitted_scores(design, DecisionTree())[:, 0].tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize(
    "label", [[0, 0, 1, 1], [0, 1, 1, 0]], ids=["perfect", "chance"]
)
def test_adaboost_stops_early(spark, label):
    design = tiny_design(spark, a=list("ppqq"), label=label)
    assert len(fit(design, [AdaBoost()]).ensembles[0, 0].roots) == 1


def test_fit_handles_single_class_and_all_null_feature(spark):
    design = tiny_design(spark, a=["p", None], b=[np.nan, np.nan], label=[1, 1])
    learners = (
        RandomForest(max_samples=0.01),
        GradientBoosting(),
        AdaBoost(),
        NearestNeighbors(),
    )
    np.testing.assert_allclose(fitted_scores(design, *learners), 1)


def test_empty_bootstrap_sample_is_resampled_across_partitions(spark):
    design = tiny_design(spark, a=["p", "q"], label=[1, 1])
    trees = [
        RandomForest(n_estimators=1, max_samples=0.01, seed=seed) for seed in range(6)
    ]
    np.testing.assert_allclose(
        [fitted_scores(design, *trees[:3]), fitted_scores(design, *trees[3:])], 1
    )


def test_unseen_categories_and_nulls_go_to_higher_weight_child(spark):
    booster = NewtonBoosting(
        n_estimators=1, max_depth=1, learning_rate=1, reg_lambda=0, level_sets=True
    )
    for train_values, unseen_value in (
        [["p", "q", "q", "q"], "r"],
        [[0.0, 1.0, 1.0, 1.0], np.nan],
        [[2.0, 1.0, 1.0, 1.0], np.nan],
    ):
        design = tiny_design(
            spark, regression=True, x=train_values, label=[0.0, 8.0, 8.0, 8.0]
        )
        unseen_df = design.encoding.transform(
            make_train_only_split(
                frame(spark, pd.DataFrame({"row_id": [0], "x": [unseen_value]}))
            )
        )
        assert collect_scores(fit(design, [booster]).score(unseen_df)).item() == 8


def test_rejects_invalid_labels_and_parameters(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        fit(tiny_design(spark, a=["p", "q"], label=[0, 2]), [DecisionTree()])
    with pytest.raises(ValueError, match="subsample"):
        GradientBoosting(subsample=0)
    with pytest.raises(ValueError, match="max_depth"):
        DecisionTree(max_depth=53)
    with pytest.raises(ValueError, match="max_features"):
        RandomForest(max_features="half")
