import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coppice.learning import permutation
from coppice.learning.permutation import permutation_importance
from coppice.learning.stored import SplitEncoder, score_with_stored_models
from coppice.plans.datasets import load_labelled_census, load_stored_models
from coppice.sources.tables import FEATURES


def fit_reference_tree(values, scores, rng):
    """Fit a fully grown regression tree and return a function that predicts on a feature matrix."""
    splits = [
        (column, threshold)
        for column in rng.permutation(values.shape[1])
        for threshold in np.convolve(np.unique(values[:, column]), [0.5, 0.5])[1:-1]
    ]
    if not splits or np.ptp(scores) == 0:
        return lambda points: np.full(len(points), scores.mean())

    def get_child_masks(split):
        return values[:, split[0]] <= split[1], values[:, split[0]] > split[1]

    best_split = min(
        splits,
        key=lambda split: round(
            sum(scores[mask].var() * mask.sum() for mask in get_child_masks(split)), 12
        ),
    )
    left, right = (
        fit_reference_tree(values[mask], scores[mask], rng)
        for mask in get_child_masks(best_split)
    )
    return lambda points: np.where(
        points[:, best_split[0]] <= best_split[1], left(points), right(points)
    )


def test_shuffled_f1_is_close_to_expected_value(spark, small_data):
    census_df = load_labelled_census(spark, small_data)
    models_df = load_stored_models(spark, small_data, "classify")
    features = [*FEATURES, "unread"]
    result_df = permutation_importance(
        census_df.withColumn("unread", F.col("row_id")), models_df, features
    )
    result_pdf = result_df.toPandas().set_index(["feature", "model_id"]).sort_index()
    assert (
        len(result_pdf) == 15 * models_df.count()
        and (result_pdf.importance["unread"] == 0).all()
    )
    for feature in ("marital_status", "education_num"):
        frequencies_df = census_df.groupBy(feature).agg(
            (F.count("*") / census_df.count()).alias("share")
        )
        scored_df = score_with_stored_models(
            census_df.drop(feature).crossJoin(frequencies_df), models_df, FEATURES
        )
        weight = F.col("share")
        predicted = (F.col("score") > 0.5 + 1e-9).cast("int")
        label = F.col("label")
        f1 = 2 * F.sum(weight * predicted * label) / F.sum(weight * (predicted + label))
        expected = pd.Series(dict(scored_df.groupBy("model_id").agg(f1).collect()))
        assert (result_pdf.shuffled_f1[feature] - expected).abs().max() < 0.6 / np.sqrt(
            result_pdf.n_positive.iloc[0]
        )
        assert result_pdf.importance[feature].max() > 0.05
    repartitioned_df = census_df.withColumn("unread", F.col("row_id")).repartition(5)
    assert sorted(
        permutation_importance(repartitioned_df, models_df, features).collect()
    ) == sorted(result_df.collect())


def test_empty_input_returns_zeros_for_every_feature(spark, small_data):
    models_df = load_stored_models(spark, small_data, "classify")
    rows = permutation_importance(
        load_labelled_census(spark, small_data).limit(0), models_df, FEATURES
    ).collect()
    assert len(rows) == 14 * models_df.count() and {row[2:] for row in rows} == {
        (0, 0, 0, 0)
    }


@pytest.mark.parametrize("combiner", ["mean", "logistic"])
def test_bitmask_scoring_matches_tree_traversal(combiner):
    rng = np.random.default_rng(0)

    def make_split_node(node_id):
        condition = {
            "threshold": rng.integers(9),
            "left_levels": list(rng.choice(list("pqrs"), 2)),
        }
        children = {
            "left_node": 2 * node_id + 1,
            "right_node": 2 * node_id + 2,
            "missing_left": rng.random() < 0.5,
        }
        return {"feature": rng.choice(["text", "x", "y"]), **condition, **children}

    def make_member(n_splits):
        leaves = [
            {"feature": None, "leaf_value": value} for value in rng.random(n_splits + 1)
        ]
        return {
            "weight": rng.random(),
            "nodes": [*map(make_split_node, range(n_splits)), *leaves],
        }

    model = {
        "members": [*map(make_member, (0, 1, 7, 20, 90))],
        "combiner": combiner,
        "base_score": -1.0,
    }
    ensemble = SplitEncoder.of([model], ["text"], ["x", "y", "unread"]).ensemble(model)
    codes = rng.integers(0, 6, (300, 4))
    scores, bitmask_scorers = permutation._score_by_bitmasks(ensemble, codes)
    expected, traversal_scorers = permutation._score_by_traversal(ensemble, codes)
    np.testing.assert_allclose(scores, expected, rtol=1e-13)
    rows = np.arange(0, 300, 2)
    for column, bitmask_scorer, traversal_scorer in zip(
        codes.T, bitmask_scorers, traversal_scorers, strict=True
    ):
        np.testing.assert_allclose(
            bitmask_scorer(rows, column[rows + 1]),
            traversal_scorer(rows, column[rows + 1]),
            rtol=1e-13,
        )
