import math

import numpy as np
import pandas as pd
import pytest

from coppice.learning.trees import draws as keyed
from coppice.learning.trees.blocks import ExampleBlock
from coppice.operators import sampling, splits
from coppice.plans.data.sampling import (
    bootstrap_sample,
    round_subsample,
    stratified_split,
)
from coppice.sources.tables import FEATURES, read_table
from tests.support import frame, make_people


def make_labelled_df(spark, n_negative, n_positive):
    labels = [0] * n_negative + [1] * n_positive
    return frame(
        spark, pd.DataFrame({"row_id": np.arange(len(labels)) ** 2, "label": labels})
    )


@pytest.mark.parametrize(
    "sizes, share, expected",
    [
        ((15, 5), 0.4, {0: 6, 1: 2}),
        ((5, 5), 0.3, {0: 2, 1: 1}),
        ((1, 9), 0.3, {1: 3}),
        ((100, 0), 0.07, {0: 7}),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, sizes, share, expected
):
    test_df = splits.stratified_split(make_labelled_df(spark, *sizes), share).filter(
        "split = 'test'"
    )
    assert dict(test_df.groupBy("label").count().collect()) == expected


def test_split_depends_on_seed_but_not_on_partitioning(spark, limits):
    people = make_people(500)

    def get_test_ids(df, seed):
        return {
            row.row_id
            for row in splits.stratified_split(df, seed=seed)
            .filter("split = 'test'")
            .collect()
        }

    baseline_ids = get_test_ids(frame(spark, people), 1)
    with limits(sliceRows=50):
        assert (
            get_test_ids(frame(spark, people.iloc[::-1]).repartition(7), 1)
            == baseline_ids
        )
    assert get_test_ids(frame(spark, people), 2) != baseline_ids


def test_held_out_rows_are_uniformly_distributed(spark, medium_data):
    split_pdf = stratified_split(spark, medium_data).toPandas().sort_values("row_id")
    is_test = (split_pdf.split == "test").to_numpy()
    assert is_test.sum() == math.ceil(3 * len(split_pdf) / 10)
    for decile in np.array_split(is_test, 10):
        assert abs(decile.mean() - 0.3) < 4 * math.sqrt(0.21 / len(decile))


@pytest.mark.parametrize("shuffle_seed", [None, 3])
def test_folds_preserve_class_proportions(spark, shuffle_seed):
    folds = splits.stratified_folds(
        make_labelled_df(spark, 60, 30), {"fold": 3}, shuffle_seed=shuffle_seed
    ).toPandas()
    assert folds.groupby(["label", "fold"]).size().tolist() == [20, 20, 20, 10, 10, 10]
    assert folds[folds.label == 0].sort_values(
        "row_id"
    ).fold.is_monotonic_increasing == (shuffle_seed is None)


def test_each_row_is_held_out_exactly_once(spark):
    splits_pdf = splits.expand_kfold_splits(make_labelled_df(spark, 7, 4), 3).toPandas()
    assert splits_pdf.groupby(["row_id", "side"]).size().tolist() == [1, 2] * 11


def test_bootstrap_samples_are_independent(spark, medium_data):
    n = read_table(spark, medium_data, "census").count()
    counts = (
        bootstrap_sample(spark, medium_data)
        .toArrow()
        .to_pandas()
        .pivot(index="row_id", columns="member")
        .fillna(0)
    )
    overlap = (counts > 0).T.to_numpy(float) @ (counts > 0).to_numpy(float)
    in_bag_prob = 1 - math.exp(-0.5)
    np.testing.assert_allclose(
        counts.sum(), [0.5 * n] * 50, atol=5 * math.sqrt(0.5 * n)
    )
    np.testing.assert_allclose(
        overlap,
        n * np.where(np.eye(50), in_bag_prob, in_bag_prob**2),
        atol=2.5 * math.sqrt(n),
    )


def test_bootstrap_samples_are_never_empty(spark):
    samples = sampling.bootstrap(
        make_labelled_df(spark, 2, 1), n_members=40, rate=0.01
    ).toPandas()
    assert samples.member.nunique() == 40 and samples.row_id.nunique() == 3


def test_each_round_resamples_rows_and_features(spark, medium_data):
    n = read_table(spark, medium_data, "census").count()
    samples = round_subsample(spark, medium_data).toArrow().to_pandas()
    is_sampled = (
        samples.pivot(index="row_id", columns="round_no").notna().to_numpy(float)
    )
    np.testing.assert_allclose(
        is_sampled.T @ is_sampled,
        n * np.where(np.eye(10), 0.8, 0.64),
        atol=2.5 * math.sqrt(n),
    )
    subsets = [
        names.split(",")
        for names in samples.drop_duplicates(["round_no", "features"]).features
    ]
    assert len(subsets) == 10 and samples.features.nunique() > 1
    assert all(
        len(names) == 3 and names == [name for name in FEATURES if name in names]
        for names in subsets
    )


@pytest.mark.parametrize("copies", [1, 7, 10**6])
@pytest.mark.parametrize("rate", [0.05, 0.8])
def test_deduplicated_rows_are_sampled_like_individual_duplicates(copies, rate):
    size = 200_000
    block = ExampleBlock(
        None, None, None, np.full(size, float(copies)), np.arange(size, dtype=np.uint64)
    )
    bootstrap_counts = block.bootstrap(1, rate)
    subsample_counts = block.subsample(1, rate)
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (copies * rate, copies * rate), rel=0.04
    )
    assert (subsample_counts.mean(), subsample_counts.var()) == pytest.approx(
        (copies * rate, copies * rate * (1 - rate)), rel=0.04
    )
    assert abs(np.corrcoef(bootstrap_counts, block.bootstrap(2, rate))[0, 1]) < 0.01


def test_large_counts_match_poisson_and_binomial_distributions():
    keys = np.arange(1_000_000, dtype=np.uint64)
    ks = range(121)
    poisson_pmf = [math.exp(k * math.log(33) - 33 - math.lgamma(k + 1)) for k in ks]
    binomial_pmf = [math.comb(120, k) * 0.3**k * 0.7 ** (120 - k) for k in ks]
    samples = keyed.poisson(keys, np.full(len(keys), 33.0)), keyed.sample_binomial(
        keys, np.full(len(keys), 120.0), 0.3
    )
    for counts, pmf in zip(samples, (poisson_pmf, binomial_pmf)):
        empirical_pmf = np.bincount(counts.astype(int), minlength=121) / len(keys)
        assert np.abs(np.cumsum(empirical_pmf - pmf)).max() < 0.0018


def test_features_of_wide_table_are_sampled_uniformly():
    subsets = keyed.sample_subsets(keyed.splitmix64(np.arange(10_000)), 40_000, 200)
    counts = np.bincount(subsets.ravel(), minlength=40_000)
    assert np.diff(np.sort(subsets, axis=0), axis=0).min() > 0
    assert counts.min() > 0 and counts.var() == pytest.approx(counts.mean(), rel=0.05)


def test_all_subsets_of_small_feature_set_are_equally_likely():
    subsets = np.sort(
        keyed.sample_subsets(keyed.splitmix64(np.arange(100_000)), 5, 3), axis=0
    )
    np.testing.assert_allclose(
        np.unique(subsets, axis=1, return_counts=True)[1], [10_000] * 10, rtol=0.04
    )


def test_probe_grid_spans_value_range_and_is_empty_for_empty_input(spark):
    df = frame(spark, pd.DataFrame({"x": [4.0, -2.0, None]}))
    assert [row.x for row in sampling.probe_grid(df, "x", 4).collect()] == [-2, 0, 2, 4]
    assert sampling.probe_grid(df.filter("x > 9"), "x").isEmpty()
