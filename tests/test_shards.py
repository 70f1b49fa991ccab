import pickle

import numpy as np
import pytest
from pyspark import RDD

from coppice.learning import boosting
from coppice.learning.boosters import GradientBoosting
from coppice.learning.design import Design
from coppice.learning.encoding import FeatureSpec
from coppice.learning.trees import shards
from coppice.operators.splits import make_train_only_split

N_ROWS = 10_000


@pytest.fixture(scope="module")
def design(spark):
    columns = (
        "id AS row_id",
        "id % 100 AS a",
        "id div 100 AS b",
        "int(id % 100 + id % 37 > id div 70) AS label",
    )
    return Design(
        make_train_only_split(spark.range(N_ROWS).selectExpr(*columns)),
        FeatureSpec(numbers=("a", "b")),
    )


def spy_on_rounds(monkeypatch, inspect_fn):
    """Return a list that records ``inspect_fn(shards_rdd)`` for every boosting round."""
    observations = []

    def spy_grow_on_shards(shards_rdd, *args):
        observations.append(inspect_fn(shards_rdd))
        shards.grow_on_shards(shards_rdd, *args)

    monkeypatch.setattr(boosting, "grow_on_shards", spy_grow_on_shards)
    return observations


def test_serialized_shards_add_little_overhead_to_codes_and_states(design, monkeypatch):
    serialized_sizes = spy_on_rounds(
        monkeypatch, lambda rdd: rdd.map(pickle.dumps).map(len).sum()
    )
    boosting.fit_boosters(design, [GradientBoosting(n_estimators=2, max_depth=1)])
    assert len(serialized_sizes) == 2 and max(serialized_sizes) < 13 * N_ROWS


def test_checkpointed_states_are_joined_to_blocks_without_zip(design, monkeypatch):
    boosters = [GradientBoosting(n_estimators=3, max_depth=1)]
    expected = boosting.fit_boosters(design, boosters).ensembles[0, 0].trees.to_record()
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 3)
    lineages = spy_on_rounds(monkeypatch, lambda rdd: rdd.toDebugString())
    np.testing.assert_equal(
        boosting.fit_boosters(design, boosters).ensembles[0, 0].trees.to_record(),
        expected,
    )
    assert b"PartitionerAwareUnion" in lineages[-1] and b"Zipped" not in lineages[-1]


def test_multiple_shards_per_partition_give_same_trees(design, limits, monkeypatch):
    boosters = [GradientBoosting(n_estimators=3, max_depth=1, subsample=0.8)]
    expected = boosting.fit_boosters(design, boosters).ensembles[0, 0].trees.to_record()
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 3)
    shard_and_partition_counts = spy_on_rounds(
        monkeypatch, lambda rdd: (rdd.count(), rdd.getNumPartitions())
    )
    with limits(taskRows=1000):
        np.testing.assert_equal(
            boosting.fit_boosters(design, boosters).ensembles[0, 0].trees.to_record(),
            expected,
        )
    assert shard_and_partition_counts == [(40, 24)] * 3


def test_states_are_cached_before_checkpoint_and_unpersisted_after(design, monkeypatch):
    original_checkpoint, calls = RDD.checkpoint, []
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: (calls.append((rdd, rdd.is_cached)), original_checkpoint(rdd)),
    )
    boosting.fit_boosters(design, [GradientBoosting(n_estimators=2, max_depth=1)])
    ((states_rdd, was_cached),) = calls
    assert was_cached and not states_rdd.is_cached
