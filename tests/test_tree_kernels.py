import numpy as np
import pytest

from coppice.learning import ensembles
from coppice.learning.trees import draws
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.draws import splitmix64
from coppice.learning.trees.growth import (
    TreeGrower,
    Sample,
    grow_by_columns,
    grow_in_block,
)
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.splitting import SplitRule
from coppice.learning.trees.structure import Ensemble, Trees

N_ROWS = 60_000
LAYOUT = HistogramLayout((3, 9, 40, 5, 300, 70), n_text=3, level_sets=True)


@pytest.fixture(scope="module")
def examples():
    """Return a block of random feature codes and integer-valued statistics, which sum without rounding error."""
    rng = np.random.default_rng(0)
    codes = rng.integers(0, LAYOUT.widths, (N_ROWS, 6), np.int16)
    ones = np.ones(N_ROWS)
    label = np.rint(4 * np.sin(codes).sum(axis=1) + rng.normal(size=N_ROWS))
    weights = rng.integers(0, 3, N_ROWS)
    return ExampleBlock(
        LAYOUT, codes, label, ones, splitmix64(np.arange(N_ROWS))
    ), np.array([weights * label, weights])


def make_growth(depth):
    return TreeGrower(LAYOUT, SplitRule(depth, min_weight=1, min_gain=0), [0])


@pytest.mark.parametrize("n_nodes", [1, 4, 100])
def test_joint_feature_aggregation_matches_per_cell_sums(examples, n_nodes):
    block, statistics = examples
    row_indices = np.flatnonzero(statistics[1])
    sample = Sample(block.compact(), row_indices, statistics[:, row_indices])
    node_ids = row_indices % n_nodes
    expected = sample.add_to_cells(node_ids * LAYOUT.n_slots, n_nodes * LAYOUT.n_slots)
    np.testing.assert_array_equal(sample.slot_sums(node_ids, n_nodes), expected)
    assert len(LAYOUT.joint_features) == 3


@pytest.mark.parametrize("depth", [1, 4, 10])
def test_columnar_traversal_matches_row_wise_traversal(examples, depth):
    block, statistics = examples
    tree = grow_in_block(make_growth(depth), block, [statistics])
    np.testing.assert_array_equal(
        tree.reach(block.columns), tree.leaves(block.codes)[0]
    )


@pytest.mark.parametrize("depth", [1, 4, 10])
def test_columnar_tree_growth_matches_row_wise_growth(examples, monkeypatch, depth):
    block, statistics = examples
    tree = grow_by_columns(make_growth(depth), block, statistics)
    monkeypatch.setattr(Sample, "is_dense", lambda *_: False)
    np.testing.assert_equal(
        tree.to_record(),
        grow_in_block(make_growth(depth), block, [statistics]).to_record(),
    )


@pytest.mark.parametrize("share", [0.1, 0.5, 0.8])
def test_single_row_binomial_fast_path_matches_general_sampler(share):
    keys = np.arange(N_ROWS, dtype=np.uint64)
    n = np.resize([1.0, 1.0, 1.0, 2.0, 500.0], N_ROWS)
    np.testing.assert_array_equal(
        draws.sample_binomial(keys, n, share),
        draws._sample_general_binomial(keys, n, share),
    )


@pytest.mark.parametrize("depth", [1, 4, 10])
def test_grow_by_columns_predicts_in_bag_and_out_of_bag_examples(examples, depth):
    (block, statistics), predictions = examples, np.full(N_ROWS, np.nan)
    tree = grow_by_columns(make_growth(depth), block, statistics, predictions)
    np.testing.assert_array_equal(predictions, tree.values[tree.leaves(block.codes)[0]])


@pytest.mark.parametrize("depths", [(), (1,), (3, 2), (4, 5), (6, 1), (10, 3)])
@pytest.mark.parametrize("room", [0, 1 << 20])
def test_lookup_cache_matches_tree_traversal(examples, monkeypatch, depths, room):
    block, statistics = examples
    members = [
        Trees.of_leaves(1),
        *(grow_by_columns(make_growth(depth), block, statistics) for depth in depths),
    ]
    ensemble = Ensemble.of(members, [1.0] * len(members), "sum", 0.0)
    cache = ensembles._TaskLookupCache()
    monkeypatch.setattr(ensembles, "_SHORTCUT_BYTES", room)
    for codes in (block.codes[:100] % 3, block.codes):
        values = cache.member_values({(0, 0): ensemble}, (0, 0), codes)
        np.testing.assert_array_equal(values, ensemble.member_values(codes))
    assert bool(cache._known) == bool(room)


@pytest.mark.parametrize("depth", [1, 3, 6, 10])
def test_locate_maps_examples_to_selected_leaves_without_traversing_small_trees(
    examples, monkeypatch, depth
):
    block, statistics = examples
    tree = grow_by_columns(make_growth(depth), block, statistics)
    leaf_ids = tree.leaves(block.codes)[0]
    if depth <= 6:
        monkeypatch.delattr(Trees, "reach")
    selected_leaves = np.unique(leaf_ids)[::-3]
    actual = np.append(selected_leaves, -1).take(
        block.compact().locate(tree, selected_leaves), mode="clip"
    )
    np.testing.assert_array_equal(
        actual, np.where(np.isin(leaf_ids, selected_leaves), leaf_ids, -1)
    )
    np.testing.assert_array_equal(block.predict(tree), tree.values[leaf_ids])
