import numpy as np
import pytest

from coppice.learning.trees import tallies
from coppice.learning.trees.blocks import ExampleBlock
from coppice.learning.trees.growth import TreeGrower, grow_in_block
from coppice.learning.trees.histograms import HistogramLayout
from coppice.learning.trees.splitting import SplitRule

N_ROWS = 3000
LAYOUTS = {
    "mixed": HistogramLayout((3, 9, 40, 5, 300), 3),
    "text": HistogramLayout((4, 7, 30), 3),
    "a full byte": HistogramLayout((200, 55), 0),
}


def grow_three_trees(layout):
    rng = np.random.default_rng(0)
    codes = rng.integers(
        np.arange(len(layout.widths)) < layout.n_text,
        layout.widths,
        (N_ROWS, len(layout.widths)),
    )
    label = (np.sin(codes).sum(axis=1) > rng.normal(size=N_ROWS)).astype(float)
    statistics = [
        np.array([weights * label, weights]) for weights in rng.poisson(1, (3, N_ROWS))
    ]
    grower = TreeGrower(
        layout, SplitRule(30, 1e-9, -np.inf, binary=True, drawn_inputs=1), [1, 2, 3]
    )
    return grow_in_block(
        grower, ExampleBlock(layout, codes, label, np.ones(N_ROWS), None), statistics
    ).to_record()


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
@pytest.mark.parametrize("n_lines", [4, 20, 10_000])
def test_trees_are_identical_regardless_of_max_cells(monkeypatch, layout, n_lines):
    monkeypatch.setattr(tallies, "MAX_CELLS", 0)
    expected = grow_three_trees(layout)
    monkeypatch.setattr(tallies, "MAX_CELLS", n_lines * layout.n_slots)
    np.testing.assert_equal(grow_three_trees(layout), expected)


def test_forest_does_not_recompute_full_histograms_at_each_level(monkeypatch):
    monkeypatch.delattr(TreeGrower, "histogram")
    assert len(grow_three_trees(LAYOUTS["mixed"])["node_values"]) > 100
