import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.learning import cells, neighbors
from coppice.learning.cells import CellSearch, Points, squared_distances
from coppice.learning.design import Design
from coppice.learning.encoding import FeatureSpec
from coppice.learning.neighbors import NeighborIndex
from coppice.operators.splits import make_train_only_split
from tests import brute_force
from tests.support import PEOPLE_INPUTS, frame, make_people

TRAIN_PEOPLE = make_people(900).sort_values("row_id", ignore_index=True)
TRAIN_PEOPLE.loc[::3, ["job", "city", "age", "hours"]] = ["cook", "north", 30.0, 40.0]

QUERIES = make_people(300, seed=1).sort_values("row_id", ignore_index=True)
QUERIES.loc[::5, "job"] = "acrobat"
QUERIES.loc[::11, "age"] = 5000.0

INPUTS = {
    "mixed": PEOPLE_INPUTS,
    "text": FeatureSpec(("job", "city"), fill="missing"),
    "numbers": FeatureSpec(numbers=("age",)),
}


def search(spark, train_pdf, feature_spec, slack=0.0):
    design = Design(make_train_only_split(frame(spark, train_pdf)), feature_spec)
    queries_df = design.encoding.transform(
        frame(spark, QUERIES).withColumn("fold", F.lit(0))
    )
    rows = (
        NeighborIndex.build(design, 3)
        .search(queries_df, slack)
        .orderBy("row_id")
        .collect()
    )
    return (
        np.array([[n[field] for n in row.neighbors] for row in rows])
        for field in ("row_id", "squared_distance")
    )


@pytest.mark.parametrize("inputs", INPUTS.values(), ids=INPUTS)
@pytest.mark.parametrize("task_rows", [10, 100_000])
def test_search_is_exact_and_breaks_ties_by_lowest_id(spark, limits, inputs, task_rows):
    with limits(taskRows=task_rows):
        ids, distances = search(spark, TRAIN_PEOPLE, inputs)
    expected = brute_force.squared_distances(QUERIES, TRAIN_PEOPLE, inputs)
    np.testing.assert_array_equal(
        ids, TRAIN_PEOPLE.row_id.to_numpy()[np.argsort(expected, kind="stable")[:, :3]]
    )
    np.testing.assert_array_equal(distances, np.sort(expected)[:, :3])


def test_search_stays_exact_when_oversized_cells_are_subdivided(
    spark, limits, monkeypatch
):
    monkeypatch.setattr(neighbors, "MAX_CELLS", 1)
    with limits(taskRows=100):
        assert (
            NeighborIndex.build(
                Design(
                    make_train_only_split(frame(spark, TRAIN_PEOPLE)), PEOPLE_INPUTS
                ),
                3,
            )._finer_maps.count()
            > 0
        )
        ids, _ = search(spark, TRAIN_PEOPLE, PEOPLE_INPUTS)
    nearest_indices = np.argsort(
        brute_force.squared_distances(QUERIES, TRAIN_PEOPLE, PEOPLE_INPUTS),
        kind="stable",
    )[:, :3]
    np.testing.assert_array_equal(ids, TRAIN_PEOPLE.row_id.to_numpy()[nearest_indices])


def test_slack_bounds_approximation_error(spark, limits):
    with limits(taskRows=300):
        _, distances = search(spark, TRAIN_PEOPLE, PEOPLE_INPUTS, slack=1.0)
    exact_distances = np.sort(
        brute_force.squared_distances(QUERIES, TRAIN_PEOPLE, PEOPLE_INPUTS)
    )[:, :3]
    assert (distances >= exact_distances).all() and (
        distances <= 4 * exact_distances
    ).all()


def test_returns_all_training_rows_when_fewer_than_k(spark):
    ids, _ = search(spark, TRAIN_PEOPLE.head(2), PEOPLE_INPUTS)
    assert (np.sort(ids) == TRAIN_PEOPLE.row_id.head(2).to_numpy()).all()


@settings(max_examples=25, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 1500),
    st.sampled_from([2, 9, 300]),
    st.integers(0, 3),
)
def test_cell_search_matches_brute_force(seed, n_train, n_levels, n_numeric):
    rng = np.random.default_rng(seed)
    train_points = Points(
        rng.integers(1, n_levels, (n_train, 4)),
        rng.integers(0, 6, (n_train, n_numeric)) / 3,
    )
    queries = Points(
        rng.integers(0, n_levels, (50, 4)), rng.integers(-3, 9, (50, n_numeric)) / 3
    )
    cell_search = CellSearch(queries, train_points, k := min(3, n_train))
    cell_search.widen(np.arange(50), cell_search.distances[:, -1].copy())
    np.testing.assert_array_equal(
        cell_search.positions,
        np.argsort(squared_distances(queries, train_points), kind="stable")[:, :k],
    )


@pytest.mark.parametrize(
    ("n_known", "n_levels", "k"), [(2, 3, 3), (900, 3, 3), (900, 9, 1), (900, 40, 5)]
)
def test_categorical_only_search_avoids_pairwise_distances(
    monkeypatch, n_known, n_levels, k
):
    rng = np.random.default_rng(0)
    train_points = Points(
        rng.integers(1, n_levels, (n_known, 6)), np.empty((n_known, 0))
    )
    queries = Points(rng.integers(0, n_levels + 1, (300, 6)), np.empty((300, 0)))
    radius = rng.choice([0, 3, 6, np.inf], 300)
    exact_distances = squared_distances(queries, train_points)
    monkeypatch.delattr(cells, "squared_distances")
    distances, positions = cells.find_nearest_within_radius(
        queries, train_points, k, radius
    )
    for row, nearest_indices in enumerate(
        np.argsort(exact_distances, kind="stable")[:, :k]
    ):
        expected = [
            (exact_distances[row, idx], idx)
            for idx in nearest_indices
            if exact_distances[row, idx] <= radius[row]
        ]
        assert [
            pair for pair in zip(distances[row], positions[row]) if pair[0] < np.inf
        ] == expected


def test_categorical_only_join_skips_float_normalization(spark):
    design = Design(make_train_only_split(frame(spark, TRAIN_PEOPLE)), INPUTS["text"])
    plan = (
        NeighborIndex.build(design, 3)
        .search(design.rows)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "knownfloatingpointnormalized" not in plan
