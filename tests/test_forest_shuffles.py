import pytest

from coppice.learning import branches
from coppice.learning.design import Design, copy_to_tasks
from coppice.learning.encoding import FeatureSpec
from coppice.learning.forest import DecisionTree, RandomForest, fit_forests
from coppice.operators.splits import make_train_only_split


@pytest.fixture(scope="module")
def design(spark):
    columns = (
        "id AS row_id",
        "string(id % 31) AS a",
        "string(id % 37) AS b",
        "int(id % 31 > id % 37) AS label",
    )
    return Design(
        make_train_only_split(spark.range(3000).selectExpr(*columns)),
        FeatureSpec(("a", "b")),
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_shallow_tree_scores_without_shuffle(design):
    assert "Exchange" not in get_executed_plan(
        fit_forests(design, [DecisionTree(max_depth=3)]).score(design.rows)
    )


def test_fold_data_is_packed_into_few_rows_before_replication(design, monkeypatch):
    row_counts = []

    def spy_copy_to_tasks(rows, folds):
        row_counts.append(rows.count())
        return copy_to_tasks(rows, folds)

    monkeypatch.setattr(branches, "copy_to_tasks", spy_copy_to_tasks)
    assert fit_forests(design, [RandomForest(n_estimators=4)]).branches.count() > 0
    assert 0 < max(row_counts) <= 8


def test_categorical_only_rows_are_aggregated_once_for_all_learners(design):
    assert "Aggregate" not in get_executed_plan(design.examples()[0])


def test_deep_forest_sizes_scoring_cogroup_by_distinct_input_count(design, monkeypatch):
    original_cogroup = branches.bounded_cogroup
    row_bounds = []
    monkeypatch.setattr(
        branches,
        "bounded_cogroup",
        lambda *args: row_bounds.append(args[-1]) or original_cogroup(*args),
    )
    assert (
        fit_forests(design, [RandomForest(n_estimators=4)]).score(design.rows).count()
        == 3000
    )
    assert row_bounds == [31 * 37]
