"""Tests for trial analytics using small synthetic datasets with hand-computed expected results."""

import json
import math

import pytest

from coppice.functions.params import infer_param_columns, with_param_entries
from coppice.functions.trial_scores import MEAN_SCORES
from coppice.plans.scoring.logs import decision_thresholds
from coppice.plans.search.spaces import audit_trials
from coppice.plans.trials import selection, storage
from tests.support import write_data


def make_trial(
    trial_id, f1=0.5, train=0.5, precision=0.9, model="XGBoost", experiment=1, **params
):
    scores = dict.fromkeys(MEAN_SCORES, 0.5)
    scores |= {
        "mean_test_f1": f1,
        "mean_train_f1": train,
        "mean_test_precision": precision,
    }
    return {
        "trial_id": trial_id,
        "experiment_id": experiment,
        "model": model,
        "params": json.dumps(params),
        **scores,
    }


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_quality_filter_and_overfit_flag_use_exclusive_thresholds(spark, tmp_path):
    trials = [
        make_trial(1, f1=0.0, train=0.05),
        make_trial(2, f1=0.0, train=math.nextafter(0.05, 0)),
        make_trial(3, f1=0.0, train=math.nextafter(0.05, 1)),
        make_trial(4, precision=0.78),
        make_trial(5, precision=math.nextafter(0.78, 1)),
        make_trial(6, precision=math.nan),
        make_trial(7, train=None),
        make_trial(8, model="RandomForest"),
        make_trial(9, model="randomforest"),
    ]
    data_dir = write_data(tmp_path, trials=trials)
    assert rows(selection.top_k_per_family(spark, data_dir, k=9), "trial_id") == [
        (2,),
        (5,),
        (9,),
    ]
    assert rows(
        storage.export_trial_results(spark, data_dir).filter("overfit_flg"), "trial_id"
    ) == [(3,)]


def test_model_selection_fills_quotas_by_robust_f1_then_earliest_trial(spark, tmp_path):
    # Trial 1 has the highest F1, but its robust F1 is only 0.71 - 0.3 * 0.04 = 0.698.
    trials = [make_trial(1, 0.71, 0.75), make_trial(4, 0.7, 0.7)]
    trials += [
        make_trial(3, 0.7, 0.7, max_depth=4.5),
        make_trial(2, 0.7, 0.7, max_depth=4.0),
    ]
    trials += [
        make_trial(5, model="GradientBoosting"),
        make_trial(6, train=0.4, model="GradientBoosting"),
        make_trial(7, model="Ada"),
    ]
    selected_df = selection.model_selection(spark, write_data(tmp_path, trials=trials))
    assert rows(selected_df, "trial_id", "place", "max_depth") == [
        (2, 1, 4),
        (3, 2, None),
        (6, 1, None),
    ]


def test_rank_trials_leaves_gaps_after_ties_and_ranks_missing_scores_last(
    spark, tmp_path
):
    trials = [
        make_trial(i, f1) for i, f1 in enumerate([0.8, 0.9, None, 0.9, math.nan])
    ] + [make_trial(5, 0.1, experiment=2)]
    ranked_df = selection.rank_trials(spark, write_data(tmp_path, grid_results=trials))
    assert rows(ranked_df, "trial_id", "rank_test_f1") == [
        *enumerate([3, 1, 4, 1, 4, 1])
    ]


def test_compare_runs_uses_direct_parent_only(spark, tmp_path):
    parent_ids = {2: 1, 3: 2, 4: 3, 5: None}
    trials = [
        make_trial(1, 0.5, 0.5),
        make_trial(2, 0.75, 0.75, experiment=2),
        make_trial(3, 0.9, 1.0, experiment=3),
    ]
    experiments = [
        {"experiment_id": experiment_id, "parent_id": parent_id}
        for experiment_id, parent_id in parent_ids.items()
    ]
    comparison_df = selection.compare_runs(
        spark, write_data(tmp_path, trials=trials, experiments=experiments)
    )
    columns = "experiment_id", "trial_id", "parent_trial_id", "robust_f1_change"
    assert rows(comparison_df, *columns) == [(2, 2, 1, 0.25), (3, None, 2, None)]


def test_audit_trials_counts_each_violation_type(spark, tmp_path):
    space = {
        "experiment_id": 1,
        "model": "XGBoost",
        "param_type": "int",
        "low": 1,
        "high": 5,
    }
    trials = [
        make_trial(1, a=1, model__b=5),
        make_trial(2, a=6, c=1),
        make_trial(3, None, a="x", b=0),
        make_trial(4, None),
    ]
    data_dir = write_data(
        tmp_path,
        trials=trials,
        search_spaces=[space | {"param": name} for name in ("model__a", "b")],
    )
    columns = (
        "trial_id",
        "n_params",
        "n_undeclared",
        "n_absent",
        "n_out_of_range",
        "same_scores_as",
    )
    expected = [
        (1, 2, 0, 0, 0, None),
        (2, 2, 1, 1, 1, 1),
        (3, 2, 0, 0, 2, None),
        (4, 0, 0, 2, 0, None),
    ]
    assert rows(audit_trials(spark, data_dir), *columns) == expected


def test_infer_param_columns_uses_narrowest_type_for_each_param(spark):
    param_strings = [
        "{'n': 1.0, 'rate': 1, 'on': True, 'mix': 'a', 'params': None, 'N': 2}",
        "{'n': None, 'rate': 0.5, 'mix': 2}",
    ]
    parsed_df = with_param_entries(
        spark.createDataFrame(enumerate(param_strings), "id long, params string")
    )
    wide_df = (
        parsed_df.withColumns(infer_param_columns(parsed_df))
        .drop("params", "entries")
        .orderBy("id")
    )
    assert wide_df.columns == [
        "id",
        "N",
        "mix",
        "param_n",
        "on",
        "param_params",
        "rate",
    ]
    assert wide_df.collect() == [
        (0, 2, "a", 1, True, None, 1.0),
        (1, None, "2.0", None, None, None, 0.5),
    ]


def test_decision_threshold_maximizes_f1_subject_to_minimum_precision(spark, tmp_path):
    census = [
        {"row_id": i, "target": ">50K" if i in (0, 1, 3) else "<=50K"} for i in range(5)
    ]
    probabilities_by_eval = {
        1: {0: 0.9, 1: 0.8, 2: 0.6, 3: 0.6, 4: math.nan},
        2: {2: 0.5},
    }
    predictions = [
        {
            "eval_id": eval_id,
            "model": "dt",
            "fold": 0,
            "side": "test",
            "row_id": row_id,
            "probability": probability,
        }
        for eval_id, probabilities in probabilities_by_eval.items()
        for row_id, probability in probabilities.items()
    ]
    data_dir = write_data(tmp_path, census=census, cv_predictions=predictions * 2)
    # A threshold of 0.6 would give an F1 of 6/7, but its precision of 3/4 is below the minimum.
    threshold_row, no_threshold_row = sorted(
        decision_thresholds(spark, data_dir).collect()
    )
    assert threshold_row[2:] == pytest.approx(
        (4, 3, 0.8, 2, 0, 1, 2 / 3, 0.8, (1 + 1 + 0.75) / 3)
    )
    assert no_threshold_row[2:] == (1, 0, *[None] * 7)
