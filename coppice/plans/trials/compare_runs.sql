WITH champions AS (SELECT * FROM (${top_k_per_family}) WHERE place = 1),
runs AS (
    SELECT experiment_id, unnest(['XGBoost', 'GradientBoosting']) AS model, parent_id
    FROM experiments WHERE parent_id IS NOT NULL
)
SELECT runs.*, own.trial_id, parent.trial_id AS parent_trial_id, own.robust_f1, parent.robust_f1 AS parent_robust_f1,
    own.robust_f1 - parent.robust_f1 AS robust_f1_change,
    own.mean_test_precision - parent.mean_test_precision AS precision_change,
    own.overfit - parent.overfit AS overfit_change
FROM runs
LEFT JOIN champions AS own ON own.experiment_id = runs.experiment_id AND own.model = runs.model
LEFT JOIN champions AS parent ON parent.experiment_id = runs.parent_id AND parent.model = runs.model
WHERE coalesce(own.trial_id, parent.trial_id) IS NOT NULL
