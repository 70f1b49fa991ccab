SELECT trial_id, param, experiment_id, model, number_value AS param_value,
    mean_test_f1 - 0.5 * overfit AS robust_f1, mean_test_precision
FROM (${adaptive_trials}) JOIN (${param_entries}) USING (params)
WHERE overfit < 0.05 AND model IN ('XGBoost', 'GradientBoosting') AND kind = 'number'
    AND param IN ('max_depth', 'learning_rate', 'subsample', if(model = 'XGBoost', 'gamma', 'n_estimators'))
