SELECT trial_id, experiment_id, model,
    row_number() OVER (study ORDER BY trial_id) - 1 AS trial_index,
    mean_train_f1, mean_test_f1, mean_test_accuracy, overfit, zone, passes,
    if(passes, mean_test_f1 - 0.3 * overfit, NULL) AS robust_f1,
    if(passes, row_number() OVER (study ORDER BY robust_f1 DESC NULLS LAST, trial_id), NULL) AS place,
    coalesce(place <= CASE model WHEN 'XGBoost' THEN 2 WHEN 'GradientBoosting' THEN 1 END, false) AS selected
FROM (${adaptive_trials}) JOIN (SELECT trial_id, zone FROM (${overfit_tradeoff})) USING (trial_id)
WINDOW study AS (PARTITION BY experiment_id, model)
