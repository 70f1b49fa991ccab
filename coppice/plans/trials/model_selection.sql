WITH entries AS (SELECT *, param AS key FROM (${param_entries}))
SELECT trial_id, experiment_id, model, place, COLUMNS('^mean_'), overfit, robust_f1,
    n_estimators, learning_rate, max_depth, subsample, gamma
FROM (${adaptive_trials})
JOIN (SELECT trial_id, place, robust_f1 FROM (${top_k_per_family})) USING (trial_id)
LEFT JOIN (${param_columns}) USING (params)
WHERE place <= CASE model WHEN 'XGBoost' THEN 2 WHEN 'GradientBoosting' THEN 1 END
