SELECT experiment_id, model, count(*) AS n_trials, count(mean_test_f1) AS n_scored,
    count(*) FILTER (overfit > 0.05) AS n_overfit,
    first(trial_id ORDER BY mean_test_f1 DESC, trial_id) FILTER (mean_test_f1 IS NOT NULL) AS best_trial_id,
    max(mean_test_f1) AS best_f1
FROM (${adaptive_trials})
GROUP BY experiment_id, model
