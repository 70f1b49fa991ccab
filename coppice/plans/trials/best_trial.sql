SELECT experiment_id, model, trial_id, params, mean_test_f1,
    count(*) OVER (PARTITION BY experiment_id, model, mean_test_f1) AS n_tied
FROM (${adaptive_trials})
WHERE mean_test_f1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, model ORDER BY mean_test_f1 DESC, trial_id) = 1
